"""Parse date ranges, registration years and numeric thresholds in French-language questions.

Each supported phrase is a fixed regex over the normalized tokens. Other phrases stay unmatched and are rejected.
"""

import re
from calendar import monthrange
from datetime import date

from forecourt.plans.glossary import Term, UnknownTermError

_MONTHS = "janvier fevrier mars avril mai juin juillet aout septembre octobre novembre decembre".split()
_MONTH = f"({'|'.join(_MONTHS)})"
_YEAR = "((?:19|20)[0-9]{2})"
_DAY = "([0-9]{1,2})(?:er)?"

_COMPARISONS = {"plus de": ">", "moins de": "<", "au moins": ">=", "au plus": "<="}
# Maps each unit to the value its threshold applies to: a listing column or the listing count.
_UNITS = {
    "euro": "price",
    "km": "km",
    "kilometre": "km",
    "annonce": "count",
    "vente": "count",
    "vehicule": "count",
}


def _parse_period(*parts: str | None) -> tuple[str, Term]:
    """Build a date filter from start and end (day, month, year) parts. If no year is given, it matches every year."""
    first_day, first_month, first_year, last_day, last_month, last_year = parts
    start_month_day = _MONTHS.index(first_month or last_month) + 1, int(first_day or 1)
    end_month_day = _MONTHS.index(last_month) + 1, int(last_day or 31)
    if not (first_year or last_year):
        mmdd_expr = "100 * month(sale_date) + day(sale_date)"
        predicates = (
            f"{mmdd_expr} >= {100 * start_month_day[0] + start_month_day[1]}",
            f"{mmdd_expr} <= {100 * end_month_day[0] + end_month_day[1]}",
        )
        return "filter", Term(
            "season",
            (" AND " if start_month_day <= end_month_day else " OR ").join(predicates),
            column="sale_date",
        )
    start_year = int(first_year or int(last_year) - (start_month_day > end_month_day))
    end_year = int(last_year or start_year + (start_month_day > end_month_day))
    try:
        start = date(start_year, *start_month_day)
        end = date(
            end_year,
            end_month_day[0],
            int(last_day or monthrange(end_year, end_month_day[0])[1]),
        )
    except ValueError as error:
        raise UnknownTermError(
            "The question names a day that does not exist"
        ) from error
    return "filter", Term(
        "period",
        f"sale_date BETWEEN DATE '{start}' AND DATE '{end}'",
        column="sale_date",
    )


def _parse_limit(comparison: str, number: str, unit: str | None) -> tuple[str, Term]:
    if not unit:
        raise UnknownTermError(
            f"Give the unit of '{comparison} {number}': euros, km or annonces"
        )
    return "limit", Term(
        unit,
        f"{_COMPARISONS[comparison]} {number.replace(' ', '')}",
        column=_UNITS[unit],
    )


# Patterns are tried in order and the first match is used. Each parser returns a (role, term) pair.
_PATTERNS = {
    f"du {_DAY}(?: {_MONTH})?(?: {_YEAR})? au {_DAY} {_MONTH}(?: {_YEAR})?": _parse_period,
    f"(?:de |d )?(){_MONTH}(?: {_YEAR})? a (){_MONTH}(?: {_YEAR})?": _parse_period,
    f"entre (){_MONTH}(?: {_YEAR})? et (){_MONTH}(?: {_YEAR})?": _parse_period,
    f"(?:le {_DAY} |mois de? )?{_MONTH}(?: {_YEAR})?": lambda *parts: _parse_period(
        *parts, *parts
    ),
    f"immatriculee?s? en {_YEAR}": lambda year: (
        "filter",
        Term(year, f"year_immat = {year}", column="year_immat"),
    ),
    f"de {_YEAR}": lambda year: (
        "vintage",
        Term(year, f"year_immat = {year}", column="year_immat"),
    ),
    f"en {_YEAR}": lambda year: (
        "filter",
        Term(year, f"year(sale_date) = {year}", column="year"),
    ),
    f"({'|'.join(_COMPARISONS)}) ([0-9]{{1,9}}(?: [0-9]{{3}}){{0,4}})(?: ({'|'.join(_UNITS)})s?)?": _parse_limit,
}


def match_span(tokens: tuple[str, ...]) -> tuple[int, str, Term] | None:
    """Return (token count, role, term) for the first pattern matching the start of `tokens`, or None."""
    for pattern, parser in _PATTERNS.items():
        if match := re.match(f"{pattern}(?= |$)", " ".join(tokens)):
            return len(match[0].split()), *parser(*match.groups())
    return None
