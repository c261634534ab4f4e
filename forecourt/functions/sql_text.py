"""Build Spark SQL fragments for rules and measures defined as strings."""

import re
from collections.abc import Iterable


def quote_literal(text: str) -> str:
    """Quote `text` as a string literal. Braces are escaped too, since Spark substitutes `${name}` even in quotes."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def quote_identifier(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def in_predicate(expression: str, values: Iterable[str]) -> str:
    """Build an IN predicate for `expression`, or `false` if `values` is empty."""
    literals = ", ".join(quote_literal(value) for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


def all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def rounded_ratio(numerator: str, denominator: str, places: int = 0) -> str:
    """Build SQL for the ratio of two integers, rounded half up. A zero denominator yields null.

    Uses decimal division so that floating-point error cannot cause an exact half to round down.
    """
    return f"double(round(try_divide(cast({numerator} AS decimal(20, 0)), {denominator}), {places}))"


def rounded_percent(part: str, total: str) -> str:
    """Build SQL for `part` as a percentage of `total`, rounded to one decimal place."""
    return rounded_ratio(f"100 * {part}", total, places=1)
