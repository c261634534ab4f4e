"""Answer French business questions by matching glossary terms and entity names.

This is keyword matching, not language understanding. Questions with an unknown token or an unsupported
combination of terms are rejected, because silently ignoring a misspelt name or a negation would
produce a plausible but wrong answer.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql_text import all_of, any_of, in_predicate
from forecourt.functions.text import normalize_text
from forecourt.plans import questions
from forecourt.plans.glossary import (
    SALE_MONTH,
    VOLUME,
    Glossary,
    Request,
    Term,
    UnknownTermError,
    count_column_values,
)
from forecourt.plans.marts import (
    DAILY_KPIS,
    GROUP_SCORECARD,
    LISTINGS_DETAIL,
    MODEL_PERFORMANCE,
    Mart,
    compute_mart,
)
from forecourt.plans.spans import match_span
from forecourt.security.grants import SALES_LEAD, AccessRules
from forecourt.session import materialize

_EXAMPLE_MODEL = Term("Brisanne", "brisanne", column="model")
PREPARED_ANSWERS = {
    "top_dealers_by_revenue": (DAILY_KPIS, questions.dealers_by_revenue),
    "monthly_ev_trend": (DAILY_KPIS, questions.electric_share_by_month),
    "ev_share_by_group": (GROUP_SCORECARD, questions.groups_by_electric_share),
    "best_ev_group": (GROUP_SCORECARD, questions.most_electric_group),
    "top_models_by_volume": (MODEL_PERFORMANCE, questions.models_by_volume),
    "top_models_by_revenue": (MODEL_PERFORMANCE, questions.models_by_revenue),
    "used_price_by_year": (
        LISTINGS_DETAIL,
        partial(questions.used_prices_of_model, model=_EXAMPLE_MODEL.name),
    ),
    "top_dealers_by_new": (DAILY_KPIS, questions.dealers_by_new_vehicles),
    "group_ranking_new_share": (DAILY_KPIS, questions.groups_by_revenue),
    "best_model_of_month": (MODEL_PERFORMANCE, questions.best_selling_model),
}
# Questions with a prepared answer. Any phrasing that parses to the same terms gets that answer.
SAVED_QUESTIONS = {
    "Top 10 concessions par CA": "top_dealers_by_revenue",
    "Évolution mensuelle des ventes EV": "monthly_ev_trend",
    "Part de véhicules électriques par groupe": "ev_share_by_group",
    "Quel groupe a la meilleure part EV ?": "best_ev_group",
    "Modèles les plus vendus": "top_models_by_volume",
    "Top 3 modèles par CA": "top_models_by_revenue",
    "Prix moyen des Brisanne d'occasion par année d'immatriculation": "used_price_by_year",
    "Les concessions avec le plus de neuf": "top_dealers_by_new",
    "Classement des groupes par CA et part de neuf": "group_ranking_new_share",
    "Le modèle le plus vendu ce mois-ci": "best_model_of_month",
}
EXAMPLE_QUESTION = "Quel est le top 5 des concessions par CA et prix moyen pour les Veltrane d'occasion ?"
DEFAULT_TOP = 10

_LATEST_MONTH = Term(
    "ce mois-ci", "trunc(sale_date, 'month') = latest_month", ("ce mois",), "sale_date"
)
_HIGHEST = Term(
    "top",
    "",
    (
        "plus",
        "meilleur",
        "meilleure",
        "plus élevé",
        "plus élevée",
        "plus fort",
        "plus forte",
    ),
)
_LOWEST = Term("flop", "", ("moins", "pire", "plus bas", "plus basse", "plus faible"))
_STOP_WORDS = """a au aux avec chez compte d dans de des donne du en est et été il l la le les moi montre ont par pour
              quel quelle qui réuni réunie sont t total un une y""".split()
_LISTING_WORDS = Term("annonce", "", ("vente",))
_VEHICLE_WORDS = Term("véhicule", "", ("voiture",))

Tokens = tuple[str, ...]
# Maps each known token sequence to its role in a question and its term.
PhraseIndex = dict[Tokens, tuple[str, Term]]


@dataclass(frozen=True)
class ParsedQuestion:
    """Structured representation of a question.

    `names` holds the (column, normalized name) pairs to filter by, and `limits` the predicates on the
    measures. A ranking is sorted by the first measure and optionally limited to `top` rows.
    """

    request: Request
    names: frozenset[tuple[str, str]] = frozenset()
    limits: tuple[str, ...] = ()
    is_ranking: bool = False
    top: int | None = None
    lowest_first: bool = False


def _tokenize(text: str) -> Tokens:
    """Split text into normalized tokens. Symbols and decimal numbers are kept as unrecognized tokens."""
    return tuple(
        re.findall(
            r"[0-9]+[.,][0-9]+|[^\W_]+|[<>=≤≥%$£]",
            normalize_text(text).replace("€", " euros"),
        )
    )


def _glossary_phrases(glossary: Glossary, question: str) -> PhraseIndex:
    # A single capital letter is an entity name, as in "segment A", not the French verb "a".
    capitals = {
        letter.lower()
        for letter in re.findall(r"(?<=[a-z]\s)[A-Z](?![\w'’])", question)
    }
    roles = {
        "filler": [
            _LISTING_WORDS,
            *(Term(word, "") for word in _STOP_WORDS if word not in capitals),
        ],
        "vehicle": [_VEHICLE_WORDS],
        "ranking": [_HIGHEST, _LOWEST],
        "order": [Term("classement", "")],
        "trend": [Term("évolution", "")],
        "measure": glossary.measures,
        "dimension": glossary.dimensions,
        "filter": [*glossary.filters, _LATEST_MONTH],
    }
    singular = {
        _tokenize(text): (role, term)
        for role in roles
        for term in roles[role]
        for text in term.spellings
    }
    plural = {
        (*tokens[:-1], tokens[-1] + "s"): (
            "dimensions" if role == "dimension" else role,
            term,
        )
        for tokens, (role, term) in singular.items()
    }
    count_phrases = {
        (prefix, prep, *tokens): (
            "measure",
            Term(
                "_".join(["nb", *tokens]), f"count(DISTINCT {term.column or term.sql})"
            ),
        )
        for tokens, (role, term) in (plural | singular).items()
        for prefix in ("combien", "nombre")
        for prep in ("de", "d")
        if role.startswith("dimension")
    }
    return plural | singular | count_phrases


def _find_entity_values(tokens: Tokens, detail: DataFrame) -> DataFrame:
    """Return the values in `detail` whose normalized `name` occurs in the question, in singular or plural form."""
    # Materialize first, or predicate pushdown would strip accents once per listing instead of once per distinct value.
    values = materialize(count_column_values(detail))
    normalized = values.withColumn(
        "name", F.trim(F.regexp_replace("match_key", r"[^\p{L}\p{N}]+", " "))
    )
    padded_question = F.lit(f" {' '.join(tokens)} ")
    singular, plural = (
        padded_question.contains(F.format_string(form, "name"))
        for form in (" %s ", " %ss ")
    )
    return normalized.filter((F.col("name") != "") & (singular | plural))


def _entity_phrases(
    entity_values: DataFrame, known_phrases: PhraseIndex
) -> PhraseIndex:
    """Index entity names, with and without a dimension prefix, as in "groupe X".

    A name found in several columns resolves to the column with the most listings. Only one row per
    column and matched phrase is collected to the driver, regardless of the number of spelling variants.
    """
    matches = (
        entity_values.groupBy("column_name", "name")
        .agg(F.sum("nb_listings").alias("nb_listings"))
        .collect()
    )
    dimensions = {
        prefix: term.name
        for prefix, (role, term) in known_phrases.items()
        if role.startswith("dimension")
    }
    phrases = {}
    for column, name, _ in sorted(matches, key=lambda row: (-row.nb_listings, row)):
        prefixes = [
            prefix for prefix, dimension in dimensions.items() if dimension == column
        ]
        if known_phrases.get(_tokenize(name), ("name",))[0] != "filler":
            for prefix, form in product([(), *prefixes], [name, f"{name}s"]):
                phrases.setdefault(
                    prefix + _tokenize(form), ("name", Term(name, name, column=column))
                )
    return phrases


def _match_terms(tokens: Tokens, phrases: PhraseIndex) -> Iterator[tuple[str, Term]]:
    """Yield (role, term) pairs from left to right, trying fixed patterns first, then the longest known phrase."""
    while tokens:
        size = next(
            (size for size in range(len(tokens), 0, -1) if tokens[:size] in phrases),
            None,
        )
        if span := match_span(tokens):
            size = span[0]
            yield span[1:]
        elif size:
            yield phrases[tokens[:size]]
        elif re.fullmatch("[0-9]{1,3}", tokens[0]):
            yield "number", Term(tokens[0], "")
        else:
            raise UnknownTermError(
                f"The word {tokens[0]!r} is neither a glossary term nor a name in the data"
            )
        tokens = tokens[size or 1 :]


def _resolve_in_context(
    previous: tuple[str, Term], role: str, term: Term
) -> tuple[str, Term]:
    """Disambiguate a year or a limit using the preceding term."""
    refers_to_vehicles = previous[0] in ("vehicle", "filter", "name") and previous[
        1
    ].column not in ("sale_date", "year")
    if role == "vintage" and (
        not refers_to_vehicles or previous[1].column in questions.DEALER_LABEL
    ):
        raise UnknownTermError(
            f"Say 'en {term.name}' for the year of sale, or 'immatriculés en {term.name}'"
        )
    if role != "limit":
        return role.replace("vintage", "filter"), term
    measure = VOLUME if term.column == "count" else previous[1]
    if term.column == "count" or (
        previous[0] == "measure" and measure.column == term.column
    ):
        return "limit", Term(measure.name, f"{measure.name} {term.sql}")
    if refers_to_vehicles or previous[1] == VOLUME:
        return "filter", Term(f"{term.column} {term.sql}", f"{term.column} {term.sql}")
    raise UnknownTermError(
        f"A limit in {term.name} must follow the vehicles or the measure that it is about"
    )


def _merge_filters_by_column(filters: Iterable[Term]) -> tuple[Term, ...]:
    """One filter per column: "en octobre et novembre" means either month, not both at once."""
    conditions = defaultdict(set)
    for term in filters:
        conditions[term.column or term.name].add(term.sql)
    return tuple(
        Term(column, any_of(sorted(conditions[column])))
        for column in sorted(conditions)
    )


def _parse_question(
    tokens: Tokens, phrases: PhraseIndex, default_top: int
) -> ParsedQuestion:
    matches = [
        (role, term) for role, term in _match_terms(tokens, phrases) if role != "filler"
    ]
    by_role = defaultdict(list)
    for previous, current in pairwise([("start", Term("", "")), *matches]):
        role, term = _resolve_in_context(previous, *current)
        by_role[role.removesuffix("s")].append(term)

    if by_role["trend"] and not any(
        "sale_date" in term.sql for term in by_role["dimension"]
    ):
        by_role["dimension"].append(SALE_MONTH)
    dimensions = tuple(dict.fromkeys(by_role["dimension"]))
    measures = tuple(
        dict.fromkeys(
            by_role["measure"]
            + [VOLUME for term in by_role["limit"] if term.name == VOLUME.name]
        )
    )
    if not (measures or dimensions or by_role["filter"] or by_role["name"]):
        raise UnknownTermError("The question names no measure, dimension or filter")
    if (by_role["ranking"] or by_role["order"] or by_role["limit"]) and not dimensions:
        raise UnknownTermError(
            "A ranking or a limit needs something to compare, as in 'top 5 des marques'"
        )
    if (
        len(by_role["number"]) > bool(by_role["ranking"])
        or len(set(by_role["ranking"])) > 1
    ):
        raise UnknownTermError(
            "A number is understood only in one ranking, or in a limit with its unit"
        )
    if by_role["ranking"] and len(dimensions) > 1:
        raise UnknownTermError(
            "A ranking within each of several groups is not understood"
        )
    if {"season", "period"} <= {term.name for term in by_role["filter"]}:
        raise UnknownTermError("Give the year of every month or of none")

    implicit_top = (
        default_top if any(role == "dimensions" for role, _ in matches) else 1
    )
    return ParsedQuestion(
        Request(
            measures or (VOLUME,),
            dimensions,
            _merge_filters_by_column(by_role["filter"]),
        ),
        frozenset((term.column, term.sql) for term in by_role["name"]),
        tuple(term.sql for term in by_role["limit"]),
        is_ranking=bool(by_role["ranking"] or by_role["order"]),
        top=(
            (int(by_role["number"][0].name) if by_role["number"] else implicit_top)
            if by_role["ranking"]
            else None
        ),
        lowest_first=_LOWEST in by_role["ranking"],
    )


def _build_query(
    parsed: ParsedQuestion, detail: DataFrame, entity_values: DataFrame | None
) -> DataFrame:
    request = parsed.request
    # Spark prunes this subquery unless a filter references it.
    detail = detail.withColumn(
        "latest_month", detail.selectExpr("trunc(max(sale_date), 'month')").scalar()
    )
    filters = list(request.filters)
    for column in sorted({column for column, _ in parsed.names}):
        name_filter = in_predicate(
            "name",
            [name for name_column, name in parsed.names if name_column == column],
        )
        values = entity_values.filter(f"column_name = '{column}' AND {name_filter}")
        detail = detail.join(
            values.selectExpr(f"value_text AS {column}", f"true AS is_{column}"),
            column,
            "left",
        )
        filters.append(Term(column, f"is_{column}"))

    # Dealer names are not unique, so also group by id.
    id_terms = [
        Term(term.column, term.column) for term in request.dimensions if term.column
    ]
    labels = [term.name for term in (*request.dimensions, *id_terms)]
    result = Request(
        request.measures,
        (*request.dimensions, *id_terms),
        _merge_filters_by_column(filters),
    ).answer(detail)
    measure = request.measures[0].name
    order = (
        [F.asc(measure) if parsed.lowest_first else F.desc(measure), *labels]
        if parsed.is_ranking
        else [*labels, measure]
    )
    ordered = result.filter(all_of(parsed.limits)).orderBy(*order)
    return ordered if parsed.top is None else ordered.limit(parsed.top)


def answer_question(
    question: str | None,
    read_mart: Callable[[Mart], DataFrame],
    glossary: Glossary = Glossary(),
    saved_questions: Mapping[str, str] = SAVED_QUESTIONS,
    default_top: int = DEFAULT_TOP,
) -> DataFrame:
    """Answer a question from the marts returned by `read_mart`, which is responsible for access control.

    `saved_questions` maps questions to the names of their prepared answers. `default_top` is the row limit
    for rankings that do not specify one.
    """
    read_mart, entity_values = cache(read_mart), None
    tokens = _tokenize(question or "")
    phrases = _glossary_phrases(glossary, question or "")
    # Saved questions must parse for every caller, even one who cannot see any listing for the entities they mention.
    example = {_tokenize(_EXAMPLE_MODEL.name): ("name", _EXAMPLE_MODEL)}
    base_phrases = _glossary_phrases(glossary, "") | example
    prepared = {
        _parse_question(_tokenize(text), base_phrases, DEFAULT_TOP): PREPARED_ANSWERS[
            name
        ]
        for text, name in saved_questions.items()
    }
    try:
        parsed = _parse_question(tokens, phrases | example, default_top)
    except UnknownTermError:
        parsed = None
    if parsed in prepared:
        mart, answer_fn = prepared[parsed]
        return answer_fn(read_mart(mart))
    if parsed is None or parsed.names:
        entity_values = _find_entity_values(tokens, read_mart(LISTINGS_DETAIL))
        parsed = _parse_question(
            tokens, _entity_phrases(entity_values, phrases) | phrases, default_top
        )
    return _build_query(parsed, read_mart(LISTINGS_DETAIL), entity_values)


def natural_language_question(
    spark: SparkSession,
    data_dir: str,
    question: str = EXAMPLE_QUESTION,
    caller: str = SALES_LEAD,
) -> DataFrame:
    """Answer a French question from the marts, with the caller's access rules applied."""
    rules = AccessRules.read(spark, data_dir)
    return answer_question(
        question,
        lambda mart: rules.secured(mart, compute_mart(spark, data_dir, mart), caller),
    )
