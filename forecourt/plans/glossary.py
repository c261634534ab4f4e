"""Business glossary of the listing mart's filters, measures and dimensions, resolved by name or synonym."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import IS_ELECTRIC, IS_NEW, IS_USED
from forecourt.functions.sql_text import (
    all_of,
    any_of,
    quote_literal,
    rounded_percent,
    rounded_ratio,
)
from forecourt.functions.text import normalize_text, match_key
from forecourt.operators.aggregates import summarize
from forecourt.plans.marts import LISTINGS_DETAIL, compute_mart
from forecourt.plans.questions import MEAN_PRICE
from forecourt.security.grants import SALES_LEAD, AccessRules

# Columns whose values can be referenced in a question.
ENTITY_COLUMNS = (
    "brand",
    "concession_name",
    "energy",
    "etat",
    "group_name",
    "model",
    "region",
    "segment",
)
EXAMPLE_SELECTIONS = ("VN+EV", "occasions+Veltrane", "VO+électrique+Orsique")


class UnknownTermError(ValueError):
    """Raised when a request or question uses a term that is not in the glossary."""


@dataclass(frozen=True)
class Term:
    """A business term and its SQL expression."""

    name: str
    sql: str
    synonyms: tuple[str, ...] = ()
    # The column a filter tests, a measure takes its unit from, or a dimension uses to disambiguate duplicate names.
    column: str | None = None

    @property
    def spellings(self) -> tuple[str, ...]:
        return (self.name, *self.synonyms)


def brand_filter(brand: str) -> Term:
    return Term(brand, f"brand = {quote_literal(brand)}", column="brand")


FILTERS = (
    Term("VN", IS_NEW, ("neuf", "neufs", "neuve"), "etat"),
    Term("VO", IS_USED, ("occasion", "occasions"), "etat"),
    Term("EV", IS_ELECTRIC, ("VE", "électrique"), "energy"),
    brand_filter("Veltrane"),
    brand_filter("Orsique"),
    # Body type filters. Each includes the corresponding electric segment.
    Term("citadine", "segment IN ('B', 'B-EV')", column="segment"),
    Term("compacte", "segment IN ('C', 'C-EV')", column="segment"),
    Term("berline", "segment IN ('D', 'D-EV')", column="segment"),
    Term("SUV", "segment LIKE '%SUV%'", column="segment"),
    Term(
        "utilitaire", "segment IN ('VU', 'VU-EV', 'VAN', 'VAN-EV')", ("VU",), "segment"
    ),
)
VOLUME = Term(
    "nb_annonces", "count(*)", ("volume", "nombre", "combien", "vendu", "vendue")
)
MEASURES = (
    Term("ca_total", "sum(price)", ("chiffre d'affaires", "CA", "revenue"), "price"),
    Term("prix_moyen", MEAN_PRICE, ("prix moyen", "average price"), "price"),
    VOLUME,
    Term(
        "km_moyen", rounded_ratio("sum(km)", "count(*)"), ("kilométrage moyen",), "km"
    ),
    Term(
        "part_ev_pct",
        rounded_percent(f"count_if({IS_ELECTRIC})", "count(*)"),
        (
            "part EV",
            "part VE",
            "part de VE",
            "part d'EV",
            "part d'électrique",
            "part de véhicules électriques",
        ),
    ),
    Term(
        "part_neuf_pct",
        rounded_percent(f"count_if({IS_NEW})", "count(*)"),
        ("part de neuf", "part de VN", "part de véhicules neufs"),
    ),
)
SALE_MONTH = Term(
    "sale_month", "trunc(sale_date, 'month')", ("mois", "mensuel", "mensuelle")
)
DIMENSIONS = (
    Term(
        "concession_name",
        "concession_name",
        ("concession", "concessionnaire"),
        "concession_id",
    ),
    Term("group_name", "group_name", ("groupe", "groupe de concessions")),
    Term("region", "region"),
    Term("city", "city", ("ville",)),
    Term("brand", "brand", ("marque",)),
    Term("model", "model", ("modèle",)),
    Term("segment", "segment"),
    Term("energy", "energy", ("énergie",)),
    Term("etat", "etat"),
    Term("year_immat", "year_immat", ("année d'immatriculation",)),
    SALE_MONTH,
    Term("sale_date", "sale_date", ("jour",)),
)


@dataclass(frozen=True)
class Request:
    """A query defined by resolved glossary terms."""

    measures: tuple[Term, ...]
    dimensions: tuple[Term, ...] = ()
    filters: tuple[Term, ...] = ()

    @property
    def condition(self) -> str:
        return all_of(term.sql for term in self.filters)

    def answer(self, listings: DataFrame) -> DataFrame:
        """Apply all filters, group by the dimensions and aggregate the measures."""
        dimensions = [F.expr(term.sql).alias(term.name) for term in self.dimensions]
        measures = [F.expr(term.sql).alias(term.name) for term in self.measures]
        return listings.filter(self.condition).groupBy(*dimensions).agg(*measures)


@dataclass(frozen=True)
class Glossary:
    """A registry of business terms. Override the defaults to add custom brands or measures."""

    filters: tuple[Term, ...] = FILTERS
    measures: tuple[Term, ...] = MEASURES
    dimensions: tuple[Term, ...] = DIMENSIONS

    def request(
        self,
        measures: Iterable[str] = (),
        dimensions: Iterable[str] = (),
        filters: Iterable[str] = (),
    ) -> Request:
        """Resolve terms by name or synonym, ignoring case and accents. Raise `UnknownTermError` for unknown terms."""
        return Request(
            _resolve_terms(measures, self.measures),
            _resolve_terms(dimensions, self.dimensions),
            _resolve_terms(filters, self.filters),
        )


def _resolve_terms(names: Iterable[str], terms: Sequence[Term]) -> tuple[Term, ...]:
    terms_by_spelling = {
        normalize_text(spelling): term for term in terms for spelling in term.spellings
    }
    resolved = []
    for name in names:
        if normalize_text(name) not in terms_by_spelling:
            raise UnknownTermError(
                f"{name!r} is none of {', '.join(term.name for term in terms)}"
            )
        resolved.append(terms_by_spelling[normalize_text(name)])
    return tuple(dict.fromkeys(resolved))


def select_by_filters(
    listings: DataFrame, requests: Sequence[str], glossary: Glossary = Glossary()
) -> DataFrame:
    """Return each row once per matching `request`, in a single scan. Requests are `+`-separated filter names."""
    conditions = {
        request: glossary.request(filters=request.split("+")).condition
        for request in requests
    }
    matches = ", ".join(
        f"if({condition}, {quote_literal(request)}, NULL)"
        for request, condition in conditions.items()
    )
    return (
        listings.filter(any_of(conditions.values()))
        .selectExpr(f"explode(cast(array({matches}) AS array<string>)) AS request", "*")
        .filter("request IS NOT NULL")
    )


def count_column_values(
    listings: DataFrame, columns: Sequence[str] = ENTITY_COLUMNS
) -> DataFrame:
    """Return the distinct non-null values of the given string columns, with `nb_listings` and `match_key`."""
    unpivoted = listings.unpivot([], list(columns), "column_name", "value_text").filter(
        "value_text IS NOT NULL"
    )
    counts = summarize(unpivoted, ["column_name", "value_text"], nb_listings="count(*)")
    return counts.withColumn("match_key", match_key("value_text"))


def with_canonical_spelling(value_counts: DataFrame) -> DataFrame:
    """Add `usual_value`, the most frequent spelling among values differing only in case, accents or outer spaces."""
    window_spec = (
        "PARTITION BY column_name, match_key ORDER BY nb_listings DESC, value_text"
    )
    return value_counts.selectExpr(
        "*", f"first(value_text) OVER ({window_spec}) AS usual_value"
    )


def named_filters(
    spark: SparkSession, data_dir: str, requests: Sequence[str] = EXAMPLE_SELECTIONS
) -> DataFrame:
    """Return the listings that match each combination of named filters."""
    listings = compute_mart(spark, data_dir, LISTINGS_DETAIL)
    return select_by_filters(listings, requests).select(
        "request",
        "listing_id",
        "sale_date",
        "concession_id",
        "brand",
        "model",
        "energy",
        "etat",
        "price",
    )


def named_measures(
    spark: SparkSession,
    data_dir: str,
    caller: str = SALES_LEAD,
    measures: Sequence[str] = ("CA", "average price"),
    dimensions: Sequence[str] = ("region", "energy"),
    filters: Sequence[str] = ("VO",),
) -> DataFrame:
    """Run a glossary query over the listings that `caller` is authorized to see."""
    request = Glossary().request(measures, dimensions, filters)
    listings = compute_mart(spark, data_dir, LISTINGS_DETAIL)
    return request.answer(
        AccessRules.read(spark, data_dir).visible_to(listings, caller)
    )


def entity_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the entity values that questions can reference, mapping each to its canonical spelling."""
    return with_canonical_spelling(
        count_column_values(compute_mart(spark, data_dir, LISTINGS_DETAIL))
    )
