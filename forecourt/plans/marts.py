"""The four data marts built from clean listings.

The aggregate marts pre-aggregate listings per dealer before joining the dealer table, so skew does
not affect the join even when one dealer has a third of all rows. The dealer table grows with the
network, so it gets no broadcast hint here. Unless the caller has checked its size and added a hint,
Spark broadcasts it while it is small and otherwise splits hot keys with an adaptive skew join.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt.domain import IS_COMBUSTION, IS_ELECTRIC, IS_HYBRID, IS_NEW, IS_USED
from forecourt.operators.aggregates import exact_median, summarize
from forecourt.plans.calendar import build_calendar
from forecourt.plans.listings import read_clean_listings
from forecourt.sources.stored import PartitionLayout, create_scratch_table
from forecourt.sources.tables import read_table

DEALER_COLUMNS = ("concession_name", "city", "region", "group_id", "group_name")
CALENDAR_COLUMNS = ("day_name", "is_weekend", "week_iso", "month", "quarter", "year")
MODEL_COLUMNS = ("brand", "model", "version", "segment")

# A row's month as yyyy-MM. Never derived from calendar columns, which are null outside the calendar's date range.
MONTH_FROM_SALE_DATE = "substring(string(sale_date), 1, 7)"
MONTH_FROM_PARTS = (
    "concat(lpad(string(year), 4, '0'), '-', lpad(string(month), 2, '0'))"
)


def with_sale_month(listings: DataFrame) -> DataFrame:
    return listings.drop("year", "month").selectExpr(
        "*", "year(sale_date) AS year", "month(sale_date) AS month"
    )


def _with_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    # Deduplicating on the join key lets Spark eliminate the join from queries that use no calendar column.
    dates = calendar.selectExpr(
        "date_key AS sale_date", *CALENDAR_COLUMNS
    ).dropDuplicates(["sale_date"])
    return df.join(dates, "sale_date", "left")


def build_daily_kpis(
    listings: DataFrame, dealers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate volume, revenue, vehicle profile and energy mix per known dealer and day, using the dealer's group."""
    measures = {
        "nb_listings": "count(*)",
        "nb_neuf": f"count_if({IS_NEW})",
        "nb_occasion": f"count_if({IS_USED})",
        "total_revenue": "sum(price)",
        "avg_price": "sum(price) / count(*)",
        "revenue_neuf": f"sum(if({IS_NEW}, price, 0))",
        "revenue_occasion": f"sum(if({IS_USED}, price, 0))",
        "avg_age": "avg(age)",
        "avg_km": "avg(km)",
        "avg_photos": "avg(nb_photos)",
        "nb_electrique": f"count_if({IS_ELECTRIC})",
        "nb_hybride": f"count_if({IS_HYBRID})",
        "nb_thermique": f"count_if({IS_COMBUSTION})",
    }
    daily_kpis = summarize(listings, ["concession_id", "sale_date"], **measures)
    enriched = daily_kpis.join(
        dealers.select("concession_id", *DEALER_COLUMNS), "concession_id"
    )
    return _with_calendar(enriched, calendar).select(
        "concession_id", *DEALER_COLUMNS, "sale_date", *measures, *CALENDAR_COLUMNS
    )


def build_model_totals(listings: DataFrame) -> DataFrame:
    """Aggregate only the model mart's counts and revenue, for reports that do not need the median."""
    return summarize(
        with_sale_month(listings),
        [*MODEL_COLUMNS, "year", "month"],
        nb_listings="count(*)",
        total_revenue="sum(price)",
        avg_price="sum(price) / count(*)",
        nb_neuf=f"count_if({IS_NEW})",
        nb_electrique=f"count_if({IS_ELECTRIC})",
    )


def build_model_performance(listings: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, mean and exact median price per model version and month, across all dealers."""
    keys = [*MODEL_COLUMNS, "year", "month"]
    additive_measures = {
        "total_revenue": "sum(price)",
        "total_age": "sum(age)",
        "nb_with_age": "count(age)",
        "total_km": "sum(km)",
        "total_photos": "sum(nb_photos)",
        "nb_with_photos": "count(nb_photos)",
        "nb_neuf": f"count_if({IS_NEW})",
        "nb_electrique": f"count_if({IS_ELECTRIC})",
        "nb_hybride": f"count_if({IS_HYBRID})",
    }
    return exact_median(
        with_sale_month(listings), keys, "price", additive_measures
    ).selectExpr(
        *keys,
        "nb_values AS nb_listings",
        "total_revenue",
        "total_revenue / nb_values AS avg_price",
        "median AS median_price",
        "try_divide(total_age, nb_with_age) AS avg_age",
        "total_km / nb_values AS avg_km",
        "try_divide(total_photos, nb_with_photos) AS avg_photos",
        "nb_neuf",
        "nb_electrique",
        "nb_hybride",
    )


def build_group_scorecard(listings: DataFrame, dealers: DataFrame) -> DataFrame:
    """Compute monthly totals, shares and ranks, grouped by the listing's `group_id` and the dealer's `group_name`."""
    dealer_totals = summarize(
        with_sale_month(listings),
        ["concession_id", "group_id", "year", "month"],
        listed="count(*)",
        revenue="sum(price)",
        electric=f"count_if({IS_ELECTRIC})",
        new=f"count_if({IS_NEW})",
    )
    group_totals = summarize(
        dealer_totals.join(
            dealers.select("concession_id", "group_name"), "concession_id"
        ),
        ["group_id", "group_name", "year", "month"],
        nb_listings="sum(listed)",
        total_revenue="sum(revenue)",
        avg_price="sum(revenue) / sum(listed)",
        nb_ev="sum(electric)",
        ev_share_pct="100 * sum(electric) / sum(listed)",
        neuf_share_pct="100 * sum(new) / sum(listed)",
        nb_concessions="count(*)",
    )
    rank_by = {
        "rank_revenue": "total_revenue",
        "rank_volume": "nb_listings",
        "rank_ev_share": "ev_share_pct",
    }
    return group_totals.selectExpr(
        "*",
        *[
            f"rank() OVER (PARTITION BY year, month ORDER BY {col} DESC) AS {name}"
            for name, col in rank_by.items()
        ],
    )


def build_listings_detail(
    listings: DataFrame, dealers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Enrich listings from known dealers with dealer and calendar attributes, keeping the listing's `group_id`."""
    enriched = listings.join(
        dealers.select("concession_id", *DEALER_COLUMNS).drop("group_id"),
        "concession_id",
    )
    vehicle_columns = (
        "model_id",
        *MODEL_COLUMNS,
        "year_immat",
        "age",
        "km",
        "energy",
        "etat",
        "price",
        "nb_photos",
    )
    return _with_calendar(enriched, calendar).select(
        "listing_id",
        "sale_date",
        "concession_id",
        *DEALER_COLUMNS,
        *vehicle_columns,
        *CALENDAR_COLUMNS,
    )


@dataclass(frozen=True)
class Mart:
    """A mart definition used by jobs. Each mart row depends on listings from a single month."""

    name: str
    description: str
    # Called with the clean listings, followed by the tables named in `dimensions`.
    build: Callable[..., DataFrame]
    dimensions: tuple[str, ...]
    # Primary key of the serving snapshot.
    key: tuple[str, ...]
    layout: PartitionLayout
    # SQL expressions for a row's revenue and listing count.
    revenue: str = "total_revenue"
    volume: str = "nb_listings"
    # Whether rows have a `group_id` and are subject to row-level security.
    secured: bool = True
    # Whether each row derives from a single listing, so that new listings only append rows.
    row_per_listing: bool = False

    @property
    def key_spans_months(self) -> bool:
        return not {"sale_date", "month"} & set(self.key)

    @property
    def snapshot_layout(self) -> PartitionLayout:
        """Range-partition each month's files by group (if secured) and key, as roles read one group in key order."""
        sort_columns = ("group_id", *self.key) if self.secured else self.key
        return PartitionLayout(
            self.layout.period, tuple(dict.fromkeys(sort_columns)), ranged=True
        )

    @property
    def snapshot_name(self) -> str:
        return f"{self.name}_synced"

    @property
    def refused_name(self) -> str:
        return f"{self.name}_refused"


LISTINGS_DETAIL = Mart(
    "listings_detail",
    "Clean listings with their dealer and calendar attributes. One row per listing of a known dealer.",
    build_listings_detail,
    dimensions=("dim_concession", "dim_date"),
    key=("listing_id",),
    layout=PartitionLayout(
        MONTH_FROM_SALE_DATE, ("concession_id", "sale_date"), in_place=True
    ),
    revenue="price",
    volume="1",
    row_per_listing=True,
)
DAILY_KPIS = Mart(
    "concession_daily_kpis",
    "Volume, revenue, vehicle profile and energy mix. One row per dealer and day with listings.",
    build_daily_kpis,
    dimensions=("dim_concession", "dim_date"),
    key=("concession_id", "sale_date"),
    layout=PartitionLayout(
        MONTH_FROM_SALE_DATE, ("concession_id", "sale_date"), in_place=True
    ),
)
MODEL_PERFORMANCE = Mart(
    "model_performance",
    "Volume, revenue, mean and median price over the whole network. One row per model version and month.",
    build_model_performance,
    dimensions=(),
    key=("brand", "model", "version", "year", "month"),
    layout=PartitionLayout(MONTH_FROM_PARTS, ("brand", "model")),
    secured=False,
)
GROUP_SCORECARD = Mart(
    "group_scorecard",
    "Totals, electric and new shares, and network-wide ranks. One row per dealer group and month.",
    build_group_scorecard,
    dimensions=("dim_concession",),
    key=("group_id", "year", "month"),
    layout=PartitionLayout(MONTH_FROM_PARTS, ("group_id",)),
)
MARTS = (LISTINGS_DETAIL, DAILY_KPIS, MODEL_PERFORMANCE, GROUP_SCORECARD)


def compute_mart(
    spark: SparkSession, data_dir: str, mart: Mart, listings: DataFrame | None = None
) -> DataFrame:
    """Build a lazy plan for `mart` from the input tables, using the given clean `listings` if provided."""
    dimensions = [
        (
            build_calendar(spark)
            if name == "dim_date"
            else read_table(spark, data_dir, name)
        )
        for name in mart.dimensions
    ]
    return mart.build(
        read_clean_listings(spark, data_dir) if listings is None else listings,
        *dimensions,
    )


def _materialize_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    table = create_scratch_table(spark, mart.name, mart.layout)
    table.replace(compute_mart(spark, data_dir, mart))
    return table.read()


def concession_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dealer-day mart, optimized for reads by dealer and date."""
    return _materialize_mart(spark, data_dir, DAILY_KPIS)


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the model-month mart, optimized for reads by brand and model."""
    return _materialize_mart(spark, data_dir, MODEL_PERFORMANCE)


def group_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the group-month mart, optimized for reads by group."""
    return _materialize_mart(spark, data_dir, GROUP_SCORECARD)


def listings_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the listing-level mart, optimized for reads by dealer and date."""
    return _materialize_mart(spark, data_dir, LISTINGS_DETAIL)
