"""Running totals over the listing and usage streams that stay exact regardless of how late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import IS_ELECTRIC, IS_NEW
from forecourt.operators.aggregates import summarize
from forecourt.plans.cost import PRODUCT, format_report, compute_charges, sum_charges
from forecourt.plans.listings import (
    HAS_WARNING,
    IS_CLEAN,
    clean,
    with_date_and_age,
    cast_integer_columns,
)
from forecourt.plans.marts import MONTH_FROM_SALE_DATE
from forecourt.sources.folders import Folder, create_scratch_folder
from forecourt.sources.stored import PartitionLayout, VersionedTable
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.runs import aggregate_incrementally


def update_dealer_totals(
    raw_listings: DataFrame, dealers: DataFrame, folder: Folder
) -> DataFrame:
    """Incrementally update volume and revenue per dealer and day, and return the totals for known dealers.

    The dealer dimension is joined at read time, so results stay correct if a dealer is added or changes group later.
    """
    keys = ["concession_id", "sale_date"]
    measures = {
        "nb_listings": "count(*)",
        "nb_neuf": f"count_if({IS_NEW})",
        "nb_electrique": f"count_if({IS_ELECTRIC})",
        "total_revenue": "sum(price)",
    }
    table = VersionedTable(folder, PartitionLayout(MONTH_FROM_SALE_DATE))
    aggregate_incrementally(
        raw_listings,
        table,
        lambda batch: summarize(clean(batch), keys, **measures),
        lambda totals: summarize(
            totals, keys, **{name: f"sum({name})" for name in measures}
        ),
    )
    dealer_totals = table.read().join(
        dealers.select("concession_id", "group_id"), "concession_id"
    )
    return dealer_totals.select(*keys, "group_id", *measures)


def update_feed_quality(raw_listings: DataFrame, folder: Folder) -> DataFrame:
    """Incrementally update and return the counts of dropped, warned and late rows per arrival date and group."""
    keys = ["arrival_date", "group_id"]
    counts = {
        "nb_rows": "count(*)",
        "nb_dropped": "count_if(NOT kept)",
        "nb_warned": "count_if(kept AND warned)",
        "nb_late": "count_if(delay > 1)",
    }

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        flagged = with_date_and_age(cast_integer_columns(batch)).selectExpr(
            "date(arrived_at) AS arrival_date",
            "group_id",
            f"({IS_CLEAN}) IS TRUE AS kept",
            f"{HAS_WARNING} AS warned",
            "datediff(date(arrived_at), sale_date) AS delay",
        )
        return summarize(flagged, keys, **counts, max_delay_days="max(delay)")

    def merge_totals(totals: DataFrame) -> DataFrame:
        sums = {name: f"sum({name})" for name in counts}
        return summarize(totals, keys, **sums, max_delay_days="max(max_delay_days)")

    table = VersionedTable(
        folder, PartitionLayout("substring(string(arrival_date), 1, 7)")
    )
    aggregate_incrementally(raw_listings, table, aggregate_batch, merge_totals)
    return table.read()


def update_hourly_cost(
    usage: DataFrame, prices: DataFrame, folder: Folder
) -> DataFrame:
    """Incrementally update cost per hour, project tag and product. Sums are stored exactly and rounded on read."""
    keys = ["hour_start", "project", PRODUCT]
    # Avoid `date_trunc`, which would convert to the session time zone and back.
    hour_start = F.expr(
        "cast(date(usage_start_time) AS timestamp_ntz) + make_dt_interval(0, hour(usage_start_time))"
    )
    table = VersionedTable(
        folder, PartitionLayout("substring(string(hour_start), 1, 7)")
    )
    aggregate_incrementally(
        usage,
        table,
        lambda batch: sum_charges(
            compute_charges(batch, prices).withColumn("hour_start", hour_start), keys
        ),
        lambda totals: sum_charges(totals, keys),
    )
    return format_report(table.read(), keys)


def stream_dealer_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume and revenue per dealer incrementally from the listing stream."""
    dealers = read_table(spark, data_dir, "dim_concession")
    raw_listings = stream_table(spark, data_dir, "car_listings")
    return update_dealer_totals(
        raw_listings, dealers, create_scratch_folder(spark, "dealer_totals")
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the listing stream per arrival date and group."""
    return update_feed_quality(
        stream_table(spark, data_dir, "car_listings"),
        create_scratch_folder(spark, "feed_quality"),
    )


def stream_hourly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly cost per project tag and product incrementally from the usage stream."""
    prices = read_table(spark, data_dir, "list_prices")
    usage = stream_table(spark, data_dir, "billing_usage")
    return update_hourly_cost(
        usage, prices, create_scratch_folder(spark, "hourly_cost")
    )
