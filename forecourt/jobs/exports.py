"""Publish dimension tables and export listings to the landing folder."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import HISTORY_END, HISTORY_START
from forecourt.functions.calendar import next_open_day
from forecourt.operators.aggregates import summarize
from forecourt.plans.calendar import build_calendar
from forecourt.plans.listings import (
    get_latest_per_listing,
    cast_integer_columns,
    with_sale_date,
)
from forecourt.session import materialize, map_concurrently
from forecourt.sources.landing import LandingFolder
from forecourt.sources.stored import meets_min_rows_per_file
from forecourt.sources.tables import read_table
from forecourt.warehouse import Warehouse

DIMENSIONS = ("dim_concession", "dim_concession_group", "dim_model", "dim_date")


class ExportError(RuntimeError):
    """Raised when the row count read back differs from the row count exported."""


def publish_dimensions(
    warehouse: Warehouse,
    data_dir: str,
    table_names: Sequence[str] = DIMENSIONS,
    calendar_end: date | None = None,
) -> None:
    """Overwrite the data and schema of each warehouse table with the input table of the same name.

    `dim_date` is generated instead. `calendar_end` defaults to its previous end date, or `HISTORY_END` if it has none.
    """
    spark = warehouse.spark

    def publish_dimension(name: str) -> None:
        table = warehouse.table(name)
        if name == "dim_date":
            last_day = calendar_end or date.fromisoformat(
                table.notes().get("last_day", str(HISTORY_END))
            )
            table.replace(
                build_calendar(spark, last_day=last_day),
                notes={"last_day": str(last_day)},
            )
        else:
            table.replace(read_table(spark, data_dir, name))

    map_concurrently(spark, publish_dimension, table_names)


def compute_partition_totals(landed_df: DataFrame) -> DataFrame:
    """Return the row count, distinct dealer count and sum of integer prices for each date partition."""
    typed_df = cast_integer_columns(landed_df)
    dealer_totals_df = summarize(
        typed_df, ["sale_date", "concession_id"], listed="count(*)", priced="sum(price)"
    )
    partition_totals_df = summarize(
        dealer_totals_df,
        ["sale_date"],
        nb_rows="sum(listed)",
        nb_dealers="count(concession_id)",
        revenue="coalesce(sum(priced), 0)",
    )
    return with_sale_date(partition_totals_df)


def export_history(warehouse: Warehouse, raw_df: DataFrame) -> int:
    """Overwrite the landing folder with the latest row per listing, unvalidated, and return the row count.

    Starts a new load first; otherwise the next update would append the new files to the previously loaded rows.
    Files are compressed because, as plain text, they would be larger than all warehouse tables combined.
    Rows are repartitioned by day only when needed to avoid many small files.
    """
    warehouse.start_new_load()
    in_place = meets_min_rows_per_file(raw_df, "sale_date")
    return warehouse.landing.replace_all(
        with_sale_date(get_latest_per_listing(raw_df)),
        compressed=True,
        in_place=in_place,
    )


def publish_history(
    warehouse: Warehouse, data_dir: str, calendar_end: date | None = None
) -> DataFrame:
    """Publish the dimensions, export the history, verify its row count and return the partition totals read back."""
    publish_dimensions(warehouse, data_dir, calendar_end=calendar_end)
    written_count = export_history(
        warehouse, read_table(warehouse.spark, data_dir, "car_listings")
    )
    totals_df = materialize(compute_partition_totals(warehouse.landing.read_history()))
    read_count = totals_df.selectExpr("coalesce(sum(nb_rows), 0)").first()[0]
    if read_count != written_count:
        raise ExportError(
            f"Exported {written_count} listings but read {read_count} back"
        )
    return totals_df


def export_next_day(
    landing: LandingFolder, raw_df: DataFrame, first_day: date = HISTORY_START
) -> date:
    """Export the listings for the first business day after the latest landed date, and return that day.

    A partition is created even for a day with no listings, so the next run advances past it.
    """
    day = next_open_day(max(landing.days(), default=first_day - timedelta(days=1)))
    landing.add_day(raw_df.filter(F.col("sale_date") == day.isoformat()), day)
    return day


def overwrite_delivered_partitions(
    landing: LandingFolder, delivery_df: DataFrame
) -> DataFrame:
    """Overwrite or create the partition for each valid sale date in `delivery_df`.

    Returns the totals read back from all partitions, with an `outcome` of `replaced`, `added` or `kept`.
    The next update of a warehouse that reads this folder deletes the old rows for the overwritten dates.
    """
    existed = F.col("sale_date").isin(landing.days())
    delivered = F.col("sale_date").isin(
        landing.replace_days(with_sale_date(delivery_df))
    )
    outcome = (
        F.when(delivered & existed, "replaced")
        .when(delivered, "added")
        .otherwise("kept")
    )
    return compute_partition_totals(landing.read_history()).withColumn(
        "outcome", outcome
    )


def history_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history to a new warehouse and return the totals for each date partition."""
    return publish_history(Warehouse.scratch(spark, in_catalog=True), data_dir)


def csv_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all raw listings through date-partitioned CSV to show that text values are preserved."""
    landing = Warehouse.scratch(spark).landing
    landing.replace_all(with_sale_date(read_table(spark, data_dir, "car_listings")))
    return with_sale_date(landing.read_history())
