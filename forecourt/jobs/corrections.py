"""Upsert corrections into a table with one row per listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import LISTING_COLUMNS
from forecourt.operators.keyed import first_per_key, replace_by_key
from forecourt.operators.sieve import prefilter_by_keys
from forecourt.plans.listings import clean, get_latest_per_listing
from forecourt.plans.marts import MONTH_FROM_SALE_DATE
from forecourt.session import limit_task_size, materialize
from forecourt.sources.archive import parse_file_listings
from forecourt.sources.folders import Folder, create_scratch_folder
from forecourt.sources.stored import PartitionLayout, VersionedTable
from forecourt.sources.tables import read_table


def current_listings(folder: Folder, history_df: DataFrame) -> VersionedTable:
    """Return the table in `folder`. If missing, initialize it with each listing's latest row, dropping invalid ones."""
    table = VersionedTable(folder, PartitionLayout(MONTH_FROM_SALE_DATE))
    if not table.exists():
        table.replace(
            clean(get_latest_per_listing(history_df)).select(*LISTING_COLUMNS)
        )
    return table


def merge_corrections(table: VersionedTable, files_df: DataFrame) -> DataFrame:
    """Upsert valid rows from landed files by `listing_id`. Returns each id's `outcome`: `inserted` or `updated`.

    Rows are deduplicated by id, keeping the latest arrival, then the greatest file path, then the last line.
    Only affected month partitions are rewritten; the others are only scanned for ids. A typical delivery
    is broadcast for that join. A larger one shuffles only the rows that it may replace.
    """
    latest_first = [F.desc("arrived_at"), F.desc("file_path"), F.desc("line_no")]
    valid_df = clean(parse_file_listings(files_df))
    with limit_task_size(table.spark, table.read().count()):
        latest_df = materialize(
            first_per_key(valid_df, ["listing_id"], latest_first).select(
                *LISTING_COLUMNS
            )
        )
        matched_df = materialize(
            table.read()
            .select("listing_id", "sale_date")
            .join(latest_df, "listing_id", "left_semi")
        )

    affected_months = table.layout.periods_in(
        matched_df.unionByName(latest_df.select(*matched_df.columns))
    )
    unchanged_df, candidates_df = prefilter_by_keys(
        table.read(affected_months), matched_df, ["listing_id"]
    )
    table.replace(
        unchanged_df.unionByName(
            replace_by_key(candidates_df, latest_df, ["listing_id"])
        ),
        affected_months,
    )

    updated_df = matched_df.selectExpr("listing_id", "'updated' AS outcome")
    return (
        latest_df.select("listing_id")
        .join(updated_df, "listing_id", "left")
        .fillna({"outcome": "inserted"})
    )


def listing_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into the history, and return the current listings with their merge outcomes."""
    table = current_listings(
        create_scratch_folder(spark, "current_listings"),
        read_table(spark, data_dir, "car_listings"),
    )
    outcomes_df = materialize(
        merge_corrections(table, read_table(spark, data_dir, "landing_files"))
    )
    listings_df = table.read().select(
        "listing_id", "sale_date", "concession_id", "model_id", "km", "price"
    )
    return listings_df.join(outcomes_df, "listing_id", "left").fillna(
        {"outcome": "kept"}
    )
