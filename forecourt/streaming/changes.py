"""Streaming deduplication of resent listings and out-of-order CDC for the access mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import LISTING_COLUMNS, listing_schema
from forecourt.operators.keyed import join_null_safe, replace_by_key
from forecourt.operators.sieve import prefilter_duplicates
from forecourt.security.mapping import (
    GRANT_COLUMNS,
    GRANT_KEY,
    create_mapping_if_absent,
    latest_changes,
)
from forecourt.session import limit_task_size, broadcast_if_small, materialize
from forecourt.sources.folders import Folder, create_scratch_folder
from forecourt.sources.stored import (
    PartitionLayout,
    StreamTable,
    VersionedTable,
    meets_min_rows_per_file,
    create_scratch_table,
)
from forecourt.sources.tables import literal_table, read_table, stream_table
from forecourt.streaming.runs import process_available_batches

# Day partition from the unvalidated sale date. Duplicates have identical text, so they always share a partition.
_RAW_SALE_DAY_EXPR = r"if(sale_date RLIKE r'\A20[0-9]{2}-[01][0-9]-[0-3][0-9]', substring(sale_date, 1, 10), 'other')"


def _filter_new_rows(df: DataFrame, table: StreamTable) -> DataFrame:
    """Return rows not in `table`. Looks up hashes in the relevant partitions and compares full rows only on a match."""
    incoming_hashes = broadcast_if_small(df.select("row_hash"))
    stored_hashes = table.read(table.layout.periods_in(df)).select(
        "row_hash", "sale_date"
    )
    matched_hashes = broadcast_if_small(
        stored_hashes.join(incoming_hashes, "row_hash", "left_semi")
    )
    candidates_df = table.read(table.layout.periods_in(matched_hashes)).join(
        matched_hashes, "row_hash", "left_semi"
    )
    return join_null_safe(df, materialize(candidates_df), LISTING_COLUMNS, "left_anti")


def append_new_listings(raw: DataFrame, folder: Folder) -> DataFrame:
    """Deduplicate a stream against the table in `folder`, append the new rows and return the table.

    Duplicates can arrive arbitrarily late, so deduplication state can never expire. The table itself
    is the state, partitioned by day with a hash of each row. Unlike a streaming `dropDuplicates`, this
    also collapses heavily duplicated rows before they are shuffled to one task. Within a batch, only
    candidate duplicates are compared. The first batch, which contains the whole backlog, is shuffled
    by day only if it would otherwise produce many small files.
    """

    def get_table(in_place: bool = False) -> StreamTable:
        layout = PartitionLayout(
            _RAW_SALE_DAY_EXPR, ("sale_date", "row_hash"), in_place=in_place
        )
        return StreamTable(folder, f"{listing_schema()}, row_hash bigint", layout)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        unique_df, candidates_df = prefilter_duplicates(batch_df, LISTING_COLUMNS)
        deduped_df = unique_df.unionByName(candidates_df.distinct()).withColumn(
            "row_hash", F.xxhash64(*LISTING_COLUMNS)
        )
        if get_table().exists():
            get_table().append(
                _filter_new_rows(materialize(deduped_df), get_table()), batch_id
            )
        else:
            get_table(
                in_place=meets_min_rows_per_file(batch_df, _RAW_SALE_DAY_EXPR)
            ).append(deduped_df, batch_id)

    with limit_task_size(raw.sparkSession):
        process_available_batches(
            raw.select(*LISTING_COLUMNS), folder / "_checkpoint", append_batch
        )
    return get_table().read().drop("row_hash")


def apply_mapping_changes(changes: DataFrame, mapping: VersionedTable) -> None:
    """Apply a stream of upserts, reassignments and revocations to the stored mapping, regardless of arrival order.

    The last applied change ID per user or group is stored alongside the mapping, even after a revocation,
    so stale changes that arrive late are ignored. The mapping is written first: replaying a batch after
    a failure between the two writes only reapplies the same changes.
    """
    create_mapping_if_absent(mapping)
    state_table = VersionedTable(mapping.folder / "_applied_changes")
    empty_state_df = literal_table(
        mapping.spark, [], "user_or_group string, applied_id bigint"
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        state_df = state_table.read() if state_table.exists() else empty_state_df
        incoming_df = latest_changes(batch_df, "upsert", "reassign", "revoke").join(
            state_df, list(GRANT_KEY), "left"
        )
        pending_df = materialize(
            incoming_df.filter("applied_id IS NULL OR applied_id < change_id")
        )
        upserts_df = pending_df.filter("change_kind != 'revoke'").select(*GRANT_COLUMNS)
        mapping.replace(
            mapping.read()
            .join(pending_df, list(GRANT_KEY), "left_anti")
            .unionByName(upserts_df)
        )
        state_table.replace(
            replace_by_key(
                state_df,
                pending_df.selectExpr(*GRANT_KEY, "change_id AS applied_id"),
                GRANT_KEY,
            )
        )

    process_available_batches(changes, mapping.folder / "_checkpoint", apply_batch)


def stream_dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the listing stream. Corrections differ in at least one column, so they are kept."""
    raw = stream_table(spark, data_dir, "car_listings")
    return append_new_listings(raw, create_scratch_folder(spark, "unique_listings"))


def stream_mapping_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct access grants after applying all changes in the stream."""
    initial_grants = read_table(spark, data_dir, "user_group_mapping").distinct()
    mapping = create_mapping_if_absent(
        create_scratch_table(spark, "user_group_mapping"), initial_grants
    )
    apply_mapping_changes(stream_table(spark, data_dir, "mapping_changes"), mapping)
    return mapping.read()
