"""Updates to the stored access mapping. A failed update leaves the previous mapping in place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql_text import in_predicate
from forecourt.operators.keyed import first_per_key, replace_by_key, upsert
from forecourt.session import materialize
from forecourt.sources.stored import VersionedTable, create_scratch_table
from forecourt.sources.tables import SCHEMAS, literal_table, read_table

GRANT_KEY = ("user_or_group",)
GRANT_COLUMNS = (*GRANT_KEY, "group_id", "group_name", "is_admin")


def create_grants_df(
    spark: SparkSession, *rows: tuple[str, str | None, str | None, bool]
) -> DataFrame:
    """Build grants from (user_or_group, group_id, group_name, is_admin) rows. Names are never interpolated into SQL."""
    return literal_table(spark, rows, SCHEMAS["user_group_mapping"])


def latest_changes(changes_df: DataFrame, *kinds: str) -> DataFrame:
    """Filter changes to the given kinds and return the one with the highest `change_id` for each principal."""
    return first_per_key(
        changes_df.filter(in_predicate("change_kind", kinds)),
        GRANT_KEY,
        [F.desc("change_id")],
    )


def create_mapping_if_absent(
    table: VersionedTable, initial_df: DataFrame | None = None
) -> VersionedTable:
    """Create the table from `initial_df`, or empty if it is omitted. An existing mapping is left unchanged."""
    if not table.exists():
        table.replace(
            create_grants_df(table.spark) if initial_df is None else initial_df
        )
    return table


def add_grants(table: VersionedTable, grants_df: DataFrame) -> None:
    """Append `grants_df` to the mapping, preserving all existing grants."""
    table.replace(
        create_mapping_if_absent(table)
        .read()
        .unionByName(grants_df.select(*GRANT_COLUMNS))
    )


def upsert_grants(table: VersionedTable, grants_df: DataFrame) -> None:
    """Upsert `grants_df` by principal: update matching rows, insert new principals and keep all other rows."""
    current_df = create_mapping_if_absent(table).read()
    table.replace(upsert(current_df, grants_df, GRANT_KEY))


def reassign_grants(table: VersionedTable, grants_df: DataFrame) -> None:
    """Replace all existing grants of the principals in `grants_df` with the given rows."""
    current_df = create_mapping_if_absent(table).read()
    table.replace(
        replace_by_key(current_df, grants_df.select(*GRANT_COLUMNS), GRANT_KEY)
    )


def _create_scratch_mapping(spark: SparkSession, data_dir: str) -> VersionedTable:
    initial_df = read_table(spark, data_dir, "user_group_mapping")
    return create_mapping_if_absent(
        create_scratch_table(spark, "user_group_mapping"), initial_df
    )


def mapping_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mapping after applying the pending upserts."""
    table = _create_scratch_mapping(spark, data_dir)
    upsert_grants(
        table, latest_changes(read_table(spark, data_dir, "mapping_changes"), "upsert")
    )
    return table.read()


def mapping_reassign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mapping after applying the pending reassignments to another group or to admin."""
    table = _create_scratch_mapping(spark, data_dir)
    reassignments_df = latest_changes(
        read_table(spark, data_dir, "mapping_changes"), "reassign"
    )
    reassign_grants(table, materialize(reassignments_df))
    return table.read()
