"""Serving snapshots: a full copy of each mart with its primary key enforced."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.sql_text import quote_literal
from forecourt.jobs.exports import publish_dimensions
from forecourt.jobs.refresh import write_marts
from forecourt.operators.aggregates import summarize
from forecourt.operators.keyed import key_violations, split_by_violations, union_all
from forecourt.plans.listings import read_clean_listings
from forecourt.plans.marts import LISTINGS_DETAIL, MARTS, Mart, compute_mart
from forecourt.security.mapping import create_mapping_if_absent, upsert_grants
from forecourt.security.roles import totals_per_role
from forecourt.security.views import create_views, build_role_snapshot_views
from forecourt.session import (
    limit_task_size,
    broadcast_if_small,
    materialize,
    map_concurrently,
)
from forecourt.sources.stored import PartitionLayout, PartitionFolders, Version
from forecourt.sources.tables import read_table
from forecourt.warehouse import Warehouse

# Above this many rows per write, a group fills whole data pages in each task's file, so reads need no range partitioning.
MAX_RANGED_ROWS = 1_000_000


def publish_snapshot(warehouse: Warehouse, mart: Mart) -> None:
    """Sync `<mart>_synced` with the mart, quarantining rows with null or duplicate keys in `<mart>_refused`.

    Readers switch to the new snapshot atomically, and unchanged files are shared between versions.
    New mart rows are appended. A month is copied again only if it was rewritten in the mart,
    or if the validation result for one of its existing rows has changed.
    """
    source = warehouse.mart(mart)
    snapshot = warehouse.table(mart.snapshot_name)
    quarantine = warehouse.table(mart.refused_name, PartitionLayout(mart.layout.period))
    version = source.current()
    last_sync = snapshot.notes()
    metadata = {"mart_periods": version.periods}
    if last_sync == metadata:
        snapshot.register()
        return
    retained_months = last_sync and last_sync[
        "mart_periods"
    ].keys() - version.rewritten_since(last_sync["mart_periods"])
    with limit_task_size(warehouse.spark, source.read().count()):
        # If a previous run failed between its two writes, the quarantine table is out of sync with the snapshot.
        if not retained_months or quarantine.notes() != last_sync:
            months, source_df = None, source.read()
            violations_df = materialize(key_violations(source_df, mart.key))
        elif not mart.key_spans_months:
            months = version.changed_since(last_sync["mart_periods"])
            source_df = source.read(months)
            violations_df = materialize(key_violations(source_df, mart.key))
        else:
            months, source_df, violations_df = _changes_across_months(
                warehouse, mart, version, last_sync["mart_periods"]
            )
    valid_df, rejected_df = split_by_violations(source_df, violations_df, mart.key)
    quarantine.extend(rejected_df, months, metadata)
    layout = replace(mart.snapshot_layout, in_place=source_df.count() > MAX_RANGED_ROWS)
    warehouse.table(mart.snapshot_name, layout).extend(valid_df, months, metadata)


def _changes_across_months(
    warehouse: Warehouse,
    mart: Mart,
    version: Version,
    synced_partitions: PartitionFolders,
) -> tuple[set[str], DataFrame, DataFrame]:
    """Return the months to overwrite, the rows to write and their key violations, for keys that can span months.

    Validity can only change for the keys of new rows and of quarantined rows that may have been deleted.
    Stored keys are semi-joined against those, so a typical update does not shuffle the keys of unaffected rows.
    """
    source = warehouse.mart(mart)
    quarantine = warehouse.table(mart.refused_name)
    key_cols = list(mart.key)
    rewritten_months = version.rewritten_since(synced_partitions)
    delta = version.added_since(synced_partitions)
    affected_keys_df = (
        source.read(version=delta)
        .select(key_cols)
        .union(quarantine.read(rewritten_months).select(key_cols))
    )
    affected_keys_df = broadcast_if_small(affected_keys_df.distinct())
    violations_df = broadcast_if_small(
        key_violations(
            source.read().join(affected_keys_df, key_cols, "left_semi"), key_cols
        ).select(key_cols)
    )

    retained_months = synced_partitions.keys() - rewritten_months
    newly_invalid_df = (
        warehouse.table(mart.snapshot_name)
        .read(retained_months)
        .join(violations_df, key_cols, "left_semi")
    )
    newly_valid_df = (
        quarantine.read(retained_months)
        .join(affected_keys_df, key_cols, "left_semi")
        .join(violations_df, key_cols, "left_anti")
    )
    months = {
        *rewritten_months,
        *mart.layout.periods_in(newly_invalid_df.unionByName(newly_valid_df)),
    }
    source_df = source.read(months).unionByName(
        source.read(delta.periods.keys() - months, delta)
    )
    existing_violations_df = (
        quarantine.read(months)
        .join(affected_keys_df, key_cols, "left_anti")
        .select(key_cols)
    )
    return (
        months,
        source_df,
        materialize(violations_df.union(existing_violations_df).distinct()),
    )


def publish_snapshots(warehouse: Warehouse, keep_existing: bool = False) -> None:
    """Publish all four snapshots. A failed sync leaves its previous snapshot in place and fails the job."""
    pending_marts = [
        mart
        for mart in MARTS
        if not (keep_existing and warehouse.table(mart.snapshot_name).exists())
    ]
    map_concurrently(
        warehouse.spark, lambda mart: publish_snapshot(warehouse, mart), pending_marts
    )


def refresh_snapshots(warehouse: Warehouse) -> DataFrame:
    """Refresh existing snapshots and return per-mart counts of rows before and after, and of keys added and removed."""
    old_versions = {
        mart: warehouse.table(mart.snapshot_name).current() for mart in MARTS
    }
    publish_snapshots(warehouse)
    # The diff aggregates over every key, so materialize it while the task size limit applies.
    with limit_task_size(warehouse.spark, warehouse.read(LISTINGS_DETAIL.name).count()):
        return materialize(
            union_all(
                _diff_snapshot(warehouse, mart, old_versions[mart]) for mart in MARTS
            )
        )


def _diff_snapshot(warehouse: Warehouse, mart: Mart, old_version: Version) -> DataFrame:
    """Diff a snapshot against `old_version`, comparing keys in changed months and only counting rows in the rest."""
    snapshot = warehouse.table(mart.snapshot_name)
    changed_months = snapshot.current().changed_since(old_version.periods)
    old_df = snapshot.read(changed_months, old_version).selectExpr(
        *mart.key, "true AS was_in", "false AS is_in"
    )
    new_df = snapshot.read(changed_months).selectExpr(
        *mart.key, "false AS was_in", "true AS is_in"
    )
    diff_df = summarize(
        old_df.unionByName(new_df),
        mart.key,
        was_in="bool_or(was_in)",
        is_in="bool_or(is_in)",
    )
    unchanged_df = snapshot.read(
        old_version.periods.keys() - changed_months
    ).selectExpr("true AS was_in", "true AS is_in")
    rejected_df = warehouse.read(mart.refused_name).selectExpr(
        "false AS was_in", "false AS is_in"
    )
    return union_all([diff_df.drop(*mart.key), unchanged_df, rejected_df]).selectExpr(
        f"{quote_literal(mart.name)} AS mart",
        "count_if(was_in) AS rows_before",
        "count_if(is_in) AS rows_after",
        "count_if(NOT was_in AND NOT is_in) AS nb_refused",
        "count_if(is_in AND NOT was_in) AS nb_added",
        "count_if(was_in AND NOT is_in) AS nb_removed",
    )


def write_roles(warehouse: Warehouse, roles_df: DataFrame) -> None:
    """Write the service roles and upsert a grant for each role's group into the access mapping."""
    warehouse.table("sp_group_mapping").replace(roles_df)
    enriched_df = roles_df.join(
        warehouse.read("dim_concession_group").select("group_id", "group_name"),
        "group_id",
        "left",
    )
    grants_df = enriched_df.selectExpr(
        "sp_role AS user_or_group", "group_id", "group_name", "false AS is_admin"
    )
    upsert_grants(warehouse.table("user_group_mapping"), grants_df)


def set_up_roles(warehouse: Warehouse, roles_df: DataFrame) -> None:
    """Write the service roles and create their views."""
    write_roles(warehouse, roles_df)
    create_views(warehouse, build_role_snapshot_views)


def set_up_serving(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Publish missing snapshots, set up the roles, and return the visible totals per role and snapshot."""
    spark = warehouse.spark
    publish_snapshots(warehouse, keep_existing=True)
    create_mapping_if_absent(
        warehouse.table("user_group_mapping"),
        read_table(spark, data_dir, "user_group_mapping"),
    )
    set_up_roles(warehouse, read_table(spark, data_dir, "sp_group_mapping"))
    snapshots = {mart: warehouse.read(mart.snapshot_name) for mart in MARTS}
    return totals_per_role(snapshots, warehouse.read("sp_group_mapping"))


def create_warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the dimensions and all four marts built from the listing history."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    publish_dimensions(warehouse, data_dir)
    write_marts(warehouse, read_clean_listings(spark, data_dir))
    return warehouse


def snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the listing mart's serving snapshot, which holds the listings with a unique, non-null ID."""
    warehouse = Warehouse.scratch(spark)
    warehouse.mart(LISTINGS_DETAIL).replace(
        compute_mart(spark, data_dir, LISTINGS_DETAIL)
    )
    publish_snapshot(warehouse, LISTINGS_DETAIL)
    return warehouse.read(LISTINGS_DETAIL.snapshot_name)


def serving_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the serving layer from the listing history and return the totals visible to each service role."""
    return set_up_serving(create_warehouse_with_marts(spark, data_dir), data_dir)
