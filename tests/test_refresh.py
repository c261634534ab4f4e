"""Stored marts and snapshots stay in sync with their sources and refresh incrementally."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from forecourt.jobs import lifecycle, refresh, serving
from forecourt.plans.calendar import build_calendar
from forecourt.plans.listings import with_sale_date
from forecourt.plans.marts import (
    GROUP_SCORECARD,
    LISTINGS_DETAIL,
    MARTS,
    MODEL_PERFORMANCE,
)
from forecourt.session import session_settings
from forecourt.sources.stored import PartitionLayout, StreamTable
from forecourt.sources.tables import literal_table
from forecourt.warehouse import Warehouse
from tests.support import (
    make_dealer,
    make_input_df,
    write_landing_files,
    make_listing,
    collect_sorted,
    inject_failure_after,
)


def write_daily_export(warehouse, day, *listings):
    lines = [
        f"{listing_id},{price},0,CON-{group},GRP-{group},Veltrane,Brisanne,I"
        for listing_id, price, group in listings
    ]
    header = "listing_id,price,km,concession_id,group_id,brand,model,version"
    write_landing_files(
        warehouse.landing,
        {f"sales/sale_date={day}/export.csv": "\n".join([header, *lines])},
    )


def get_table_versions(warehouse):
    return {name: table.number() for name, table in warehouse.tables().items()}


def collect_table_rows(warehouse):
    return {
        name: collect_sorted(table.read()) for name, table in warehouse.tables().items()
    }


def inject_write_failure(monkeypatch, table_name):
    original_write = PartitionLayout.write

    def write_then_fail(layout, df, folder):
        original_write(layout, df, folder)
        if f"/{table_name}/" in folder.path:
            raise OSError("disk full")

    monkeypatch.setattr(PartitionLayout, "write", write_then_fail)


@pytest.fixture
def warehouse(spark):
    warehouse = Warehouse.scratch(spark)
    dealers = [make_dealer(f"CON-{i}", f"GRP-{i}") for i in (1, 2)]
    warehouse.table("dim_concession").replace(
        make_input_df(spark, "dim_concession", dealers)
    )
    warehouse.table("dim_date").replace(build_calendar(spark))
    write_daily_export(warehouse, "2025-10-04", ("A", 100, 1), ("B", 200, 2))
    write_daily_export(warehouse, "2025-11-04", ("C", 300, 1))
    lifecycle.update_warehouse(warehouse)
    return warehouse


def test_interrupted_update_resumes_and_matches_full_refresh(warehouse, monkeypatch):
    versions_before = get_table_versions(warehouse)
    november_files = [
        warehouse.mart(mart).read(["2025-11"]).inputFiles() for mart in MARTS
    ]
    write_daily_export(warehouse, "2025-10-06", ("C", 900, 1))
    write_daily_export(warehouse, "2026-01-05", ("D", 400, 2))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        inject_write_failure(patch, GROUP_SCORECARD.name)
        lifecycle.update_warehouse(warehouse)
    assert all(
        get_table_versions(warehouse)[mart.snapshot_name]
        == versions_before[mart.snapshot_name]
        for mart in MARTS
    )

    refreshed_months = {
        mart: months
        for mart, months in refresh.refresh_marts(warehouse).items()
        if months
    }
    assert refreshed_months == {GROUP_SCORECARD: ["2025-10", "2026-01"]}
    assert [
        warehouse.mart(mart).read(["2025-11"]).inputFiles() for mart in MARTS
    ] == november_files
    assert ("listings_detail", 3, 3, 2, 1, 1) in collect_sorted(
        serving.refresh_snapshots(warehouse)
    )
    assert collect_sorted(
        warehouse.read(LISTINGS_DETAIL.refused_name).select("listing_id", "price")
    ) == [("C", 300), ("C", 900)]

    versions_after = get_table_versions(warehouse)
    incremental_rows = collect_table_rows(warehouse)
    lifecycle.update_warehouse(warehouse)
    assert get_table_versions(warehouse) == versions_after

    lifecycle.update_warehouse(warehouse, full_refresh=True)
    assert collect_table_rows(warehouse) == incremental_rows
    assert refresh.load_and_refresh(warehouse).bronze_counts.nb_checked == 0
    assert (warehouse.root / "loads/load-0").path in warehouse.superseded_folders()

    warehouse.start_new_load()
    with pytest.raises(RuntimeError, match="loaded anew"):
        refresh.refresh_marts(warehouse)


def test_dimension_update_rebuilds_only_dependent_marts(warehouse, monkeypatch):
    old_snapshot = collect_sorted(warehouse.read(LISTINGS_DETAIL.snapshot_name))
    dealers_df = refresh.apply_group_takeover(
        warehouse.read("dim_concession"), "GRP-1", "GRP-2", "Fusion"
    )
    refresh.republish_dimension(warehouse, "dim_concession", dealers_df)
    assert collect_sorted(refresh.compute_group_totals(warehouse)) == [
        ("concession_daily_kpis", "GRP-1", "Fusion", 3, 600),
        ("group_scorecard", "GRP-1", "Fusion", 2, 400),
        ("group_scorecard", "GRP-2", "Fusion", 1, 200),
        ("listings_detail", "GRP-1", "Fusion", 2, 400),
        ("listings_detail", "GRP-2", "Fusion", 1, 200),
    ]
    assert (
        warehouse.mart(MODEL_PERFORMANCE).number() == 1
        and warehouse.layers().silver.last_batch() == 0
    )

    serving.publish_snapshots(warehouse, keep_existing=True)
    assert {warehouse.table(mart.snapshot_name).number() for mart in MARTS} == {1}

    inject_write_failure(monkeypatch, LISTINGS_DETAIL.snapshot_name)
    with pytest.raises(OSError, match="disk full"):
        serving.publish_snapshots(warehouse)
    assert collect_sorted(warehouse.read(LISTINGS_DETAIL.snapshot_name)) == old_snapshot


def test_snapshot_rewrites_only_changed_months(spark, monkeypatch):
    warehouse = Warehouse.scratch(spark)
    mart = warehouse.mart(LISTINGS_DETAIL)
    snapshot = warehouse.table(LISTINGS_DETAIL.snapshot_name)

    def overwrite_month(month, listing_ids):
        rows = [
            (listing_id, date(2025, month, 1), "CON-1", "GRP-1")
            for listing_id in listing_ids
        ]
        df = literal_table(
            spark,
            rows,
            "listing_id string, sale_date date, concession_id string, group_id string",
        )
        mart.replace(df, [f"2025-{month}"])

    def publish():
        periods_before = snapshot.current().periods if snapshot.exists() else {}
        serving.publish_snapshot(warehouse, LISTINGS_DETAIL)
        return "".join(
            row[0] for row in collect_sorted(snapshot.read())
        ), snapshot.current().changed_since(periods_before)

    overwrite_month(10, "AB")
    overwrite_month(11, ["C", "X", "X", None])
    assert publish() == ("ABC", ["2025-10", "2025-11"])
    overwrite_month(12, "D")
    assert publish() == ("ABCD", ["2025-12"])
    overwrite_month(12, "AD")
    assert publish() == ("BCD", ["2025-10", "2025-12"])
    overwrite_month(12, "")
    assert publish() == ("ABC", ["2025-10", "2025-12"])

    overwrite_month(12, "B")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        inject_write_failure(patch, LISTINGS_DETAIL.snapshot_name)
        publish()
    assert publish()[0] == "AC"


def test_added_columns_reach_silver_after_schema_evolution(spark):
    warehouse = Warehouse.scratch(spark)

    def load_csv(name, content, evolve_schema):
        write_landing_files(
            warehouse.landing, {f"sales/sale_date=2026-01-02/{name}.csv": content}
        )
        if evolve_schema:
            refresh.adopt_landed_schema(warehouse)
        warehouse.layers().load_landed(warehouse.landing)
        return warehouse.layers().silver.read()

    assert (
        "added"
        not in load_csv(
            "a", "listing_id,price,km,nb portes\nA,1,0,3", evolve_schema=False
        ).columns
    )
    load_csv("b", "listing_id,price,km,nb portes\nB,1,0,5", evolve_schema=True)
    silver_df = load_csv(
        "c", "listing_id,remise,price,km,Remise\nC,2.5,1,0,oui", evolve_schema=True
    )
    typed_df = silver_df.select(
        "listing_id",
        *[
            refresh.get_added_column(warehouse, name)
            for name in ("nb portes", "remise")
        ],
    )
    assert typed_df.dtypes[1:] == [("nb portes", "int"), ("remise", "double")]
    assert collect_sorted(typed_df) == [
        ("A", None, None),
        ("B", 5, None),
        ("C", None, 2.5),
    ]

    extra_columns = {f"option {i}": str(i) for i in range(150)}
    silver_df = load_csv(
        "d",
        f"listing_id,price,km,{','.join(extra_columns)}\nD,1,0,{','.join(extra_columns.values())}",
        evolve_schema=True,
    )
    assert silver_df.filter("listing_id = 'D'").first().added == extra_columns


def test_small_update_appends_rows_and_validates_only_affected_keys(
    warehouse, monkeypatch
):
    table_names = (LISTINGS_DETAIL.name, LISTINGS_DETAIL.snapshot_name)
    october_files = {
        name: set(warehouse.table(name).read(["2025-10"]).inputFiles())
        for name in table_names
    }
    checked_keys = []
    original_key_violations = serving.key_violations

    def spy_key_violations(df, key):
        checked_keys.extend(
            collect_sorted(df.select(*key)) if list(key) == ["listing_id"] else []
        )
        return original_key_violations(df, key)

    monkeypatch.setattr(serving, "key_violations", spy_key_violations)
    write_daily_export(warehouse, "2025-10-06", ("C", 900, 1), ("D", 400, 2))
    lifecycle.update_warehouse(warehouse)
    assert checked_keys == [("C",), ("C",), ("D",)]
    assert all(
        october_files[name] < set(warehouse.table(name).read(["2025-10"]).inputFiles())
        for name in table_names
    )
    assert collect_sorted(
        warehouse.read(LISTINGS_DETAIL.snapshot_name).select("listing_id")
    ) == [("A",), ("B",), ("D",)]


def test_replace_days_removes_old_rows_even_if_interrupted(spark, warehouse):
    write_daily_export(warehouse, "2025-10-06", ("A", 700, 1))
    lifecycle.update_warehouse(warehouse)
    new_rows = [
        make_listing(concession_id="CON-1", price="5", segment=None),
        make_listing(sale_date="2025-11-04", price="0"),
    ]
    replacement_df = make_input_df(spark, "car_listings", new_rows)
    with inject_failure_after(StreamTable, "remove"), pytest.raises(InterruptedError):
        lifecycle.replace_days(warehouse, replacement_df)
    lifecycle.update_warehouse(warehouse)
    totals = collect_sorted(lifecycle.compute_table_totals(warehouse, by_month=True))
    assert len(totals) == 10 and {
        (month, revenue) for _, month, _, revenue in totals
    } == {("2025-10", 705)}

    warehouse.landing.replace_days(with_sale_date(replacement_df))
    lifecycle.update_warehouse(warehouse)
    assert (
        collect_sorted(lifecycle.compute_table_totals(warehouse, by_month=True))
        == totals
    )


def test_snapshot_files_are_clustered_by_group_and_month(spark):
    warehouse = Warehouse.scratch(spark)
    columns = [
        "string(id) AS listing_id",
        "make_date(2025, 10 + id % 3, 1) AS sale_date",
        "string(id % 8) AS group_id",
    ]
    warehouse.mart(LISTINGS_DETAIL).replace(
        spark.range(4800).selectExpr(*columns, "string(id % 7) AS concession_id")
    )
    many_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with session_settings(spark, many_files_conf):
        serving.publish_snapshot(warehouse, LISTINGS_DETAIL)
    snapshot = warehouse.table(LISTINGS_DETAIL.snapshot_name)
    group_id_stats = [
        pq.read_metadata(path).row_group(0).column(2).statistics
        for path in snapshot.read().inputFiles()
    ]
    assert (
        sum(stats.min <= "3" <= stats.max for stats in group_id_stats)
        <= 9
        < 24
        <= len(group_id_stats)
    )
    assert len(snapshot.read(["2025-11"]).inputFiles()) <= 10
