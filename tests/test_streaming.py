"""Streaming results match batch results regardless of arrival order, batching or mid-batch failures."""

import os
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.plans.listings import with_sale_date
from forecourt.plans.listings_sql import QUALITY_RULE_REPORT
from forecourt.security.mapping import create_mapping_if_absent
from forecourt.sources.landing import LandingFolder
from forecourt.sources.stored import PartitionLayout, StreamTable, VersionedTable
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming import changes, changes_sql, layers_sql, totals, totals_sql
from forecourt.streaming.layers import (
    MedallionPipeline,
    RunCounts,
    ingest_landing_files,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    append_input_file,
    make_input_df,
    write_landing_files,
    make_listing,
    collect_sorted,
    inject_failure_after,
)


@pytest.fixture
def in_waves(spark, data_dir, tmp_path):
    """Stream a table in random order in two batches. The second fails between its write and checkpoint commit, then is retried."""

    def run_in_batches(table_name, run_stream, writer=VersionedTable, method="replace"):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        table = table.take(
            random.Random(4).sample(range(table.num_rows), table.num_rows)
        )
        append_input_file(tmp_path, table_name, table.slice(0, table.num_rows // 2))
        run_stream(stream_table(spark, tmp_path, table_name))
        append_input_file(tmp_path, table_name, table.slice(table.num_rows // 2))
        with inject_failure_after(writer, method), pytest.raises(
            StreamingQueryException
        ):
            run_stream(stream_table(spark, tmp_path, table_name))
        return run_stream(stream_table(spark, tmp_path, table_name)).toArrow()

    return run_in_batches


def test_layers_store_rows_and_rule_counts_exactly_once(in_waves, folder, duck):
    def run_stream(stream_df):
        pipeline = MedallionPipeline(folder)
        pipeline.load_bronze(stream_df)
        pipeline.load_silver()
        return (
            pipeline.silver.read()
            .filter("_ingestion_ts IS NOT NULL")
            .drop("_ingestion_ts")
        )

    assert_matches_sql(
        in_waves("car_listings", run_stream, StreamTable, "append"),
        duck,
        layers_sql.SILVER_LISTINGS,
    )
    counts_df = (
        MedallionPipeline(folder)
        .rule_counts()
        .groupBy("layer", "rule_name", "action")
        .sum("nb_checked", "nb_failed")
    )
    assert collect_sorted(counts_df) == sorted(duck.sql(QUALITY_RULE_REPORT).fetchall())


def test_batch_is_partitioned_by_month_when_months_exceed_open_file_limit(
    spark, tmp_path, folder
):
    days = [f"2025-{month:02}-04" for month in range(1, 13)]
    append_input_file(
        tmp_path,
        "car_listings",
        make_arrow_table(
            "car_listings", [make_listing(sale_date=day) for day in days * 3]
        ),
    )
    pipeline = MedallionPipeline(folder)
    pipeline.load_bronze(stream_table(spark, tmp_path, "car_listings"))
    assert [
        collect_sorted(pipeline.bronze.read([day[:7]]).select("sale_date"))
        for day in days
    ] == [[(day,)] * 3 for day in days]


def test_dealer_totals(spark, data_dir, in_waves, folder, duck):
    dealers_df = read_table(spark, data_dir, "dim_concession")
    result = in_waves(
        "car_listings",
        lambda raw_df: totals.update_dealer_totals(raw_df, dealers_df, folder),
    )
    assert_matches_sql(result, duck, totals_sql.STREAM_DEALER_DAILY_TOTALS)


def test_feed_quality(in_waves, folder, duck):
    result = in_waves(
        "car_listings", lambda raw_df: totals.update_feed_quality(raw_df, folder)
    )
    assert_matches_sql(result, duck, totals_sql.STREAM_QUALITY_MONITOR)


def test_hourly_cost(spark, data_dir, in_waves, folder, duck):
    prices_df = read_table(spark, data_dir, "list_prices")
    result = in_waves(
        "billing_usage",
        lambda usage_df: totals.update_hourly_cost(usage_df, prices_df, folder),
    )
    assert_matches_sql(result, duck, totals_sql.STREAM_HOURLY_COST)


def test_listings_are_deduplicated_across_runs(in_waves, folder, duck):
    run_stream = partial(changes.append_new_listings, folder=folder)
    result = in_waves("car_listings", run_stream, StreamTable, "append")
    assert_matches_sql(result, duck, changes_sql.STREAM_DEDUPE_LISTINGS)


def test_late_arriving_change_does_not_overwrite_newer_change(
    spark, data_dir, in_waves, folder, duck
):
    initial_df = read_table(spark, data_dir, "user_group_mapping").distinct()
    mapping = create_mapping_if_absent(VersionedTable(folder), initial_df)

    def run_stream(stream_df):
        changes.apply_mapping_changes(stream_df, mapping)
        return mapping.read()

    assert_matches_sql(
        in_waves("mapping_changes", run_stream),
        duck,
        changes_sql.STREAM_MAPPING_CHANGES,
    )


def test_late_arriving_older_grant_does_not_undo_revocation(spark, folder, tmp_path):
    mapping = VersionedTable(folder)
    for change_id, kind, expected in (
        (2, "revoke", []),
        (1, "upsert", []),
        (3, "upsert", [("ana",)]),
    ):
        change = {"change_id": change_id, "change_kind": kind, "user_or_group": "ana"}
        append_input_file(
            tmp_path, "mapping_changes", make_arrow_table("mapping_changes", [change])
        )
        changes.apply_mapping_changes(
            stream_table(spark, tmp_path, "mapping_changes"), mapping
        )
        assert collect_sorted(mapping.read().select("user_or_group")) == expected


def test_stream_without_files_produces_empty_table(spark, folder, tmp_path):
    assert (
        collect_sorted(
            totals.update_feed_quality(
                stream_table(spark, tmp_path, "car_listings"), folder
            )
        )
        == []
    )


def test_landing_files_are_tracked_by_path_regardless_of_modification_time(folder):
    landing = LandingFolder(folder / "landing")
    write_landing_files(
        landing, {"sales/sale_date=2026-01-02/a.csv": "km,price\n1,2\n"}
    )
    ingest_landing_files(landing, folder / "table")
    write_landing_files(
        landing, {"sales/sale_date=2026-01-02/b.csv": "price,km\n2,1\n"}
    )
    os.utime(Path(landing.sales.path, "sale_date=2026-01-02/b.csv"), (1e9, 1e9))
    for _ in range(2):
        loaded_df = ingest_landing_files(landing, folder / "table").selectExpr(
            "right(file_path, 5)", "km", "price"
        )
        assert collect_sorted(loaded_df) == [("a.csv", 1, 2), ("b.csv", 1, 2)]


def test_empty_landing_files_load_no_rows(folder):
    landing = LandingFolder(folder / "landing")
    pipeline = MedallionPipeline(folder)
    pipeline.load_landed(landing)
    write_landing_files(
        landing,
        {
            "sales/sale_date=2026-01-02/a.csv": "",
            "sales/sale_date=2026-01-02/b.csv": "\n",
        },
    )
    pipeline.load_landed(landing)
    assert pipeline.bronze_counts == pipeline.silver_counts == RunCounts(0, 0)
    assert collect_sorted(pipeline.silver.read()) == []


@pytest.mark.parametrize(
    ("writer", "method"), [(PartitionLayout, "write"), (StreamTable, "append")]
)
def test_day_replaced_after_interrupted_load_is_ingested_once(
    spark, folder, writer, method
):
    landing = LandingFolder(folder / "landing")
    write_landing_files(
        landing,
        {
            f"sales/sale_date=2025-10-0{day}/a.csv": f"listing_id,km,price\nOLD,0,{day}"
            for day in (3, 4)
        },
    )
    with inject_failure_after(writer, method), pytest.raises(StreamingQueryException):
        MedallionPipeline(folder).load_landed(landing)
    landing.replace_days(
        with_sale_date(
            make_input_df(
                spark, "car_listings", [make_listing(sale_date="2025-10-04", price="9")]
            )
        )
    )
    pipeline = MedallionPipeline(folder)
    pipeline.load_landed(landing)
    assert (
        collect_sorted(pipeline.bronze.read().select("price"))
        == collect_sorted(pipeline.silver.read().select("price"))
        == [(3,), (9,)]
    )
