"""Large tables avoid full shuffles and are spread across enough tasks. All listings are synthetic."""

from collections import Counter
from contextlib import ExitStack
from gzip import decompress
from pathlib import Path
from re import search
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from forecourt import session
from forecourt.jobs import corrections, exports, refresh, serving
from forecourt.operators import keyed, sieve
from forecourt.plans import audits, listings
from forecourt.plans.calendar import build_calendar
from forecourt.plans.listings import clean
from forecourt.plans.marts import DAILY_KPIS, LISTINGS_DETAIL
from forecourt.session import session_settings
from forecourt.sources.landing import HISTORY_COLUMNS
from forecourt.sources.tables import stream_table
from forecourt.streaming import changes
from forecourt.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    make_dealer,
    append_input_file,
    make_input_df,
    write_landing_files,
    make_listing,
    get_query_plan,
    collect_sorted,
)


@pytest.fixture
def written(monkeypatch):
    """Capture each write's query plan by output path. Plans are read from stdout, so concurrent writes need a lock."""
    plans, stdout_lock = {}, Lock()

    def make_write_spy(original_write):
        def spy_write(writer, path):
            with stdout_lock:
                plans[path] = get_query_plan(writer._df)
            original_write(writer, path)

        return spy_write

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            make_write_spy(getattr(DataFrameWriter, file_format)),
        )
    return plans


@pytest.fixture
def warehouse(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.table("dim_concession").replace(
        make_input_df(spark, "dim_concession", [make_dealer("CON-000", "GRP-01")])
    )
    warehouse.table("dim_date").replace(build_calendar(spark))
    return warehouse


def generate_raw_listings(spark, num_rows, **overrides):
    """Generate raw listings with unique IDs in two partitions. `overrides` are SQL expressions over the row number `id`."""
    columns = {name: f"'{value}'" for name, value in make_listing().items()}
    columns |= {
        "listing_id": "string(id)",
        "arrived_at": "TIMESTAMP_NTZ '2025-10-05'",
    } | overrides
    return spark.range(num_rows, numPartitions=2).selectExpr(
        *[f"{sql} AS {name}" for name, sql in columns.items()]
    )


def get_last_write_plan(write_plans, path_fragment):
    return [plan for path, plan in write_plans.items() if path_fragment in path][-1]


def test_large_marts_are_written_sorted_and_compressed_without_rebalance(
    spark, warehouse, written
):
    refresh.write_marts(
        warehouse,
        clean(
            generate_raw_listings(
                spark, 40, sale_date="concat('2025-10-', 29 - id % 20)"
            )
        ),
    )
    for mart in (LISTINGS_DETAIL, DAILY_KPIS):
        assert "REBALANCE" not in get_last_write_plan(written, f"/{mart.name}/")
        for path in warehouse.read(mart.name).inputFiles():
            days = pq.read_table(path)["sale_date"].to_pylist()
            assert (
                days == sorted(days)
                and pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
            )


def test_limit_task_size_caps_but_never_increases_task_size(spark):
    keys = (
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
        "shuffle.partitions",
    )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2k"}
    ), session.limit_task_size(spark, 10**8):
        assert [int(spark.conf.get(f"spark.sql.{key}")) for key in keys] == [
            2048,
            16 << 20,
            201,
        ]


def test_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    first, second = ExitStack(), ExitStack()
    with first, second:
        for stack in (first, second):
            stack.enter_context(session_settings(spark, {key: "1"}))
        first.close()
        assert spark.conf.get(key, None) == "1"
    assert spark.conf.get(key, None) is None


def test_key_validation_partitions_scale_with_row_count(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    append_input_file(
        tmp_path,
        "car_listings",
        generate_raw_listings(spark, 200, listing_id="string(id % 199)").toArrow(),
    )
    append_input_file(
        tmp_path,
        "dim_concession",
        make_arrow_table("dim_concession", [make_dealer("CON-000", "GRP-01")]),
    )
    assert collect_sorted(audits.snapshot_key_violations(spark, tmp_path)) == [
        ("listings_detail", "0", 2, False)
    ]
    assert search(
        r"hashpartitioning\(listing_id#\d+, 21\)",
        get_last_write_plan(written, "/step-"),
    )


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    unmatched_df, candidates_df = sieve.prefilter_by_keys(
        spark.range(200_000), spark.range(0, 200_000, 4), ["id"]
    )
    assert unmatched_df.filter("id % 4 = 0").isEmpty()
    assert 50_000 <= candidates_df.count() == 200_000 - unmatched_df.count() < 50_100


@pytest.mark.parametrize("saturated", [False, True])
def test_split_is_exact_when_violations_are_too_large_to_broadcast(
    spark, monkeypatch, saturated
):
    monkeypatch.setattr(keyed, "fits_broadcast", lambda df: False)
    if saturated:
        monkeypatch.setattr(sieve, "_WORD", "(_hash & 1)")
    df = spark.range(1000).selectExpr("nullif(id % 900, 500) AS key", "id")
    valid_df, rejected_df = keyed.split_by_violations(
        df, keyed.key_violations(df, ["key"]), ["key"]
    )
    assert collect_sorted(valid_df) == [(n, n) for n in range(100, 900) if n != 500]
    assert collect_sorted(rejected_df.select("id")) == list(
        zip([*range(100), 500, *range(900, 1000)])
    )


def test_history_export_is_gzipped_and_loads_alongside_plain_csv(spark, warehouse):
    exports.export_history(
        warehouse,
        generate_raw_listings(spark, 3, brand=r"if(id = 0, 'two\nlines', ' é, ')"),
    )
    files = Path(warehouse.landing.sales.path).glob("sale_date=2025-10-04/*.csv.gz")
    assert [
        decompress(path.read_bytes()).decode().splitlines()[0] for path in files
    ] == [",".join(HISTORY_COLUMNS)] * 2
    write_landing_files(
        warehouse.landing,
        {"sales/sale_date=2025-10-04/late.csv": "listing_id,price,km\n3,1,0"},
    )
    warehouse.layers().load_landed(warehouse.landing)
    loaded_df = warehouse.layers().silver.read().select("listing_id", "brand")
    assert collect_sorted(loaded_df) == [
        ("0", "two\nlines"),
        ("1", " é, "),
        ("2", " é, "),
        ("3", None),
    ]


def test_row_numbering_spreads_large_groups_across_partitions(spark):
    df = spark.range(6000).selectExpr("if(id < 10, 'small', 'large') AS audience", "id")
    numbered_df = keyed.number_rows(df, "audience", ["id"], "row_no", range_rows=100)
    rows = collect_sorted(
        numbered_df.selectExpr("id", "row_no", "spark_partition_id()")
    )
    assert [row_no for _, row_no, _ in rows] == [*range(1, 11), *range(1, 5991)]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 1000


def test_rebuilt_mart_is_validated_once_and_diffed_in_enough_partitions(
    spark, warehouse, written, monkeypatch
):
    refresh.write_marts(warehouse, clean(generate_raw_listings(spark, 150)))
    serving.publish_snapshots(warehouse)
    refresh.write_marts(
        warehouse,
        clean(generate_raw_listings(spark, 200, listing_id="string(id % 199)")),
    )
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    monkeypatch.setattr(
        serving,
        "_changes_across_months",
        lambda *_: pytest.fail("No stored month is left to probe"),
    )
    assert ("listings_detail", 150, 198, 2, 49, 1) in collect_sorted(
        serving.refresh_snapshots(warehouse)
    )
    plan = get_last_write_plan(written, "/step-")
    assert "was_in" in plan and search(r"hashpartitioning\(listing_id#\d+, 21\)", plan)


def test_merge_joins_only_candidate_target_rows(spark, folder, monkeypatch):
    joined_keys = []

    def spy_replace_by_key(target, source, key):
        joined_keys.extend(collect_sorted(target.select(*key)))
        return keyed.replace_by_key(target, source, key)

    monkeypatch.setattr(corrections, "replace_by_key", spy_replace_by_key)
    table = corrections.current_listings(folder, generate_raw_listings(spark, 100))
    landing_file = {
        "file_path": "sales/sale_date=2025-10-04/a.csv",
        "content": "listing_id,price,km\n7,1,0\nnew,2,0",
    }
    outcomes_df = corrections.merge_corrections(
        table, make_input_df(spark, "landing_files", [landing_file])
    )
    assert collect_sorted(outcomes_df) == [
        ("7", "updated"),
        ("new", "inserted"),
    ] and joined_keys == [("7",)]
    assert collect_sorted(table.read().selectExpr("count(*)", "sum(price)")) == [
        (101, 990_003)
    ]


@pytest.mark.parametrize(("nb_days", "is_gathered"), [(2, False), (20, True)])
def test_history_export_rebalances_by_day_only_to_avoid_small_files(
    spark, warehouse, written, nb_days, is_gathered
):
    raw_df = generate_raw_listings(
        spark, 10_000, sale_date=f"concat('2025-10-', 10 + id % {nb_days})"
    )
    assert exports.export_history(warehouse, raw_df) == 10_000
    assert ("REBALANCE" in get_last_write_plan(written, "/landing/")) == is_gathered
    assert collect_sorted(warehouse.landing.read_history()) == collect_sorted(
        raw_df.drop("arrived_at")
    )


@pytest.mark.parametrize("has_room", [True, False])
def test_listings_are_shuffled_only_if_dealers_are_too_large_to_broadcast(
    spark, warehouse, written, monkeypatch, has_room
):
    if not has_room:
        monkeypatch.setattr(session, "MAX_DIMENSION_BYTES", 10)
    listings_df = session.materialize(clean(generate_raw_listings(spark, 20)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        refresh.write_marts(warehouse, listings_df)
    assert (
        "hashpartitioning(concession_id"
        not in get_last_write_plan(written, "/listings_detail/")
    ) == has_room
    assert (
        "listings_detail",
        "GRP-01",
        "Groupe GRP-01",
        20,
        200_000,
    ) in collect_sorted(refresh.compute_group_totals(warehouse))


def test_backlog_is_deduplicated_without_rebalancing_by_day(
    spark, tmp_path, folder, written
):
    raw_df = generate_raw_listings(
        spark, 5000, listing_id="string(id % 4990)", price="if(id = 4999, '1', '2')"
    )
    append_input_file(tmp_path, "car_listings", raw_df.toArrow())
    deduplicated_df = changes.append_new_listings(
        stream_table(spark, tmp_path, "car_listings"), folder
    )
    assert (
        collect_sorted(deduplicated_df)
        == sorted(set(collect_sorted(raw_df.drop("arrived_at"))))
        and deduplicated_df.count() == 4991
    )
    assert "REBALANCE" not in get_last_write_plan(written, "/batches/")


def test_only_listings_with_duplicate_ids_are_sorted(spark, monkeypatch):
    ranked_keys = []

    def spy_first_per_key(df, key, order):
        ranked_keys.extend(collect_sorted(df.select(*key)))
        return keyed.first_per_key(df, key, order)

    monkeypatch.setattr(listings, "first_per_key", spy_first_per_key)
    raw_df = generate_raw_listings(
        spark, 102, listing_id="nullif(string(id % 100), '0')", price="string(900 - id)"
    )
    latest_prices = dict(
        collect_sorted(
            listings.get_latest_per_listing(raw_df).select("listing_id", "price")
        )
    )
    assert latest_prices == {None: "800", "1": "799"} | {
        str(n): str(900 - n) for n in range(2, 100)
    }
    assert ranked_keys == [(None,), (None,), ("1",), ("1",)]


def test_large_snapshot_is_sorted_by_group_and_key_without_shuffle(
    spark, warehouse, written, monkeypatch
):
    monkeypatch.setattr(serving, "MAX_RANGED_ROWS", 100)
    raw_df = generate_raw_listings(
        spark, 200, listing_id="string(id % 199)", group_id="string(id % 3)"
    )
    warehouse.mart(LISTINGS_DETAIL).replace(clean(raw_df))
    serving.publish_snapshot(warehouse, LISTINGS_DETAIL)
    assert not search(
        r"\bExchange", get_last_write_plan(written, "/listings_detail_synced/")
    )
    snapshot_df = warehouse.read(LISTINGS_DETAIL.snapshot_name)
    assert collect_sorted(snapshot_df.selectExpr("int(listing_id)")) == list(
        zip(range(1, 199))
    )
    for path in snapshot_df.inputFiles():
        keys = [
            (row["group_id"], row["listing_id"])
            for row in pq.read_table(path).to_pylist()
        ]
        assert keys == sorted(keys)
