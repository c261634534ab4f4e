"""Test landing folder reads and writes. File contents are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecourt.domain import LISTING_COLUMNS
from forecourt.jobs import exports
from forecourt.plans.deliveries import infer_schema
from forecourt.plans.listings import with_sale_date
from forecourt.session import session_settings
from forecourt.sources.archive import parse_file_listings
from forecourt.sources.folders import Folder
from forecourt.sources.landing import DAILY_COLUMNS, HISTORY_COLUMNS, LandingFolder
from forecourt.sources.tables import read_table
from forecourt.streaming.layers import ingest_landing_files
from forecourt.warehouse import Warehouse
from tests.odd_rows import TEXTS
from tests.support import (
    make_input_df,
    write_landing_files,
    make_listing,
    get_query_plan,
    collect_sorted,
)


@pytest.fixture
def landing(folder):
    return LandingFolder(folder / "sales/sale_date=2020-01-01/drop zone")


def read_partition_files(landing, day):
    return {
        path.name: path.read_text()
        for path in Path(landing.sales.path, f"sale_date={day}").glob("*.csv")
    }


def make_listings_for_days(spark, *days):
    return make_input_df(
        spark, "car_listings", [make_listing(sale_date=day) for day in days]
    )


@pytest.mark.parametrize("split_bytes", ["128m", "3000"])
def test_landing_read_matches_archive_for_any_split_size(
    spark, data_dir, landing, split_bytes
):
    contents = {
        "sales/sale_date=2026-01-01/late header.csv": "\n" * 7000
        + "km,price\n"
        + "1,2\n" * 2000,
        "sales/sale_date=2026-01-01/marked.csv": "\N{BYTE ORDER MARK}km,price\n3,4\n",
    }
    extra_df = make_input_df(
        spark,
        "landing_files",
        [{"file_path": path, "content": text} for path, text in contents.items()],
    )
    files_df = read_table(spark, data_dir, "landing_files").unionByName(extra_df)
    write_landing_files(
        landing, dict(files_df.select("file_path", "content").collect())
    )
    split_settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, split_settings):
        actual = collect_sorted(landing.read())
    assert actual == collect_sorted(
        parse_file_listings(files_df).select("file_path", *LISTING_COLUMNS)
    )


def test_export_round_trips_arbitrary_text(spark, landing):
    raw_df = make_input_df(
        spark,
        "car_listings",
        [make_listing(listing_id=text, nb_photos=text) for text in TEXTS] + [{}],
    )
    assert landing.replace_all(with_sale_date(raw_df)) == len(TEXTS) + 1
    empty_as_null_df = raw_df.select(
        *[F.nullif(name, F.lit("")).alias(name) for name in LISTING_COLUMNS]
    )
    expected_df = empty_as_null_df.fillna({"sale_date": "unknown"})
    assert (
        collect_sorted(landing.read_history())
        == collect_sorted(landing.read().drop("file_path"))
        == collect_sorted(expected_df)
    )
    headers = [
        (name.partition("-")[0], text.splitlines()[0])
        for name, text in read_partition_files(landing, "2025-10-04").items()
    ]
    assert sorted(headers) == [
        ("escaped", ",".join(HISTORY_COLUMNS)),
        ("part", ",".join(HISTORY_COLUMNS)),
    ]


def test_stream_ingests_each_file_once_and_preserves_text(landing, folder):
    names = [
        ".resent.csv",
        "_part=2.csv",
        "_resent.csv",
        "copy-of=plain.csv",
        "plain.csv",
    ]
    write_landing_files(
        landing,
        {f"sales/sale_date=2026-01-02/{name}": "brand\nx␊y%0A" for name in names},
    )
    for _ in range(2):
        ingested_df = ingest_landing_files(landing, folder / "table").select(
            "file_path", "brand"
        )
        assert collect_sorted(ingested_df) == [
            (f"sales/sale_date=2026-01-02/{name}", "x␊y%0A") for name in names
        ]


def test_landing_read_scans_once_without_sort_or_shuffle(landing):
    write_landing_files(landing, {"sales/sale_date=2026-01-02/a.csv": "price\n1"})
    plan_tree = get_query_plan(landing.read()).partition("\n\n")[0]
    assert (
        plan_tree.count("Scan text") == 1
        and "Sort" not in plan_tree
        and "Exchange" not in plan_tree
    )


def test_infers_schema_across_file_splits(spark, landing):
    write_landing_files(
        landing,
        {
            "sales/sale_date=2026-01-02/a.csv": "remise,note\n"
            + "1,\n" * 5000
            + "2.5,ok"
        },
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = landing.read_fields()
        assert lines_df.select(F.spark_partition_id()).distinct().count() > 4
        inferred = collect_sorted(infer_schema(lines_df))
    assert inferred == [
        ("note", 1, 1, "string", "string", 0),
        ("remise", 1, 5001, "double", "double", 0),
    ]


def test_overwrites_only_delivered_partitions(spark, landing):
    landing.replace_all(
        with_sale_date(
            make_listings_for_days(spark, "2025-10-01", "2025-10-02", "2025-10-02")
        )
    )
    original_files = read_partition_files(landing, "2025-10-01")
    delivery_df = make_listings_for_days(spark, "2025-10-02", "2025-10-03", "never")
    first_run = collect_sorted(
        exports.overwrite_delivered_partitions(landing, delivery_df).select(
            "nb_rows", "outcome"
        )
    )
    second_run = collect_sorted(
        exports.overwrite_delivered_partitions(landing, delivery_df).select(
            "nb_rows", "outcome"
        )
    )
    empty_run = collect_sorted(
        exports.overwrite_delivered_partitions(landing, delivery_df.limit(0)).select(
            "nb_rows", "outcome"
        )
    )
    assert first_run == [(1, "added"), (1, "kept"), (1, "replaced")]
    assert second_run == [(1, "kept"), (1, "replaced"), (1, "replaced")]
    assert empty_run == [(1, "kept")] * 3
    assert read_partition_files(landing, "2025-10-01") == original_files


def test_overwrite_recovers_from_interruption_between_renames(
    spark, landing, monkeypatch
):
    landing.replace_all(with_sale_date(make_listings_for_days(spark, "2025-10-01")))
    delivery_df = make_listings_for_days(spark, "2025-10-01", "2025-10-01")
    original_rename = Folder.rename

    def interrupt_incoming_rename(folder, name, new_name):
        if "/incoming/" in name:
            raise InterruptedError
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", interrupt_incoming_rename)
        exports.overwrite_delivered_partitions(landing, delivery_df)
    assert not landing.sales.holds("sale_date=2025-10-01")
    assert collect_sorted(
        exports.overwrite_delivered_partitions(landing, delivery_df).select(
            "nb_rows", "outcome"
        )
    ) == [(2, "replaced")]


def test_replaced_files_are_backed_up_and_failed_export_preserves_data(spark, landing):
    write_landing_files(
        landing,
        {f"sales/sale_date=2025-10-0{day}/own-{day}.csv": "price\n1" for day in (1, 2)},
    )
    failing_df = with_sale_date(make_listings_for_days(spark, "2025-10-01")).withColumn(
        "km", F.raise_error("km").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        landing.replace_all(failing_df)
    assert collect_sorted(landing.read().select("price")) == [("1",), ("1",)]

    landing.replace_days(with_sale_date(make_listings_for_days(spark, "2025-10-01")))
    landing.replace_all(with_sale_date(make_listings_for_days(spark, "2025-10-03")))
    assert collect_sorted(landing.read().select("sale_date")) == [("2025-10-03",)]
    backup_paths = Path(landing.folder.path).glob("_replaced-*/*/own-*")
    assert sorted(path.name for path in backup_paths) == ["own-1.csv", "own-2.csv"]


def test_daily_exports_skip_sundays_and_advance_past_empty_days(spark, landing):
    raw_df = make_listings_for_days(
        spark, "2025-10-04", "2025-10-04", "2025-10-05", "2025-10-07"
    )
    saturday = exports.export_next_day(landing, raw_df, first_day=date(2025, 10, 4))
    original_files = read_partition_files(landing, saturday)
    write_landing_files(
        landing,
        {"sales/sale_date=unknown/a.csv": "", "sales/sale_date=20991231/a.csv": ""},
    )
    later_days = [exports.export_next_day(landing, raw_df) for _ in range(2)]
    assert [saturday, *later_days] == [
        date(2025, 10, 4),
        date(2025, 10, 6),
        date(2025, 10, 7),
    ]
    assert collect_sorted(landing.read().select("sale_date")) == [
        ("2025-10-04",),
        ("2025-10-04",),
        ("2025-10-07",),
    ]
    assert list(read_partition_files(landing, "2025-10-06").values()) == [
        ",".join(DAILY_COLUMNS) + "\n"
    ]
    assert read_partition_files(landing, saturday) == original_files


def test_export_fails_on_read_back_count_mismatch(spark, data_dir, monkeypatch):
    read_history = LandingFolder.read_history
    monkeypatch.setattr(
        LandingFolder, "read_history", lambda self: read_history(self).limit(5)
    )
    with pytest.raises(exports.ExportError, match="read 5 back"):
        exports.publish_history(Warehouse.scratch(spark), data_dir)
