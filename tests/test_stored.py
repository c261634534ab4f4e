"""Stored tables provide snapshot isolation for readers and atomic writes."""

import pytest

from forecourt.sources.stored import (
    CatalogEntry,
    PartitionLayout,
    StreamTable,
    VersionedTable,
)
from forecourt.sources.tables import literal_table
from tests.support import collect_sorted

MONTHLY_LAYOUT = PartitionLayout("month", ("n",))


def make_monthly_df(spark, *rows):
    return literal_table(spark, rows, "month string, n int")


def with_injected_error(df):
    return df.selectExpr(
        "month", "int(raise_error(concat('stopped at ', n))) AS n"
    ).filter("month IS NOT NULL")


def test_replace_changes_rows_and_schema_without_affecting_earlier_reads(spark, folder):
    table = VersionedTable(folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    earlier_df = table.read()
    table.replace(
        earlier_df.selectExpr("string(id + 1) AS name"), notes={"why": "renamed"}
    )
    assert (
        collect_sorted(earlier_df),
        collect_sorted(table.read()),
        table.notes(),
    ) == ([(0,), (1,)], [("1",), ("2",)], {"why": "renamed"})
    [superseded] = table.superseded_folders()
    assert all(superseded in path for path in earlier_df.inputFiles())


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = VersionedTable(folder)
    table.replace(make_monthly_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped at"):
        table.replace(with_injected_error(table.read()))
    assert collect_sorted(table.read()) == [("a", 1)]
    table.replace(make_monthly_df(spark, ("b", 2)))
    assert collect_sorted(table.read()) == [("b", 2)]


def test_partitions_are_replaced_added_and_cleared_independently(spark, folder):
    table = VersionedTable(folder, MONTHLY_LAYOUT, CatalogEntry("default.by_month"))
    table.replace(make_monthly_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    untouched_files = table.read(["a"]).inputFiles()
    table.replace(make_monthly_df(spark, ("b", 20), ("d", 40)), ["b", "c", "d"])
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.table("by_month"))
        == [("a", 1), ("b", 20), ("d", 40)]
    )
    assert table.read(["a"]).inputFiles() == untouched_files
    assert [path.rpartition("/")[2] for path in table.superseded_folders()] == [
        "period=b",
        "period=c",
    ]
    assert not any(
        superseded in path
        for superseded in table.superseded_folders()
        for path in table.read().inputFiles()
    )
    assert collect_sorted(table.read(["c"])) == []
    with pytest.raises(ValueError, match="replace only"):
        table.replace(make_monthly_df(spark, ("a", 0)), ["b"])
    table.replace(make_monthly_df(spark))
    assert collect_sorted(table.read()) == collect_sorted(spark.table("by_month")) == []


def test_conflicting_concurrent_commit_is_rejected(folder):
    with pytest.raises(FileExistsError), folder.staged("version-1") as slow_staging:
        slow_staging.create()
        with folder.staged("version-1") as fast_staging:
            fast_staging.create()


def test_batch_append_is_atomic_and_idempotent(spark, folder):
    table = StreamTable(folder, "month string, n int", MONTHLY_LAYOUT)
    assert collect_sorted(table.read()) == []
    table.append(make_monthly_df(spark, ("a", 1)), 0)
    earlier_df = table.read()
    first_version = table.current()
    with pytest.raises(ZeroDivisionError):
        table.append(make_monthly_df(spark, ("b", 2)), 1, before_commit=lambda: 1 / 0)
    assert collect_sorted(table.read()) == [("a", 1)]
    for _ in range(2):
        table.append(make_monthly_df(spark, ("b", 2)), 1)
    assert collect_sorted(table.read()) == [
        ("a", 1),
        ("b", 2),
    ] and table.current().changed_since(first_version.periods) == ["b"]
    assert collect_sorted(
        earlier_df.selectExpr("count(*)").union(table.read().selectExpr("count(*)"))
    ) == [(1,), (2,)]


def test_version_distinguishes_appended_from_rewritten_partitions(spark, folder):
    table = VersionedTable(folder, MONTHLY_LAYOUT)
    table.replace(make_monthly_df(spark, ("a", 1), ("b", 2), ("c", 3)))
    periods_before = table.current().periods
    table.extend(make_monthly_df(spark, ("a", 10), ("b", 20)), replacing=["b"])
    version = table.current()
    assert collect_sorted(table.read()) == [("a", 1), ("a", 10), ("b", 20), ("c", 3)]
    assert (
        version.changed_since(periods_before),
        version.rewritten_since(periods_before),
    ) == (["a", "b"], ["b"])
    assert collect_sorted(table.read(version=version.added_since(periods_before))) == [
        ("a", 10),
        ("b", 20),
    ]
