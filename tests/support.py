"""Helpers for comparing results against DuckDB and building small test inputs."""

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.plans.listings import clean
from forecourt.sources.landing import LandingFolder
from forecourt.sources.tables import SCHEMAS


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _column_types(table: pa.Table) -> list[str]:
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def _sort_for_comparison(found: list[tuple]) -> list[tuple]:
    """Sort by non-float values first so that floating-point rounding differences do not reorder rows."""
    return sorted(
        found,
        key=lambda row: (
            repr([None if isinstance(value, float) else value for value in row]),
            [value for value in row if isinstance(value, float)],
        ),
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        _to_tuples(df.toArrow()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Only floats are compared with a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    order_rows = list if ordered else _sort_for_comparison
    for actual_row, expected_row in zip(
        order_rows(_to_tuples(actual)), order_rows(_to_tuples(expected))
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-12) if both_floats else got == wanted


def assert_matches_sql(
    actual: pa.Table,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    ordered: bool = False,
) -> None:
    assert_same_rows(actual, pa.table(connection.sql(sql)), ordered)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_no_cross_join(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def make_clean_listings_df(
    spark: SparkSession, records: Iterable[Mapping]
) -> DataFrame:
    return clean(make_input_df(spark, "car_listings", records))


def append_input_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_landing_files(landing: LandingFolder, contents: Mapping[str, str]) -> None:
    for relative_path, content in contents.items():
        path = Path(landing.folder.path, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def inject_failure_after(
    target_class: type, method_name: str
) -> AbstractContextManager:
    """Temporarily patch a method to raise after it completes, simulating a job killed at that point."""
    original = getattr(target_class, method_name)

    def call_then_fail(*args: object, **kwargs: object) -> None:
        original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    return patch.object(target_class, method_name, call_then_fail)


def make_listing(**overrides: object) -> dict:
    """Build a raw listing from defaults that pass every quality rule, then apply `overrides`."""
    return {
        "listing_id": "L1",
        "sale_date": "2025-10-04",
        "concession_id": "CON-000",
        "group_id": "GRP-01",
        "model_id": "MOD-001",
        "brand": "Veltrane",
        "model": "Brisanne",
        "version": "I",
        "segment": "B",
        "year_immat": "2022",
        "km": "40000",
        "energy": "Essence",
        "etat": "Occasion - Bon",
        "price": "10000",
        "nb_photos": "10",
        "arrived_at": datetime(2025, 10, 5, 2),
    } | overrides


def make_dealer(concession_id: str, group_id: str, **overrides: str) -> dict:
    return {
        "concession_id": concession_id,
        "concession_name": f"Garage {concession_id}",
        "city": "Lormeval",
        "region": "Nord",
        "country": "Valdrémie",
        "group_id": group_id,
        "group_name": f"Groupe {group_id}",
        "size": "M",
    } | overrides


def make_grant(
    principal: str | None, group_id: str | None = None, is_admin: bool | None = False
) -> dict:
    return {"user_or_group": principal, "group_id": group_id, "is_admin": is_admin}


def member(member_name: str, directory_group: str, member_type: str = "user") -> dict:
    return {
        "member_name": member_name,
        "member_type": member_type,
        "directory_group": directory_group,
    }
