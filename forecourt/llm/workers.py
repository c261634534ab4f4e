"""Utilities for running this package's numeric helpers on Arrow batches in Spark's Python workers."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.session import add_package_to_worker_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _configure_session(spark: SparkSession) -> None:
    """Make the package importable on workers and set a small Arrow batch size unless one is already configured."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF.

    The UDF is marked non-deterministic only to stop the optimizer from duplicating the expensive call in a filter.
    """
    _configure_session(SparkSession.active())
    return F.arrow_udf(func, return_type).asNondeterministic()(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def to_utf8_bytes(text: Column) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))
