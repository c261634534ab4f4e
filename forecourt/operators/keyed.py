"""Key-based deduplication, merging and validation."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.sql_text import all_of, any_of
from forecourt.operators.sieve import prefilter_by_keys
from forecourt.session import fits_broadcast, materialize

_SALTS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = F.expr(all_of(f"{name} <=> {alias}" for name, alias in aliases.items()))
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def top_k_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key by `order`, ranked from 1 in `rank_col`.

    A skewed key never sends all its rows to one task. For small `k`, Spark applies the limit within
    each input partition before the shuffle; for larger `k`, the limit is first applied per salted key.
    """

    def take_top_k(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k:d}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(
            df.withColumn("_salt", F.spark_partition_id() % _SALTS), *key, "_salt"
        ).drop("_salt", rank_col)
    return take_top_k(df, *key)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row by `order`. Null keys are treated as equal."""
    return top_k_per_key(df, key, order, 1, "_place").drop("_place")


def number_rows(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    name: str,
    range_rows: int = 200_000,
) -> DataFrame:
    """Add column `name` with a 1-based row number per non-null `group`, sorted by `order` (ideally near-unique).

    Rows are range-partitioned into about `range_rows` rows each, numbered within each partition and offset by
    the group's row count in preceding partitions. No single task processes all of a large group.
    """
    # Set the partition count explicitly: Spark coalesces by compressed size, and sorted keys compress very well.
    num_ranges = df.count() // range_rows + 1
    # Materialize to fix the range boundaries, which Spark would otherwise resample in every job.
    ranged = materialize(
        df.repartitionByRange(num_ranges, group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.partitionBy(group).orderBy("_range")) - F.col(
        "count"
    )
    offsets = (
        ranged.groupBy(group, "_range")
        .count()
        .select(group, "_range", offset.alias("_before"))
    )
    rank = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    ranked = (
        ranged.repartition(num_ranges, group, "_range")
        .withColumn(name, rank)
        .join(offsets, [group, "_range"])
    )
    return ranked.withColumn(name, F.col("_before") + F.col(name)).drop(
        "_range", "_before"
    )


def number_duplicates(df: DataFrame, name: str, chunk: int = 100_000) -> DataFrame:
    """Number each set of identical rows from 1 in column `name`, independently of input order.

    Duplicates are counted before the shuffle, then regenerated in chunks distributed across tasks.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", F.expr(f"explode(sequence(1, _copies, {chunk:d}))")
    )
    row_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {chunk - 1:d}, _copies)))"
    )
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_first"
    )
    return repartitioned.withColumn(name, row_numbers).drop("_first", "_copies")


def replace_by_key(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Delete the target rows whose key occurs in `source`, then append the source rows."""
    return (
        target.join(source, list(key), "left_anti")
        .unionByName(source)
        .select(*target.columns)
    )


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Update target rows that match a source row on `key`, and insert unmatched source rows.

    Duplicate target rows are preserved and null keys never match. A duplicate key in
    the source is ambiguous and raises an error.
    """
    key = list(key)
    value_cols = [name for name in target.columns if name not in key]
    unique_row = f"if(count(*) = 1, first(struct({', '.join(value_cols)})), raise_error('Repeated key in an upsert source'))"
    # Materialize because Spark cannot split a skewed target key when the other join side ends in an aggregation.
    updates = materialize(source.groupBy(*key).agg(F.expr(unique_row).alias("_new")))
    updated = target.join(updates, key, "left").selectExpr(
        *key,
        *[f"if(_new IS NULL, {name}, _new.{name}) AS {name}" for name in value_cols],
    )
    inserted = updates.join(target.select(*key).distinct(), key, "left_anti").select(
        *key, "_new.*"
    )
    return updated.unionByName(inserted).select(*target.columns)


def _has_null(key: Sequence[str]) -> str:
    return any_of(f"{name} IS NULL" for name in key)


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of `key` that are duplicated or contain a null, with `nb_rows` and `has_null`."""
    counts = df.groupBy(*key).agg(F.expr("count(*) AS nb_rows"))
    return counts.withColumn("has_null", F.expr(_has_null(key))).filter(
        "has_null OR nb_rows > 1"
    )


def split_by_violations(
    df: DataFrame, violations: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and rejected rows, given its `key_violations`.

    Invalid keys are broadcast if they fit. Otherwise, only rows that may have an invalid key are shuffled.
    """
    has_null_key = _has_null(key)
    invalid_keys = violations.select(*key)
    non_null_rows = df.filter(f"NOT ({has_null_key})")
    if fits_broadcast(invalid_keys):
        known_valid = non_null_rows.limit(0)
        candidates = non_null_rows
        invalid_keys = invalid_keys.hint("broadcast")
    else:
        known_valid, candidates = prefilter_by_keys(non_null_rows, invalid_keys, key)
    valid = known_valid.unionByName(
        candidates.join(invalid_keys, list(key), "left_anti")
    )
    rejected = df.filter(has_null_key).unionByName(
        candidates.join(invalid_keys, list(key), "left_semi")
    )
    return valid.select(*df.columns), rejected


def filter_valid_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows with a unique, non-null key in a single pass. Duplicates are pre-aggregated before the shuffle."""
    row = F.struct(*[name for name in df.columns if name not in key])
    non_null_rows = df.dropna(subset=list(key))
    grouped = non_null_rows.groupBy(*key).agg(
        F.count("*").alias("_rows"), F.first(row).alias("_row")
    )
    return grouped.filter("_rows = 1").select(*key, "_row.*").select(*df.columns)
