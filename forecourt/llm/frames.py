"""DataFrame helpers for pass-through columns, skew-safe joins and deterministic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.session import MAX_BROADCAST_BYTES, fits_broadcast, materialize


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stash_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add `working_columns` and give the columns of `df` placeholder names to avoid name collisions."""
    stashed_names = [f"_carried_{i}" for i in range(len(df.columns))]
    return df.select("*", *working_columns.values()).toDF(
        *stashed_names, *working_columns
    )


def get_stashed_column(df: DataFrame, name: str) -> Column:
    """Look up a stashed column by its original `name` in `df`, ignoring case."""
    return F.col(
        f"_carried_{[column.lower() for column in df.columns].index(name.lower())}"
    )


def restore_columns(
    stashed_df: DataFrame, df: DataFrame, **outputs: Column
) -> DataFrame:
    """Select the columns of `df` from `stashed_df` under their original names. `outputs` add or replace columns."""
    pending = {name.lower(): column.alias(name) for name, column in outputs.items()}
    restored = [
        pending.pop(name.lower(), F.col(f"_carried_{i}").alias(name))
        for i, name in enumerate(df.columns)
    ]
    return stashed_df.select(*restored, *pending.values())


def skew_safe_left_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join `lookup`, which must be unique on `join_key`, without sending all rows of a hot key to one task.

    The lookup table is broadcast if its measured size is small enough. Otherwise `df` is salted with a hash
    of `spread_by`, and each lookup row is replicated only for the salts that occur with its key.
    The salted join reads `df` twice, so callers should materialize it first.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup, max_broadcast_bytes):
        return df.join(F.broadcast(lookup), join_key, "left")
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(4 * get_shuffle_partitions(df)))
    )
    salted_lookup = materialize(
        salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    )
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample the `max_rows` rows with the smallest `key` hashes for model fitting. Reruns select the same keys."""
    key_hash = F.pmod(F.xxhash64(key), F.lit(1 << 52))
    # Pre-filter so that the input to the final sort does not depend on the number of partitions.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * (1 << 52)))
        .orderBy(key_hash)
        .limit(max_rows)
    )
