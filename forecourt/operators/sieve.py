"""Bloom filter prefiltering, so that key-based operations shuffle only the few rows they may affect.

The keys of interest are added to a bounded-size Bloom filter, which is broadcast. A row whose bits are not all
set definitely does not match. The remaining rows are candidates that need an exact check. Too many keys only
increase the false positive rate. The input is read more than once, so it must be deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import limit_task_size, materialize

# The low 20 bits of a key's hash select a 64-bit word; the next 18 select three bit positions within it.
_WORD = f"(_hash & {2**20 - 1})"
_BITS = "({})".format(
    " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in (20, 26, 32)
    )
)


def prefilter_by_keys(
    df: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely not in `lookup_keys` and candidates. Key types must match."""
    return _split_candidates(
        df, key, lookup_keys.select(F.xxhash64(*key).alias("_hash"))
    )


def prefilter_duplicates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` by `key` into unique rows and possible duplicates. Nulls compare equal. Only hashes are shuffled."""
    counts = df.groupBy(F.xxhash64(*key).alias("_hash")).count()
    with limit_task_size(df.sparkSession, df.count()):
        return _split_candidates(df, key, counts.filter("count > 1"))


def _split_candidates(
    df: DataFrame, key: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    with limit_task_size(df.sparkSession):
        bloom_filter = materialize(
            hashes.groupBy(F.expr(f"{_WORD} AS _word")).agg(
                F.expr(f"bit_or({_BITS}) AS _marks")
            )
        )
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    probed = hashed.join(
        bloom_filter.hint("broadcast"), F.expr(f"{_WORD} = _word"), "left"
    )
    is_candidate = F.expr(f"(coalesce(_marks, 0) & {_BITS}) = {_BITS}")
    temp_cols = ("_hash", "_word", "_marks")
    return probed.filter(~is_candidate).drop(*temp_cols), probed.filter(
        is_candidate
    ).drop(*temp_cols)
