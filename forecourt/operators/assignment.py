"""Deterministic, evenly distributed assignment of rows to dimension members."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_BUCKETS = 256


def number_rows(df: DataFrame, key: str, output_col: str) -> tuple[DataFrame, int]:
    """Add a zero-based index determined by the unique `key`, and return the result with its row count.

    Rows are numbered within hash buckets and offset by the sizes of preceding buckets, avoiding a single-task sort.
    """
    bucketed = df.withColumn(
        "_bucket", F.expr(f"int(pmod(xxhash64({key}), {_NUM_BUCKETS}))")
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = [
        0,
        *accumulate(bucket_sizes.get(bucket, 0) for bucket in range(_NUM_BUCKETS)),
    ]
    offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[_bucket]"
    row_index = F.expr(
        f"{offset} + row_number() OVER (PARTITION BY _bucket ORDER BY {key}) - 1"
    )
    return bucketed.withColumn(output_col, row_index).drop("_bucket"), offsets[-1]


def assign_by_hash(
    df: DataFrame, key: str, members: DataFrame, member_key: str
) -> DataFrame:
    """Join each row to one member. The assignment depends only on the row's key and the set of member keys."""
    indexed_members, num_members = number_rows(members, member_key, "_slot")
    if num_members == 0:
        raise ValueError("There are no members to assign")
    assigned = df.withColumn("_slot", F.expr(f"pmod(xxhash64({key}), {num_members})"))
    return assigned.join(indexed_members, "_slot").drop("_slot")


def assign_within_area(
    df: DataFrame,
    key: str,
    area: str,
    members: DataFrame,
    member_key: str,
    member_areas: str,
) -> DataFrame:
    """Assign each row a member whose `member_areas` array contains the row's `area`, falling back to any member.

    Also adds `covered` and `nb_candidates`. Each row joins only to its assigned member, avoiding join fan-out.
    """
    # Each area has a candidate pool. The null-area pool is the fallback and contains every member.
    pools = f"array_union({member_areas}, array(NULL))"
    candidates = members.withColumn("_area", F.explode(F.expr(pools))).selectExpr(
        "struct(_area) AS _pool",
        f"row_number() OVER (PARTITION BY _area ORDER BY {member_key}) - 1 AS _slot",
        *[name for name in members.columns if name != member_areas],
    )
    pool_sizes = candidates.groupBy("_pool").agg(
        F.expr("int(count(*)) AS nb_candidates")
    )
    return (
        df.join(pool_sizes.select("_pool._area"), F.expr(f"{area} = _area"), "left")
        .selectExpr(
            *df.columns, "_area IS NOT NULL AS covered", "struct(_area) AS _pool"
        )
        .join(pool_sizes, "_pool")
        .withColumn("_slot", F.expr(f"int(pmod(xxhash64({key}), nb_candidates))"))
        .join(candidates, ["_pool", "_slot"])
        .drop("_pool", "_slot")
    )


def repeat_rows(df: DataFrame, count: str, output_col: str) -> DataFrame:
    """Repeat each row `count` times, numbered from 1 in `output_col`. Drop rows whose count is null or below 1."""
    return df.filter(f"{count} > 0").withColumn(
        output_col, F.expr(f"explode(sequence(1, {count}))")
    )
