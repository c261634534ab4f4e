"""Hilbert curve sharding, so that a filter on any clustering column can skip most files.

Each dimension is quantised into ordered cells of roughly equal row count. Rows are sorted by the
Hilbert index of their cells and split into shards of roughly equal weight. The layout is planned on a
narrow metadata projection, so the full rows are shuffled only once. Each shard is a directory written
by multiple tasks, and skewed cells are spread across tasks by a hash of the key.

Dimensions can be numeric, temporal or strings of any length. Quantiles are exact, so row placement does
not depend on the input partitioning. Nulls sort first and never match a range filter. Rows within a
cell are ordered by their hashed key, and duplicate rows get consecutive slots. An empty table produces
no data files.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from operator import and_
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.expressions import hash_uniform
from forecourt.llm.frames import restore_columns, stash_columns, get_shuffle_partitions
from forecourt.llm.prefix_sums import prefix_sums, range_offsets, sort_range
from forecourt.llm.workers import batch_udf, to_utf8_bytes
from forecourt.session import broadcast_if_small, materialize
from forecourt.sources.tables import literal_table

MAX_BITS = 10

_WEIGHTS = ("weight", "rows")
_SAMPLES_PER_RUN = 50


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates. Coordinates must be below 2**bits.

    This is a vectorized version of Skilling's transform (Programming the Hilbert curve, 2004).
    """
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(reflect, low_mask, swap_mask)

    # The interleaved bits of all axes now form the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _sortable_coordinate(name: str, kind: str) -> Column:
    """Return a (`number`, `text`) struct with the same sort order as the column. The unused field is constant."""
    number, text = F.lit(None), F.lit(None)
    if kind == "string":
        text = F.col(name)
    else:
        number = (
            F.col(name).cast("timestamp")
            if kind.startswith(("date", "time"))
            else F.col(name)
        )
    return F.struct(
        F.coalesce(number.cast("double"), F.lit(-math.inf)).alias("number"),
        to_utf8_bytes(text).alias("text"),
    )


def _compute_cell_bounds(docs: DataFrame, point: Column, n_cells: int) -> list[Row]:
    """Return the lower bound (`lowest`) of each non-empty cell, sorted by `axis` and `cell`.

    Rows are counted per value, and each value is assigned to the cell containing its midpoint rank.
    """
    values = docs.select(F.posexplode(point).alias("axis", "value"))
    counts = (
        values.groupBy("axis", "value")
        .agg(F.count("*").alias("rows"))
        .repartitionByRange("axis", "value")
    )
    partitioned = materialize(
        counts.withColumn(
            "range", sort_range(F.spark_partition_id(), group=F.col("axis"))
        )
    )
    cumulative = prefix_sums(
        partitioned, range_offsets(partitioned, ["rows"]), ["rows"], ["value"]
    )
    lower_bounds = cumulative.groupBy(
        "axis", _midpoint_bucket("rows", n_cells).alias("cell")
    ).agg(F.min("value").alias("lowest"))
    return sorted(lower_bounds.collect())


def _midpoint_bucket(weight_col: str, n_buckets: int) -> Column:
    """Return which of `n_buckets` equal-weight buckets contains a row's midpoint. Requires the prefix sum columns."""
    scaled_midpoint = (2 * F.col(f"{weight_col}_before") + F.col(weight_col)).cast(
        "decimal(20,0)"
    ) * n_buckets
    return F.call_function(
        "div", scaled_midpoint, 2 * F.col(f"{weight_col}_total")
    ).cast("int")


def _curve_index(docs: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    """Return a column with each row's Hilbert index."""
    kinds = [kind for _, kind in docs.select(*dimensions).dtypes]
    point = F.array(*map(_sortable_coordinate, dimensions, kinds))
    fields = ["text" if kind == "string" else "number" for kind in kinds]
    cell_bounds = _compute_cell_bounds(docs, point, 1 << bits)
    cell_ids = [
        [row.cell for row in cell_bounds if row.axis == axis]
        for axis in range(len(fields))
    ]
    edges = [
        [row.lowest[field] for row in cell_bounds if row.axis == axis]
        for axis, field in enumerate(fields)
    ]

    def assign_cells(axis: int, values: pa.Array) -> np.ndarray:
        coords = values.to_numpy(zero_copy_only=False)
        return np.take(
            cell_ids[axis],
            np.array(edges[axis][1:], coords.dtype).searchsorted(coords, "right"),
        )

    def compute_indices(points: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.column_stack(
                    list(starmap(assign_cells, enumerate(points.flatten())))
                ),
                bits,
            )
        )

    return batch_udf(
        compute_indices,
        "long",
        F.struct(
            *(point[i][field].alias(f"axis_{i}") for i, field in enumerate(fields))
        ),
    )


def _with_range_index(df: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """Add `range`, the number of bounds at or below the row's `position`. Assumes `position` is non-negative."""
    bucketizer = Bucketizer(
        splits=[-math.inf, -1.0, *bounds, math.inf],
        inputCol="position",
        outputCol="range",
    )
    return bucketizer.transform(df).withColumn("range", F.col("range").cast("int") - 1)


def _compute_range_bounds(points: DataFrame) -> list[float]:
    """Return bounds that split the curve into partitions of similar weight. They do not affect a row's shard or slot.

    As in Spark's range partitioner, the bounds come from a small sample per partition, but the sample is weighted.
    """
    n_rows, total_weight = points.agg(F.count("*"), F.sum("weight")).first()
    n_ranges = min(get_shuffle_partitions(points), n_rows // _SAMPLES_PER_RUN + 1)
    is_sampled = hash_uniform(F.col("position")) * (total_weight or 0) / (
        n_ranges * _SAMPLES_PER_RUN
    ) < F.col("weight")
    positions = np.sort(
        points.filter(is_sampled)
        .select("position")
        .distinct()
        .toArrow()["position"]
        .to_numpy()
    )
    return [
        chunk[0].item()
        for chunk in np.array_split(positions, n_ranges)[1:]
        if len(chunk)
    ]


@dataclass(frozen=True)
class ShardedDataset:
    """A dataset written by `write_shards`: data files under `data/shard=<n>` and a manifest listing them."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return one row per `file`: `shard`, `first_slot`, `n_rows`, and per-dimension min/max in `low` and `high`."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def files(self, bounds: Mapping[str, tuple]) -> DataFrame:
        """Return manifest rows for files that overlap `bounds`, a mapping of dimension to inclusive (low, high)."""
        overlaps = [
            (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
            for name, (low, high) in bounds.items()
        ]
        return self.manifest().filter(reduce(and_, overlaps, F.lit(True)))

    def read(self, bounds: Mapping[str, tuple] | None = None) -> DataFrame:
        """Read all rows, or only those within `bounds`, skipping files that cannot match.

        Returns the original columns plus `curve`, `shard` and `slot`, the zero-based row index within the shard.
        """
        df = self._scan()
        if bounds:
            file_names = [
                f"shard={row.shard}/{unquote(row.file)}"
                for row in self.files(bounds).toLocalIterator()
            ]
            in_bounds = reduce(
                and_,
                (
                    F.col(name).between(low, high)
                    for name, (low, high) in bounds.items()
                ),
            )
            df = self._scan(file_names).filter(in_bounds) if file_names else df.limit(0)
        return df

    def _scan(self, file_names: Sequence[str] = ("",)) -> DataFrame:
        reader = self.spark.read.schema(
            self.spark.read.parquet(f"{self.path}/schema").schema
        )
        return reader.option("basePath", f"{self.path}/data").parquet(
            *(f"{self.path}/data/{name}" for name in file_names)
        )

    def fill(self, df: DataFrame, dimensions: Sequence[str]) -> None:
        """Write rows that already have `shard` and `slot`. The manifest is written last and marks completion."""
        df.limit(0).write.parquet(f"{self.path}/schema")
        df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            f"{self.path}/data"
        )
        file_name = F.substring_index(F.input_file_name(), "/", -1)
        written = self._scan().select(
            "shard",
            "slot",
            F.struct(*dimensions).alias("point"),
            file_name.alias("file"),
        )
        written.groupBy("shard", "file").agg(
            F.min("slot").alias("first_slot"),
            F.count("*").alias("n_rows"),
            F.struct(
                *(F.min(F.col("point")[name]).alias(name) for name in dimensions)
            ).alias("low"),
            F.struct(
                *(F.max(F.col("point")[name]).alias(name) for name in dimensions)
            ).alias("high"),
        ).write.parquet(f"{self.path}/manifest")


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    key: str = "doc_id",
    bits: int = 6,
) -> ShardedDataset:
    """Write `docs` to the new directory `path` as `n_shards` consecutive ranges of the Hilbert curve over `dimensions`.

    `weight` is an integer per row, such as its byte size, clamped to at least 1. A shard's weight differs from
    the mean by at most the largest row weight. Without `weight`, shard row counts differ by at most one.
    Each dimension has 2**bits cells. Columns named `curve`, `shard` or `slot` are replaced; all others are preserved.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= MAX_BITS
        or not 1 <= len(dimensions) * bits <= 62
    ):
        raise ValueError(
            f"Sharding needs a shard, a dimension, 1 to {MAX_BITS} bits each and at most 62 bits in all"
        )
    spark = docs.sparkSession
    input_cols = {
        "curve": _curve_index(docs, dimensions, bits),
        "draw": hash_uniform(F.col(key)),
        "key": F.col(key),
        "weight": F.greatest(F.lit(weight).cast("long"), F.lit(1)),
        "rows": F.lit(1),
    }
    staged = stash_columns(docs, **input_cols).withColumn(
        "position", F.col("curve") + F.col("draw")
    )
    points = materialize(staged.select(*input_cols, "position"))
    bounds = _compute_range_bounds(points)
    offsets = range_offsets(
        _with_range_index(points, bounds).withColumn(
            "range", sort_range(F.col("range"))
        ),
        _WEIGHTS,
    )
    offsets = broadcast_if_small(offsets.withColumn("range", F.col("range.index")))

    def assign_shards(df: DataFrame) -> DataFrame:
        """Assign each row to the shard containing the midpoint of its cumulative weight interval."""
        partitioned = _with_range_index(df, bounds).repartitionById(
            len(bounds) + 1, F.col("range")
        )
        cumulative = prefix_sums(
            partitioned, offsets, _WEIGHTS, ["curve", "draw", "key", "weight"]
        )
        return cumulative.withColumn("shard", _midpoint_bucket("weight", n_shards))

    shard_starts = (
        assign_shards(points).groupBy("shard").agg(F.min("rows_before")).collect()
    )
    sharded = assign_shards(staged).join(
        F.broadcast(literal_table(spark, shard_starts, "shard int, first long")),
        "shard",
    )
    dataset = ShardedDataset(spark, path.rstrip("/"))
    output_cols = {
        "curve": F.col("curve"),
        "slot": F.col("rows_before") - F.col("first"),
        "shard": F.col("shard"),
    }
    dataset.fill(restore_columns(sharded, docs, **output_cols), dimensions)
    return dataset
