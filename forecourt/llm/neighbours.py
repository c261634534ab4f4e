"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes using a learned rotation. The index is a materialized table of
size-bounded segments, each with m hash tables, one per code substring. If two codes are within Hamming
distance r, at least one substring is within r / m, so probing each table to that distance retrieves every
code in the radius. Candidates are then ranked by exact Euclidean distance. Queries are joined to segments
in size-bounded blocks, and duplicate vectors are distributed across segments like any other rows.

A row is excluded if its id is null, or its vector is null, all zeros, not of the most common dimension, or
contains a null or non-finite value. A query never matches a row with its own id. Duplicate rows are separate
candidates, while queries are deduplicated by id. Ties are broken by the smaller id. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.frames import bounded_sample, skew_safe_left_join
from forecourt.llm.workers import map_batches
from forecourt.session import materialize

MAX_BITS = 64
SEGMENT_BYTES = 16 << 20
BLOCK_BYTES = 4 << 20

_ROTATION_STEPS = 30


@dataclass(frozen=True)
class Hasher:
    """Encodes vectors as binary codes, with one sign bit per projection."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Hasher":
        """Fit with iterative quantisation (ITQ): rotate the principal components to minimise quantisation error."""
        centre = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        # Sign bits depend only on direction, so normalise each point to keep outliers from dominating.
        points = sample - centre
        points /= np.maximum(
            np.abs(points).max(axis=1, keepdims=True), np.finfo(float).tiny
        )
        components = np.linalg.eigh(points.T @ points).eigenvectors[:, -MAX_BITS:]
        reduced = points @ components
        rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(components.shape[1],) * 2)
        ).Q
        for _ in range(_ROTATION_STEPS):
            left, _, right = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
            rotation = left @ right
        return cls(centre, components @ rotation)

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def matrix(self, flat_values: pa.Array) -> np.ndarray:
        return flat_values.to_numpy().reshape(-1, len(self.centre)).astype(np.float64)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors - self.centre) @ self.projection > 0
        return (signs.astype(np.uint64) << np.arange(self.bits, dtype=np.uint64)).sum(
            axis=1
        )


class _SubstringLayout:
    """Splits a segment's codes into substrings, sized so that each hash table has roughly one bucket per row."""

    def __init__(self, bits: int, n_rows: int) -> None:
        n_tables = math.ceil(bits / min(max(n_rows.bit_length(), 4), 16))
        bounds = np.arange(n_tables + 1) * bits // n_tables
        self.lows = bounds[:-1]
        self.widths = np.diff(bounds)
        self.n_buckets = n_tables << self.widths.max()

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket id in each hash table. Bucket ids are unique across tables."""
        values = codes.view(np.int64)[:, None] >> self.lows & (1 << self.widths) - 1
        return np.arange(len(self.lows)) << self.widths.max() | values

    def probes(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the table index and XOR mask of each probe. The probes cover every code within `radius` bits."""
        sub_radius, remainder = divmod(radius, len(self.widths))
        masks = [
            np.flatnonzero(
                np.bitwise_count(np.arange(1 << width))
                < sub_radius + (table <= remainder)
            )
            for table, width in enumerate(self.widths)
        ]
        return np.repeat(
            np.arange(len(masks)), [len(table_masks) for table_masks in masks]
        ), np.concatenate(masks)


def _build_segment(batches: list[pa.RecordBatch], hasher: Hasher) -> pa.RecordBatch:
    """Build one index row. `postings` holds row indices sorted by bucket, and `starts` holds the bucket offsets."""
    rows = pa.concat_batches(batches)
    flat_values = rows["vector"].flatten()
    codes = hasher.codes(hasher.matrix(flat_values))
    layout = _SubstringLayout(hasher.bits, len(codes))
    buckets = layout.buckets(codes)
    postings = (np.argsort(buckets, axis=None) // buckets.shape[1]).astype(np.int32)
    starts = np.cumsum(
        [0, *np.bincount(buckets.ravel(), minlength=layout.n_buckets)], dtype=np.int32
    )
    arrays = dict(
        ids=rows["id"],
        numbers=flat_values,
        codes=codes.view(np.int64),
        postings=postings,
        starts=starts,
    )
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )


def _search_segment(
    pair: pa.StructScalar, hasher: Hasher, k: int, radius: int
) -> pa.RecordBatch:
    """Return each query's `k` nearest neighbours within `radius` for one (segment, query block) pair."""
    ids, codes, postings, starts = (
        pair[name].values.to_numpy() for name in ("ids", "codes", "postings", "starts")
    )
    codes = codes.view(np.uint64)
    vectors = hasher.matrix(pair["numbers"].values)
    query_ids, query_lists = pair["queries"].values.flatten()
    queries = hasher.matrix(query_lists.flatten())
    query_codes = hasher.codes(queries)
    layout = _SubstringLayout(hasher.bits, len(ids))
    tables, masks = layout.probes(radius)

    hits = []
    for query_id, query, code, query_buckets in zip(
        query_ids.to_numpy(),
        queries,
        query_codes,
        layout.buckets(query_codes),
        strict=True,
    ):
        buckets = query_buckets[tables] ^ masks
        sizes = starts[buckets + 1] - starts[buckets]
        rows = postings[
            np.repeat(starts[buckets + 1] - np.cumsum(sizes), sizes)
            + np.arange(sizes.sum())
        ]
        rows = np.unique(
            rows[
                (np.bitwise_count(codes[rows] ^ code) <= radius)
                & (ids[rows] != query_id)
            ]
        )
        distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        top_k = np.lexsort((ids[rows], distances))[:k]
        hamming = np.bitwise_count(codes[rows[top_k]] ^ code).astype(np.int32)
        hits.append(
            (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k], hamming)
        )
    return pa.record_batch(
        [*map(np.concatenate, zip(*hits, strict=True))],
        ["query_id", "id", "distance", "hamming"],
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    if vectors_df.dtypes[1][1] != "array<float>":
        vectors_df = vectors_df.withColumn(
            "vector", F.col("vector").cast("array<double>")
        )
    # Spark orders NaN above infinity, so the upper bound check also rejects NaN.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    return vectors_df.filter(
        F.col("id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


@dataclass(frozen=True)
class MultiIndex:
    """An index created by `build_index`. `sample` holds a sample of the indexed rows, used to tune the radius."""

    hasher: Hasher
    segments: DataFrame
    sample: DataFrame
    id_column: str
    vector_column: str

    def radius_for(self, recall: float, k: int, n_queries: int = 200) -> int:
        """Estimate the Hamming radius needed for `recall` at `k`, using an exact search on `n_queries` sampled rows."""
        ground_truth = self.within(
            bounded_sample(self.sample, "id", n_queries), k, self.hasher.bits
        )
        return math.ceil(
            ground_truth.agg(F.percentile("hamming", recall)).first()[0] or 0
        )

    def search(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Return each query's `k` nearest neighbours within Hamming distance `radius`.

        Queries with fewer than `k` hits are retried with a larger radius until they have `k` or all rows have
        been searched. The output columns are `query_id`, `rank` (1-based), `id`, `distance` and `hamming`.
        """
        valid_df = _filter_valid_vectors(queries, self.id_column, self.vector_column)
        same_dim_df = valid_df.filter(F.size("vector") == len(self.hasher.centre))
        pending = materialize(
            same_dim_df.groupBy("id").agg(F.min("vector").alias("vector"))
        )
        results = []
        while radius < self.hasher.bits and not (results and pending.isEmpty()):
            hits = materialize(self.within(pending, k, radius))
            completed_ids = hits.filter(F.col("rank") == k).select("query_id")
            results.append(hits.join(completed_ids, "query_id", "left_semi"))
            pending = materialize(
                pending.join(completed_ids.toDF("id"), "id", "left_anti")
            )
            radius += max(self.hasher.bits // 8, 1)
        if radius >= self.hasher.bits:
            results.append(self.within(pending, k, self.hasher.bits))
        return reduce(DataFrame.unionByName, results)

    def within(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Run one pass of `search` at a fixed radius. Each query must have a unique `id` and a valid `vector`."""
        hasher = self.hasher

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _search_segment(pair, hasher, k, radius)
                for batch in batches
                for pair in batch.to_struct_array()
            )

        n_blocks = queries.count() * 8 * len(hasher.centre) // BLOCK_BYTES + 1
        blocks = queries.groupBy(
            F.pmod(F.hash("id"), F.lit(n_blocks)).alias("block")
        ).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        exploded = self.segments.withColumn("segment", F.col("ids")[0]).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        pairs = skew_safe_left_join(
            exploded, blocks, "block", spread_by="segment"
        ).filter(F.col("queries").isNotNull())
        hits = map_batches(
            pairs,
            search_batches,
            "query_id long, id long, distance double, hamming int",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "id")
        )
        return hits.select(
            "query_id", rank.alias("rank"), "id", "distance", "hamming"
        ).filter(F.col("rank") <= k)


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 5_000,
    segment_bytes: int = SEGMENT_BYTES,
) -> MultiIndex:
    """Index all valid rows without a shuffle. Only the rotation is fitted on a sample (at most `sample_rows` rows)."""
    df = _filter_valid_vectors(vectors, id_column, vector_column)
    dim = df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    df = df.filter(F.size("vector") == dim)
    sample = materialize(bounded_sample(df, "id", sample_rows))
    flat_values = sample.orderBy("id").toArrow()["vector"].combine_chunks().flatten()
    # Deduplicate first, or a heavily repeated vector would become the centre, where sign bits are uninformative.
    hasher = Hasher.fit(
        np.unique(flat_values.to_numpy().reshape(-1, dim), axis=0).astype(np.float64)
    )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(buffered.nbytes for buffered in buffer) >= segment_bytes:
                yield _build_segment(buffer, hasher)
                buffer = []
        if buffer:
            yield _build_segment(buffer, hasher)

    schema = f"ids array<long>, numbers {df.dtypes[1][1]}, codes array<long>, postings array<int>, starts array<int>"
    return MultiIndex(
        hasher,
        materialize(map_batches(df, index_batches, schema)),
        sample,
        id_column,
        vector_column,
    )
