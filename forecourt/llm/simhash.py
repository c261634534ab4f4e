"""SimHash near-duplicate detection, using Golay-code blocking keys to find similar fingerprints.

Fingerprints are deduplicated before any join, then grouped by blocking key. Candidate pairs are verified
by Hamming distance, and the resulting edges form connected components. Hot keys are split into tiles
that are verified independently, so no edge is lost and no task has to hold a whole group.

Null and blank texts have fingerprint zero and so form one group. A row with a null `doc_id` is grouped
but does not supply the group's ID. Duplicate rows share a group. Texts are hashed without truncation.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecourt.llm import golay
from forecourt.llm.components import connected_components
from forecourt.llm.frames import (
    skew_safe_left_join,
    restore_columns,
    stash_columns,
    get_shuffle_partitions,
)
from forecourt.llm.workers import batch_udf, map_batches, to_utf8_bytes
from forecourt.session import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
TILE_SIZE = 512

_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        set_bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * set_bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0), signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's SimHash as a long. Each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. Repeated shingles count each time,
    and a text shorter than `shingle_words` is treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return batch_udf(compute_fingerprints, "long", to_utf8_bytes(text))


def _generate_blocking_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(golay.fuzzy_keys(batch["fingerprint"].to_numpy())),
            ["key", "fingerprint"],
        )


def _build_candidate_tiles(fingerprints: DataFrame, tile_size: int) -> DataFrame:
    """Build `members` lists such that any two fingerprints sharing a blocking key appear together in some list.

    Hot keys are hash-partitioned into buckets of about `tile_size` members, and each pair of buckets forms a tile.
    """
    keyed = map_batches(
        fingerprints, _generate_blocking_keys, "key long, fingerprint long"
    )
    hot_keys = (
        keyed.groupBy("key")
        .agg(F.ceil(F.count("*") / tile_size).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    n_buckets = F.col("parts")
    bucket = F.pmod(F.xxhash64("fingerprint"), n_buckets)
    other_buckets = F.array_remove(F.sequence(F.lit(0), n_buckets - 1), bucket)
    replicated = skew_safe_left_join(
        keyed, hot_keys, "key", spread_by="fingerprint"
    ).withColumn("other", F.explode_outer(other_buckets))
    tile = F.least(bucket, "other") * n_buckets + F.greatest(bucket, "other")
    # Repartition first: nearly every key is unique, so map-side aggregation would only increase the shuffle size.
    partitioned = replicated.select(
        "key", tile.alias("tile"), "fingerprint"
    ).repartition("key", "tile")
    tiles = partitioned.groupBy("key", "tile").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return tiles.filter(F.size("members") > 1).select("members")


def _spanning_edges(members: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Check pairwise Hamming distances within each list and return a spanning forest of the matches (union-find)."""
    values = members.flatten().to_numpy()
    sizes = members.value_lengths().to_numpy()
    list_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_ids = np.unique(values, return_inverse=True)
    parent = np.arange(len(nodes))
    indices = np.arange(len(values))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < list_ends[indices]]
        matches = indices[
            np.bitwise_count(
                (values[indices] ^ values[indices + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        a = node_ids[matches]
        b = node_ids[matches + offset]
        while (unmerged := parent[a] != parent[b]).any():
            a, b = parent[a[unmerged]], parent[b[unmerged]]
            parent[np.maximum(a, b)] = np.minimum(a, b)
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch([nodes[is_child], nodes[parent[is_child]]], ["a", "b"])


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) giving the same components as linking all fingerprints within `max_distance` bits."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints up to {golay.MAX_DISTANCE} bits apart, not {max_distance}"
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_edges(batch["members"], max_distance) for batch in batches)

    # Rows are about to fan out 50x, so repartition explicitly to stop AQE coalescing based on their current size.
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints))
    )
    return map_batches(
        _build_candidate_tiles(materialize(distinct), tile_size),
        verify_candidates,
        "a long, b long",
    )


def _input_columns(shingle_words: int) -> dict[str, Column]:
    return {
        "doc_id": F.col("doc_id"),
        "fingerprint": fingerprint(F.col("text"), shingle_words),
    }


def _assign_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Add `component_id` and `is_first`. Materializes first so the row IDs that distinguish duplicates are stable."""
    indexed = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    roots = connected_components(
        build_fingerprint_edges(indexed, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint", "row"
    )
    fingerprint_stats = indexed.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
    )
    with_roots = fingerprint_stats.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    members = materialize(with_roots)
    components = members.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n_rows").alias("n_rows")
    )
    canonical_by_root = components.filter(F.col("n_rows") > 1).select("root", "leader")
    canonical_by_fingerprint = (
        skew_safe_left_join(members, canonical_by_root, "root", spread_by="fingerprint")
        .select("fingerprint", "leader")
        .dropna()
    )
    canonical = F.coalesce("leader", sort_key)
    return skew_safe_left_join(
        indexed, canonical_by_fingerprint, "fingerprint", spread_by="row"
    ).withColumns(
        {
            "component_id": canonical["doc_id"],
            "is_first": canonical["row"] == F.col("row"),
        }
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the component's smallest `doc_id`) for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Other columns are ignored.
    """
    fingerprints = docs.select(
        *(column.alias(name) for name, column in _input_columns(shingle_words).items())
    )
    return _assign_components(fingerprints, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group, with the smallest `doc_id`. Preserves all columns regardless of their names."""
    return restore_columns(
        _assign_components(
            stash_columns(docs, **_input_columns(shingle_words)), max_distance
        ).filter("is_first"),
        docs,
    )
