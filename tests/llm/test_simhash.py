import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from forecourt.llm import golay, queries, simhash
from forecourt.llm.components import connected_components
from forecourt.llm.frames import skew_safe_left_join
from forecourt.sources.tables import literal_table
from tests.llm.corpus import (
    apply_column_function,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)


def reference_fingerprint(text):
    tokens = words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_connected_components(node_ids, fingerprints):
    """Map each node to the smallest ID in its component, linking all pairs within Hamming distance 3."""
    values = np.array(fingerprints, np.uint64)
    labels = np.array(node_ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    while (
        labels != (next_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = next_labels
    return dict(zip(node_ids, labels.tolist(), strict=True))


def test_simhash_groups_match_brute_force(spark, corpus_dir, documents):
    fingerprints = {
        doc_id: reference_fingerprint(row.text) for doc_id, row in documents.items()
    }
    components = reference_connected_components(
        list(fingerprints), list(fingerprints.values())
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_fingerprint_matches_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "ÉA b\x1cc d",
        "a b c d",
        "a\x0bb\x0cc\rd",
        generate_text(1, 70_000),
    ]
    actual = apply_column_function(spark, simhash.fingerprint, texts)
    assert [value % 2**64 for value in actual] == list(
        map(reference_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "centre", [0, -1, *np.random.default_rng(1).integers(-(2**63), 2**63, 3).tolist()]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(centre):
    error_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    keys, fingerprints = golay.fuzzy_keys(
        np.array(error_masks, np.uint64).view(np.int64) ^ centre
    )
    assert len(set(fingerprints[np.isin(keys, keys[fingerprints == centre])])) == len(
        error_masks
    )


def test_random_fingerprints_have_few_key_collisions():
    keys, _ = golay.fuzzy_keys(
        np.random.default_rng(2).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 55 * 20_000 and len(keys) - len(np.unique(keys)) < 100


def test_edges_preserve_connectivity_with_hot_keys(spark):
    rng = random.Random(4)
    values = sorted(
        {
            0x1234_5678_9ABC_DEF0 ^ sum(1 << bit for bit in rng.sample(range(30), 4))
            for _ in range(500)
        }
    )
    fingerprints_df = literal_table(
        spark, [(value,) for value in values], "fingerprint long"
    )
    roots = dict(
        connected_components(
            simhash.build_fingerprint_edges(fingerprints_df, tile_size=8)
        ).collect()
    )
    expected = reference_connected_components(values, values)
    assert {value: roots.get(value, value) for value in values} == expected and 1 < len(
        set(expected.values())
    ) < 400


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (7, 7),
        (None, 500),
        (999, 200),
    ]
    roots = dict(
        connected_components(literal_table(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, no_documents):
    long_text = generate_text(1, 3000)
    rows = [
        (5, long_text),
        (3, f"{long_text.upper()} end"),
        (None, long_text),
        (8, generate_text(2)),
        (8, generate_text(2)),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*rows, (None, generate_text(3)), (11, None), (10, "")]
        )
    )
    deduped = simhash.drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduped) == Counter([3, 8, None, 10]) and set(
        deduped
    ) <= set(docs_df.collect())
    assert simhash.drop_near_duplicates(no_documents).collect() == []


def test_salted_join_matches_left_join_above_broadcast_threshold(spark):
    skewed_df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 7)) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = skew_safe_left_join(
        skewed_df, lookup_df, "key", spread_by="id", max_broadcast_bytes=0
    )
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
