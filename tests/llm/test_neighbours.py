import math

import numpy as np
import pytest

from forecourt.llm import neighbours, queries
from forecourt.sources.tables import literal_table
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_and_scores_against_brute_force(spark, samples):
    rows = (
        spark.read.parquet(f"{samples}/sf0.1/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    ids = [row.vec_id for row in rows]
    vectors = np.array([row.embedding for row in rows])
    actual = (
        queries.nearest_neighbours(spark, f"{samples}/sf0.1")
        .orderBy("query_id", "rank")
        .collect()
    )
    recalls = []
    for i, query_id in enumerate(ids):
        if query_id % 100 == 0:
            distances = dict(
                zip(ids, np.linalg.norm(vectors - vectors[i], axis=1), strict=True)
            )
            nearest = sorted(set(ids) - {query_id}, key=distances.get)[:10]
            hits = [row for row in actual if row.query_id == query_id]
            assert [row.rank for row in hits] == list(range(1, 11))
            assert [row.score for row in hits] == pytest.approx(
                sorted(distances[row.vec_id] for row in hits), abs=1e-12
            )
            recalls.append(len({row.vec_id for row in hits} & set(nearest)) / 10)
    assert np.mean(recalls) >= 0.9 and len(actual) == 10 * len(recalls)


@pytest.mark.parametrize("length, radius", [(80, 0), (80, 5), (80, 21), (13, 3)])
def test_probing_retrieves_exactly_the_codes_within_hamming_radius(
    spark, length, radius
):
    rng = np.random.default_rng(8)
    vectors = (
        np.repeat(rng.normal(size=(20, length)), 20, axis=0)
        + rng.normal(size=(400, length)) / 8
    ).astype("f4")
    df = literal_table(spark, enumerate(vectors.tolist()), SCHEMA).repartition(3)
    index = neighbours.build_index(df, segment_bytes=1)
    codes = index.hasher.codes(vectors)
    expected = {
        (a, b)
        for a, b in np.argwhere(np.bitwise_count(codes[:30, None] ^ codes) <= radius)
        if a != b
    }
    actual = index.within(
        df.filter("vec_id < 30").toDF("id", "vector"), 400, radius
    ).collect()
    assert {(row.query_id, row.id) for row in actual} == expected and len(
        actual
    ) == len(expected) > 0


def test_search_skips_invalid_vectors_and_expands_radius_when_fewer_than_k_results(
    spark,
):
    valid = [
        (0, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (2, [-2.0, 4.0]),
        (2, [-2.0, 4.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = with_clashing_columns(
        literal_table(
            spark, [*valid, (None, [1.0, 1.0]), *enumerate(invalid, 10)], SCHEMA
        )
    )
    actual = neighbours.build_index(df).search(
        df.filter("vec_id NOT IN (4, 5)"), k=10, radius=0
    )
    assert sorted(row[:4] for row in actual.collect()) == [
        *[(0, 1, 4, 0.0), (0, 2, 5, 0.0), (0, 3, 2, 5.0), (0, 4, 2, 5.0)],
        *[(2, 1, 0, 5.0), (2, 2, 4, 5.0), (2, 3, 5, 5.0)],
    ]


def test_empty_input_returns_no_neighbours(spark):
    df = literal_table(spark, [], SCHEMA)
    index = neighbours.build_index(df)
    assert index.search(df, 10, index.radius_for(0.9, 10)).collect() == []
