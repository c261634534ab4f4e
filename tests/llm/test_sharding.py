import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries, sharding
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns


def assert_sorted_by_curve(rows):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shard_counts = Counter(row.shard for row in rows).values()
    assert [row.slot for row in rows] == [
        slot for n in shard_counts for slot in range(n)
    ]
    assert [row.curve for row in rows] == sorted(row.curve for row in rows)


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes)))
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_shards_preserve_documents_and_balance_bytes(spark, corpus_dir, documents):
    rows = queries.hilbert_shards(spark, corpus_dir).collect()
    encoded_texts = {doc_id: row.text.encode() for doc_id, row in documents.items()}
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    )
    assert sorted(row[:3] for row in rows) == expected
    assert_sorted_by_curve(rows)
    shard_bytes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_bytes) == 24 and np.abs(
        shard_bytes - shard_bytes.mean()
    ).max() <= max(row.size for row in rows)


def test_filter_on_either_dimension_prunes_most_files(spark, folder):
    points_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "format_string('v%02d', id div 64) AS y"
    )
    shards = sharding.write_shards(points_df, folder.path, ["x", "y"], n_shards=64)
    for bounds in ({"x": (10, 13)}, {"y": ("v40", "v43")}):
        assert shards.read(bounds).count() == 256
        files = shards.files(bounds).collect()
        assert len(shards.read(bounds).inputFiles()) == len(files)
        assert (
            len({file.shard for file in files}) == 64 / 8
            and sum(file.n_rows for file in files) <= 4096 / 8
        )
    assert shards.read({"x": (90, 99)}).count() == 0


def test_strings_with_long_common_prefix_map_to_distinct_cells(spark, folder):
    url_expr = "format_string('%s://www.site.example/articles/%02d', if(id % 2 = 0, 'http', 'https'), id div 32) AS url"
    pages_df = spark.range(1024).selectExpr("id AS doc_id", url_expr)
    shards = sharding.write_shards(pages_df, folder.path, ["url"], n_shards=16)
    assert [
        row.curve
        for row in sorted(shards.read().select("url", "curve").distinct().collect())
    ] == list(range(64))
    target_url = "https://www.site.example/articles/05"
    assert {
        file.shard for file in shards.files({"url": (target_url, target_url)}).collect()
    } == {9}


def test_shard_assignment_is_independent_of_input_partitioning(spark, folder):
    score = "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') WHEN 2 THEN -0d ELSE hash(id) END AS score"
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", score, "date_add(DATE'2024-01-01', int(id % 700)) AS day"
    )
    first_df, second_df = (
        sharding.write_shards(
            df.repartition(n), (folder / str(n)).path, ["score", "day"], 5
        ).read()
        for n in (1, 7)
    )
    assert (
        first_df.count() == second_df.count() == 30_000
        and first_df.exceptAll(second_df).isEmpty()
    )


def test_shards_stay_balanced_with_skew_and_edge_case_rows(spark, folder):
    rows = [(i, "copy") for i in range(60)] + [(7, "copy")] * 3
    rows += [(None, None, None, None), (70, ""), (71, generate_text(1, 9000))]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    shards = sharding.write_shards(
        docs_df.withColumn("Shard", F.lit("old")),
        folder.path,
        queries.SHARD_DIMENSIONS,
        7,
    )
    stored_df = shards.read()
    assert Counter(stored_df.drop("curve", "shard", "slot").collect()) == Counter(
        docs_df.collect()
    )
    assert_sorted_by_curve(stored_df.collect())
    assert sorted(Counter(row.shard for row in stored_df.collect()).values()) == [
        9,
        9,
        9,
        9,
        10,
        10,
        10,
    ]


def test_empty_input_produces_no_shard_files(no_documents, folder):
    shards = sharding.write_shards(no_documents, folder.path, ["source"], 3)
    assert shards.read().collect() == [] == shards.manifest().collect()
