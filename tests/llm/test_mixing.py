from collections import Counter
from itertools import accumulate

import pytest

from forecourt.llm import mixing, queries
from forecourt.session import session_settings
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)


def reference_capped_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets by capping sources and redistributing the remainder until none exceeds its cap."""
    targets = {}
    while remaining_sources := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped = {
            source: max_epochs * sizes[source]
            for source in remaining_sources
            if scale * weights[source] > max_epochs * sizes[source]
        }
        targets |= capped or {
            source: scale * weights[source] for source in remaining_sources
        }
    return targets


def assert_standard_mix(plan):
    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_capped_targets(
        sizes,
        {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)},
        1.5 * sizes.total(),
        2,
    )
    for source, target in targets.items():
        source_rows = sorted(
            (row for row in plan if row.source == source),
            key=lambda row: (row.offset, row.size),
        )
        assert [row.offset for row in source_rows] == [
            0,
            *accumulate(row.size for row in source_rows[:-1]),
        ]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def make_edge_case_documents(spark):
    sources = ["hot"] * 6 + ["Zed", "été", "small", None]
    rows = [(i, generate_text(i, 1 + i % 40), sources[i % 10]) for i in range(200)]
    edge_cases = [
        (None, "a\tb\nc ", "hot"),
        (900, None, "void"),
        (901, generate_text(1, 9000), "hot"),
    ]
    return make_documents_df(spark, [*rows, *rows[:3], *edge_cases])


def test_every_source_meets_its_target(spark, corpus_dir, documents):
    plan = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(words(row.text)) for doc_id, row in documents.items()
    }
    assert_standard_mix(plan)


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    plan = mixing.plan_mix(docs, queries.default_mix_config()).collect()
    assert_standard_mix(plan)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert Counter(
            mixing.plan_mix(docs.repartition(7), queries.default_mix_config()).collect()
        ) == Counter(plan)


def test_mix_word_counts_match_plan(spark):
    docs = with_clashing_columns(make_edge_case_documents(spark))
    config = mixing.MixConfig(
        mixing.named_weights({"hot": 5, "small": 1, "Zed": 0}), scale=0.9, max_epochs=3
    )
    mixed = mixing.mix(docs, config)
    assert mixed.columns == docs.columns
    planned = Counter()
    actual = Counter()
    texts = {row.doc_id: row.text for row in docs.collect()}
    for row in mixing.plan_mix(docs, config).collect():
        planned[row.source, row.doc_id] += row.taken
    for row in mixed.collect():
        actual[row.source, row.doc_id] += len(words(row.text))
        assert texts[row.doc_id].startswith(row.text) and row.epoch == "epoch"
    assert actual == +planned and {source for source, _ in actual} == {"hot", "small"}


@pytest.mark.parametrize("shared_id", [None, 7])
def test_sampling_with_duplicate_ids_is_uniform_and_order_independent(spark, shared_id):
    rows = [(shared_id, generate_text(i, 5 if i % 2 else 15)) for i in range(400)]
    config = mixing.MixConfig(mixing.named_weights({"web": 1}), scale=0.5)
    mixed = Counter(mixing.mix(make_documents_df(spark, rows), config).collect())
    assert mixed == Counter(
        mixing.mix(
            make_documents_df(spark, rows[::-1]).repartition(5), config
        ).collect()
    )
    lengths = Counter(len(words(row.text)) for row in mixed)
    assert 70 < lengths[5] < 130 and 70 < lengths[15] < 130


def test_empty_input_returns_empty_mix(no_documents):
    assert (
        mixing.mix(
            no_documents, queries.default_mix_config(), epoch_column="epoch"
        ).collect()
        == []
    )
