import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from forecourt.llm import quality, queries, queries_sql
from forecourt.sources.tables import literal_table
from tests.llm.corpus import (
    apply_column_function,
    make_documents_df,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
    words,
)


def count_words_in_repeated_ngrams(text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    return len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )


def test_quality_signals_match_duckdb_reference(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.QUALITY_SIGNALS)
        actual = (
            queries.host_quality(spark, corpus_dir).select(*expected.columns).collect()
        )
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def test_repeated_ngram_word_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "a a a a a",
        "a a a a a a",
        "é é b\tc\rd e é é b c d e",
        generate_text(0, 30_000) * 2,
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(200)]
    signals = apply_column_function(spark, quality.text_signals, texts)
    assert [(s.n_words, s.n_repeat_words) for s in signals] == [
        (len(words(t)), count_words_in_repeated_ngrams(t)) for t in texts
    ]


def test_failed_rules_are_reported_by_name(spark):
    texts = {
        "": generate_text(1),
        "too_few_words": "only four words here",
        "repeated_passages": f"{generate_text(2)} {generate_text(2)}",
        "stutter": " ".join(f"{word} {word}" for word in words(generate_text(3))),
        "symbols": generate_text(4).replace(" ", "## "),
        "duplicate_lines": "\n".join(
            [generate_text(5), "menu", "menu", "menu", "menu"]
        ),
        "word_length": " ".join(word * 9 for word in words(generate_text(6))),
    }
    assessed = quality.assess_quality(
        make_documents_df(
            spark, [(i, text, None) for i, text in enumerate(texts.values())]
        )
    )
    assert [
        (",".join(r.failed_rules), r.kept) for r in assessed.orderBy("doc_id").collect()
    ] == [(rule, not rule) for rule in texts]


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark):
    host_counts = {
        "https://www.Spam.example/a": (10, 50),
        "unlucky": (1, 2),
        **{f"fine{n}": (27, 3) for n in range(30)},
    }
    rows = [
        (text, host)
        for host, (n_passed, n_failed) in host_counts.items()
        for text in [generate_text(1)] * n_passed + [None] * n_failed
    ]
    assessed = quality.assess_quality(
        make_documents_df(spark, [(i, *row) for i, row in enumerate(rows)])
    ).collect()
    assert {row.host for row in assessed if row.host_rejected} == {"spam.example"}
    assert Counter(row.host for row in assessed if row.kept) == {
        "unlucky": 1,
        **{f"fine{n}": 27 for n in range(30)},
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    host_params = [(rng.randint(1, 80), rng.betavariate(2, 8)) for _ in range(4000)]
    hosts = [
        (size, sum(rng.random() < rate for _ in range(size)))
        for size, rate in host_params
    ]
    prior = quality.fit_beta_prior(
        literal_table(spark, hosts, "n_documents long, n_failed long")
    )
    assert prior == pytest.approx((2, 8), rel=0.12)


def test_drops_documents_labelled_low_quality_and_keeps_clean_ones(spark, corpus_dir):
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    labelled = queries.host_quality(spark, corpus_dir).join(labels, "doc_id")
    pass_rates = dict(
        labelled.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.995


def test_filter_handles_edge_case_rows_and_preserves_input_columns(spark, no_documents):
    valid_rows = [
        (None, generate_text(1), None),
        (1, generate_text(2)),
        (1, generate_text(2)),
        (4, generate_text(3)),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*valid_rows, (2, None, None), (3, "")])
    )
    assert Counter(quality.filter_by_quality(docs).collect()) == Counter(
        docs.filter("length(text) > 0").collect()
    )
    assert quality.filter_by_quality(no_documents).collect() == []
    assert not uses_python_udf(docs.select(quality.text_signals(F.col("text"))))
