import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import languages, queries
from tests.llm.corpus import (
    apply_column_function,
    make_documents_df,
    with_clashing_columns,
)


def test_identifies_language_of_held_out_documents(spark, corpus_dir, documents):
    rows = queries.language_mixtures(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in documents
    }
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id].lang
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_estimates_language_proportions_in_multilingual_documents(
    spark, corpus_dir, documents
):
    model = languages.fit_languages(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").filter("doc_id < 500")
    )
    large_vocab_docs = [
        row for _, row in sorted(documents.items()) if len(set(row.text.split())) > 500
    ]
    held_out = {row.lang: row.text for row in large_vocab_docs if row.doc_id >= 500}
    mixtures = [
        {"en": 3000},
        {"en": 2100, "fr": 900},
        {"de": 1500, "es": 1200, "fr": 300},
    ]
    texts = [
        " ".join(held_out[lang][100 : 100 + size] for lang, size in mixture.items())
        for mixture in mixtures
    ]
    for mixture, prediction in zip(
        mixtures, apply_column_function(spark, model.identify, texts), strict=True
    ):
        assert prediction.lang == max(mixture, key=mixture.get)
        assert prediction.mixture == pytest.approx(
            {lang: size / 3000 for lang, size in mixture.items()}, abs=0.05
        )


def test_high_penalty_suppresses_minority_language():
    likelihoods = np.array([[1, 1e-3]] * 97 + [[1e-3, 1]] * 3)
    assert languages.infer_shares(likelihoods, np.array([100]), penalty=1)[
        0
    ] == pytest.approx([0.97, 0.03], abs=2e-3)
    assert languages.infer_shares(
        likelihoods, np.array([100]), penalty=10
    ).tolist() == [[1, 0]]


def test_handles_edge_case_rows_in_training_and_prediction(spark):
    rows = [
        (1, "aaa aab", None, "x"),
        (1, "aaa aab", None, "x"),
        (None, "ÜÜÜ üzz", None, "y"),
        (3, None, None, "z"),
    ]
    model = languages.fit_languages(
        with_clashing_columns(make_documents_df(spark, [*rows, (4, "qqq", None, None)]))
    )
    assert model.languages == ["x", "y"]
    texts = [None, "", "12 !? 😀", "AAA", "aaa " * 40_000 + "üüü " * 90_000]
    predictions = apply_column_function(spark, model.identify, texts)
    assert [prediction.lang for prediction in predictions] == [
        "und",
        "und",
        "und",
        "x",
        "y",
    ]
    assert [prediction.score for prediction in predictions[:3]] == [0, 0, 0]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(
    spark, no_documents
):
    tied_model = languages.fit_languages(
        make_documents_df(spark, [(1, "same", None, "b"), (2, "same", None, "a")])
    )
    assert apply_column_function(spark, tied_model.identify, ["same"])[0][:2] == (
        "a",
        0.5,
    )
    empty_model = languages.fit_languages(no_documents)
    assert (
        apply_column_function(spark, empty_model.identify, ["words"])[0].lang == "und"
    )
    assert no_documents.select(empty_model.identify(F.col("text"))).collect() == []
