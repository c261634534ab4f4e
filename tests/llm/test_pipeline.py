import hashlib
from collections import Counter

import corpus_pipeline
from forecourt.session import materialize
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns


def test_each_stage_processes_previous_stage_output(spark):
    # The email address is fictional.
    pii_text = f"{generate_text(1)} sam@mail.example {generate_text(2)}"
    edge_cases = [
        (100, pii_text),
        (100, pii_text),
        (101, pii_text.upper()),
        (102, None),
        (103, ""),
        (None, generate_text(3), None, None),
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [(i, generate_text(10 + i), f"s{i % 3}") for i in range(30)] + edge_cases,
        )
    )
    results, df = [], docs
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, ""))
        results.append(df.collect())
        assert stage is corpus_pipeline.encode or df.dtypes == docs.dtypes
    filtered, deduplicated, masked, mixed, encoded = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(30), 100, 100, 101, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(30), 100, None]
    )
    texts = {row.doc_id: row.text for row in masked}
    assert texts == {
        row.doc_id: row.text.replace("sam@mail.example", "[EMAIL]")
        for row in deduplicated
    }
    assert all(
        row.n_chars == len(row.text) and texts[row.doc_id].startswith(row.text)
        for row in masked + mixed
    )
    words_in, words_out = (
        sum(len(row.text.split()) for row in rows) for rows in (masked, mixed)
    )
    assert abs(words_out - 1.5 * words_in) <= 3
    digests = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == digests


def test_empty_corpus_returns_no_tokens(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
