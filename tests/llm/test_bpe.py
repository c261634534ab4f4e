import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from forecourt.llm import bpe, queries
from forecourt.sources.tables import literal_table
from tests.llm.corpus import apply_column_function, generate_text


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark, ranks):
    return bpe.Tokenizer(spark, ranks)


def test_round_trip_query_matches_tiktoken(spark, corpus_dir, documents, library):
    def compute_count_and_digests(text):
        ids = library.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_count_and_digests(row.text))
        for doc_id, row in documents.items()
    ]
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, library):
    rng = random.Random(6)
    parts = [
        *"aaeetnn  \n\t\r=-.0019'sé漢😀  \x1c\x85\x00́²",
        "<|endoftext|>",
        "'ll",
        " the",
    ]
    texts = [
        None,
        "",
        "a" * 5001,
        "=" * 999,
        " " * 300 + "x",
        generate_text(1, 3000).replace(" ", ""),
        generate_text(2, 30_000),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(2000)]
    assert apply_column_function(spark, tokenizer.encode, texts) == [
        library.encode_ordinary(text or "") for text in texts
    ]
    decoded = apply_column_function(
        spark, lambda text: tokenizer.decode(tokenizer.encode(text)), texts
    )
    assert decoded == [(text or "").encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_all_unicode_planes_with_letters(
    spark, tokenizer, library
):
    # The apostrophe joins a preceding symbol's pre-token, but after a letter or digit it stays with the "s".
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(probes[start : start + 256]) for start in range(0, len(probes), 256)
    ]
    assert apply_column_function(spark, tokenizer.encode, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [[64], [64, 99_999], [-5], [None], [], None]
    assert apply_column_function(spark, tokenizer.decode, id_lists, "array<int>") == [
        b"a",
        None,
        None,
        None,
        b"",
        b"",
    ]


def test_prefix_table_encodes_every_prefix(ranks, library):
    vocabulary = bpe.Vocabulary(ranks)
    piece = "internationalisationsssssaaaaaaa"
    table = vocabulary.extend([], piece.encode())
    assert all(
        vocabulary.spell(table[:end]) == library.encode_ordinary(piece[:end])
        for end in range(len(piece) + 1)
    )


def test_incremental_encoding_matches_full_encoding(spark, tokenizer, library):
    rng = random.Random(7)
    edits = [
        (None, "new"),
        ("old", None),
        ("it'", "it'll"),
        ("a  ", "a  b"),
        ("caf", "café"),
    ]
    for seed in range(200):
        old_text = generate_text(seed, 12)
        start, end = sorted(rng.choices(range(len(old_text) + 1), k=2))
        edits.append(
            (
                old_text,
                old_text[:start]
                + rng.choice(["", " ", "é", "ing", "\n\n7"])
                + old_text[end:],
            )
        )
    edits_df = literal_table(spark, edits, "old string, new string")
    table = tokenizer.prefix_table(
        F.col("new"), old_table=tokenizer.prefix_table(F.col("old"))
    )
    for new_text, ids in edits_df.select("new", tokenizer.spell(table)).collect():
        assert ids == library.encode_ordinary(new_text or "")


def test_vocabulary_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="Token 256"):
        bpe.Vocabulary({**{bytes([byte]): byte for byte in range(256)}, b"abc": 256})
