"""PII detection and masking tests. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from forecourt.llm import pii, queries
from tests.llm.corpus import apply_column_function, uses_python_udf


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def mask_texts(spark, texts):
    return apply_column_function(
        spark, lambda text: pii.mask_spans(text, pii.find_spans(text)), texts
    )


def test_personal_data_query_matches_reference_regexes(spark, corpus_dir, documents):
    result = queries.personal_data(spark, corpus_dir)
    rows = result.collect()
    assert len(rows) == len(documents) and not uses_python_udf(result)
    for row in rows:
        spans = reference_spans(documents[row.doc_id].text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_RULES
        ]


def test_core_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(3)
    parts = ["4111 1111 1111 1111", "a@b.co", "10.0.0.1", "+1 (555) 010-9999"]
    parts += ["256", "0000007", " version ", *"@.+- 19a_😀\n"]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(3000)),
    ]
    actual = apply_column_function(spark, pii.find_spans, texts)
    core_spans = [
        [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in REFERENCE_RULES
        ]
        for spans in actual
    ]
    assert core_spans == [reference_spans(text) for text in texts]


def test_masking_depends_on_checksums_and_context(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32 today": "to [IBAN] today",
        "paid with 3782 822463 10005.": "paid with [PAN].",
        "4111111111111111 4012888888881881": "[PAN] [PAN]",
        "n° 2 69 05 49 588 157 80": "n° [NIR]",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "Téléphone 01 99 00 12 34": "Téléphone [TEL]",
        "from 2001:db8::8a2e:370:7334 at noon": "from [IPV6] at noon",
        "﻿😀 x+33199001234@mail.example é 10.0.0.1": "﻿😀 [EMAIL] é [IP]",
    }
    unchanged = [
        "to GB83 WEST 1234 5698 7654 32 today",
        "4111 1111 1111 1112",
        "invoice 378282246310005",
        "n° 2 69 05 49 588 157 81",
        "part 123-45-6789",
        "SSN: 666-45-6789",
        "in hotel room 01 99 00 12 34 at 12:30:45",
        "",
        None,
    ]
    assert mask_texts(spark, [*expected, *unchanged]) == [
        *expected.values(),
        *unchanged,
    ]


def test_context_adjusts_confidence_score(spark):
    actual = apply_column_function(
        spark, pii.find_spans, ["host 1.2.3.4", "see 1.2.3.4", "version 1.2.3.4"]
    )
    assert [spans[0].score for spans in actual] == [1.0, 0.85, 0.55]


def test_very_long_texts_are_fully_scanned(spark):
    runs = [
        "7" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "a@" * 100_000,
        "1." * 3 + "9" * 100_000,
    ]
    many_emails = "é a@b.example " * 20_000
    expected = [*(f"{run} [EMAIL]" for run in runs), "é [EMAIL] " * 20_000]
    assert (
        mask_texts(spark, [*(f"{run} z@y.example" for run in runs), many_emails])
        == expected
    )


def test_empty_input_returns_no_spans(no_documents):
    assert no_documents.select(pii.find_spans(F.col("text"))).collect() == []
