"""Test column expressions against plain Python equivalents. Malformed inputs are synthetic."""

import csv
import io
import itertools
import random
import re
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from forecourt.functions.calendar import (
    is_open,
    next_open_day,
    open_day_date,
    open_day_number,
)
from forecourt.functions.csv import split_fields
from forecourt.functions.draws import hash_uniform, weighted_choice
from forecourt.functions.parsing import parse_date, parse_integer
from forecourt.functions.sql_text import quote_literal, rounded_percent, rounded_ratio
from forecourt.functions.text import normalize_text, match_key
from forecourt.sources.tables import literal_table
from tests.odd_rows import DATES, NUMBERS, TEXTS
from tests.support import collect_sorted


def evaluate_expression(spark, expression, texts):
    return dict(
        literal_table(spark, zip(texts), "text string")
        .select("text", expression)
        .collect()
    )


def test_parse_integer_accepts_only_ascii_int32_values(spark):
    def expected(text):
        return (
            int(text)
            if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
            else None
        )

    texts = NUMBERS + [
        "".join(chars) for chars in itertools.product("19 +-.\t:\x7f", repeat=4)
    ]
    assert evaluate_expression(spark, parse_integer("text"), texts) == {
        text: expected(text) for text in texts
    }


def test_parse_date_accepts_only_valid_full_dates(spark):
    parsed = evaluate_expression(
        spark,
        parse_date("text"),
        [*DATES, "2025-10-04T00", "12025-10-04", "2025-10", "9999-12-31", None],
    )
    accepted = sorted(str(day) for day in parsed.values() if day)
    assert accepted == ["2024-02-29", "2025-09-28", "2026-01-18", "9999-12-31"]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, fields_by_line = random.Random(1), {}
    for _ in range(500):
        lengths = rng.choices(range(4), k=rng.randrange(2, 6))
        fields = ["".join(rng.choices('a,"\\ é', k=length)) for length in lengths]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        fields_by_line[buffer.getvalue()] = fields
    fields_by_line['"' + 'x,""' * 100_000 + '",end'] = ['x,"' * 100_000, "end"]
    assert (
        evaluate_expression(spark, F.expr(split_fields("text")), fields_by_line)
        == fields_by_line
    )


def test_quote_literal_prevents_sql_injection(spark):
    texts = [text for text in TEXTS if text is not None] + [
        "' OR true --",
        "\\' OR true --",
        "\\u0041",
        "${env:HOME}",
    ]
    assert list(spark.range(1).selectExpr(*map(quote_literal, texts)).first()) == texts


def test_ratios_are_rounded_half_up_exactly(spark):
    pairs = [
        (1, 2),
        (5, 2),
        (201, 2000),
        (29, 2000),
        (10**16 + 10**15 // 2 - 1, 10**15),
    ]
    df = literal_table(spark, [*pairs, (1, 0)], "a bigint, b bigint")
    actual = df.selectExpr(rounded_ratio("a", "b"), rounded_percent("a", "b")).collect()
    half = Fraction(1, 2)
    expected = [
        (int(Fraction(a, b) + half), int(Fraction(1000 * a, b) + half) / 10)
        for a, b in pairs
    ]
    assert actual == [*expected, (None, None)]


def test_open_days_are_numbered_without_gaps(spark):
    days = [date(1969, 12, 20) + timedelta(days=offset) for offset in range(30)]
    numbered_df = literal_table(spark, zip(days), "day date").withColumn(
        "number", open_day_number("day")
    )
    rows = collect_sorted(
        numbered_df.select("day", is_open("day"), "number", open_day_date("number"))
    )
    numbers = [number for _, is_open_day, number, _ in rows if is_open_day]
    assert numbers == list(range(numbers[0], numbers[-1] + 1))
    assert all(
        round_trip_date == next_open_day(day - timedelta(days=1))
        for day, _, _, round_trip_date in rows
    )


def test_weighted_choice_follows_weights_regardless_of_partitioning(spark):
    def sample_choices(num_partitions):
        draws_df = spark.range(20_000, numPartitions=num_partitions).withColumn(
            "draw", hash_uniform("test", "id")
        )
        return collect_sorted(
            draws_df.select(
                "id",
                weighted_choice(
                    "draw", {"never": 0, "often": 3, "seldom": 1, "nor": 0}
                ),
            )
        )

    counts = Counter(value for _, value in sample_choices(1))
    assert sample_choices(1) == sample_choices(7)
    assert counts.keys() == {"often", "seldom"} and counts["seldom"] == pytest.approx(
        5000, abs=300
    )
    with pytest.raises(ValueError):
        weighted_choice("draw", {"never": 0})


def test_match_key_ignores_case_accents_and_surrounding_spaces(spark):
    variants = ["Électrique", "E\N{COMBINING ACUTE ACCENT}lectrique", " ELECTRIQUE "]
    keys = evaluate_expression(
        spark, match_key("text"), [*variants, "Œuf\t", "İ", "한", ""]
    )
    assert {keys[text] for text in variants} == {"electrique"}
    assert keys == {text: normalize_text(text) for text in keys}
