"""Test helpers for small synthetic corpora."""

import random
import re

from pyspark.sql import functions as F

from forecourt.sources.tables import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CLASHING_NAMES = "kept host size taken key range weight rows fingerprint row epoch n_words _salt _carried_0".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text[, source[, lang]]) tuples."""
    padded = [(*row, *("web", "en")[len(row) - 2 :]) for row in rows]
    records = [
        (doc_id, text, lang, source, None if text is None else len(text))
        for doc_id, text, source, lang in padded
    ]
    return literal_table(spark, records, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df):
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CLASHING_NAMES),
        F.lit(1).alias("a.b"),
    )


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = literal_table(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    return [
        row[1]
        for row in sorted(
            df.select("place", function(F.col("value"))).collect(),
            key=lambda row: row[0],
        )
    ]


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
