"""Training corpus pipeline: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, including extra ones, and recompute `n_chars` when they modify the text. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import mixing, pii, quality, simhash
from forecourt.llm.queries import (
    read_corpus_table,
    default_mix_config,
    tokenize_documents,
)
from forecourt.session import materialize


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, come from a blocked host, or have null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group of near duplicates. Null ids sort last."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. No rows are dropped, and null text stays null."""
    text = F.col("text")
    return _recompute_char_count(
        docs.withColumn("text", pii.mask_spans(text, pii.find_spans(text)))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents to meet each source's budget. Repeated rows keep their `doc_id`."""
    return _recompute_char_count(mixing.mix(docs, default_mix_config()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_pii),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
