"""Corpus queries that run each operator on its full input table. Each query takes (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import (
    bpe,
    languages,
    licenses,
    mixing,
    neighbours,
    pii,
    quality,
    sharding,
    simhash,
)
from forecourt.llm.pages import extraction
from forecourt.session import new_work_folder

N_SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
N_NEIGHBOURS = 10
TARGET_RECALL = 0.98


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read documents (doc_id, text, lang, source, n_chars), pages (page_id, url, html) or embeddings."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def default_mix_config() -> mixing.MixConfig:
    """Return the default mix: cyclic source weights 3, 1, 2, a 1.5x corpus budget and at most two epochs per source."""
    return mixing.MixConfig(mixing.cyclic_weights([3, 1, 2]), scale=1.5, max_epochs=2)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 size-balanced shards, then read back each document's location and checksum.

    A document's size is the UTF-8 byte length of its text, plus 8 bytes for its ID.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    docs = read_corpus_table(spark, data_dir, "documents")
    dataset = sharding.write_shards(
        docs, new_work_folder(spark, "shards"), SHARD_DIMENSIONS, N_SHARDS, size
    )
    return dataset.read().select(
        "doc_id",
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    core_kinds = [recogniser.kind for recogniser in pii.CORE_RECOGNISERS]
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", pii.find_spans(F.col("text")).alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result. `base_failed` flags too-short or repetitive texts."""
    base_rules = F.lit(["too_few_words", "repeated_passages"])
    return quality.assess_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count that the default mix samples from each document, with its source's size and target."""
    return mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), default_mix_config()
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest `doc_id` in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `doc_id`, `token_ids`, the token count, and digests of the token IDs and the decoded bytes.

    `tokenizer_dir` holds the vocabulary file and defaults to the `TOKENIZER_DIR` environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    tokenizer = bpe.Tokenizer.from_file(docs.sparkSession, vocab_path)
    token_ids = F.col("coded.ids")
    return docs.select(
        "doc_id", tokenizer.round_trip(F.col("text")).alias("coded")
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        token_ids.alias("token_ids"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    return tokenize_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text. The pages are unlabelled, so the model is trained on synthetic pages."""
    extractor = extraction.fit_extractor(extraction.generate_synthetic_pages(spark))
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", extractor.main_text(F.col("html")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses as a sorted, comma-separated string, and all findings as JSON."""
    docs = read_corpus_table(spark, data_dir, "documents")
    confirmed = F.array_sort(
        F.array_distinct(
            F.filter("findings", lambda finding: finding["confirmed"])["license"]
        )
    )
    return docs.select(
        "doc_id", licenses.scan_licenses(F.col("text")).alias("findings")
    ).select(
        "doc_id",
        F.size(confirmed).cast("long").alias("n_licenses"),
        F.array_join(confirmed, ",").alias("licenses"),
        F.to_json("findings").alias("findings"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours, with distances, of each `vec_id` divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    radius = index.radius_for(TARGET_RECALL, N_NEIGHBOURS)
    results = index.search(
        embeddings.filter(F.col("vec_id") % 100 == 0), N_NEIGHBOURS, radius
    )
    return results.select(
        "query_id",
        "rank",
        F.col("id").alias("vec_id"),
        F.col("distance").alias("score"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language proportions (JSON). 20% are held out from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    model = languages.fit_languages(docs.filter(~held_out))
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.identify(F.col("text")).alias("verdict"),
    ).select(
        "doc_id",
        "held_out",
        F.col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        F.to_json("verdict.mixture").alias("mixture"),
    )
