"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, counted over all labelled texts.
A document is split into short spans, each assumed to be monolingual. Expectation-maximisation (EM)
estimates the language shares from the span likelihoods, and a language is added to the document's
mixture only if it improves the log-likelihood by more than a penalty.

Null text, text without letters, and any text scored by an empty model are labelled `und` with score 0.
Ties are broken by language name. Training skips rows with a null text or label and does not
deduplicate. Prediction is a column function that uses the full text and no other columns.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.workers import batch_udf, map_batches, sanitize_text

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
SPAN_BYTES = 32
BUCKET_BITS = 17
# Each language adds half a megabyte to the broadcast model.
MAX_LANGUAGES = 512

_SMOOTHING = 0.1
_EM_STEPS = 30
# Likelihood floor that limits how much one outlier span, such as a name or URL, can count against a language.
_MIN_LIKELIHOOD = 1e-6
_BYTES_PER_CHUNK = 4096 * SPAN_BYTES
_LIKELIHOODS_PER_CHUNK = 2_000_000
_BLANK_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _normalize_and_pad(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Normalize each text to lowercase words and zero-pad it to whole spans. Return the joined bytes and span counts."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    cleaned = [
        b" %b " % b" ".join(text.translate(_BLANK_NON_LETTERS).split())
        for text in lowered
    ]
    n_spans = [(len(text) + max(NGRAM_ORDERS)) // SPAN_BYTES + 1 for text in cleaned]
    return b"".join(
        text.ljust(n * SPAN_BYTES, b"\0")
        for text, n in zip(cleaned, n_spans, strict=True)
    ), np.array(n_spans)


def _iter_ngram_buckets(padded: bytes) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets in chunks, indexed by n-gram order and position. Padding maps to bucket 0."""
    windows = np.ndarray(len(padded), "<u4", padded + b"\0\0\0", strides=1)
    masks = np.array([[(1 << 8 * order) - 1] for order in NGRAM_ORDERS], np.uint32)
    for start in range(0, len(windows), _BYTES_PER_CHUNK):
        chunk = windows[start : start + _BYTES_PER_CHUNK]
        yield (np.where(chunk & 0xFF, chunk, 0) & masks) * np.uint32(0x9E3779B1) >> (
            32 - BUCKET_BITS
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label: dict[str, np.ndarray] = {}
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            counts = counts_by_label.setdefault(
                label, np.zeros(1 << BUCKET_BITS, np.int64)
            )
            for buckets in _iter_ngram_buckets(
                _normalize_and_pad(
                    batch["text"].filter(pc.equal(batch["label"], label))
                )[0]
            ):
                counts += np.bincount(buckets.ravel(), minlength=len(counts))
    for label, counts in counts_by_label.items():
        bucket_ids = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch(
            [pa.repeat(label, len(bucket_ids)), bucket_ids, counts[bucket_ids]],
            ["label", "bucket", "n"],
        )


def _sum_per_document(values: np.ndarray, n_spans: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(n_spans) - n_spans)


def _span_posteriors(
    likelihoods: np.ndarray, n_spans: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's language posterior and marginal likelihood, using its document's shares as the prior."""
    joint = likelihoods * np.repeat(shares, n_spans, axis=0)
    marginal = joint.sum(axis=1, keepdims=True)
    return joint / marginal, marginal


def infer_shares(
    likelihoods: np.ndarray, n_spans: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate each document's language shares from the likelihoods of its `n_spans` consecutive spans.

    Uses greedy forward selection from the best single language. A document stops at the first candidate
    whose log-likelihood gain does not exceed `penalty + log(n_spans) / 2`.
    """
    shares = np.eye(likelihoods.shape[1])[
        _sum_per_document(np.log(likelihoods), n_spans).argmax(axis=1)
    ]
    active = np.arange(len(n_spans))
    while len(active):
        marginal = _span_posteriors(likelihoods, n_spans, shares[active])[1]
        min_gain = penalty + np.log(n_spans) / 2
        threshold = _sum_per_document(np.log(marginal[:, 0]), n_spans) + min_gain
        # Upper bound on each candidate language's gain: assign it every span it fits better, at no cost.
        max_gain = _sum_per_document(
            np.log(np.maximum(likelihoods / marginal, 1)), n_spans
        ) * (shares[active] == 0)
        eligible = max_gain.max(axis=1) > min_gain
        active = active[eligible]
        likelihoods = likelihoods[np.repeat(eligible, n_spans)]
        n_spans = n_spans[eligible]

        candidate_shares = 0.8 * shares[active]
        candidate_shares[np.arange(len(active)), max_gain[eligible].argmax(axis=1)] = (
            0.2
        )
        for _ in range(_EM_STEPS):
            posteriors, marginal = _span_posteriors(
                likelihoods, n_spans, candidate_shares
            )
            candidate_shares = _sum_per_document(posteriors, n_spans) / n_spans[:, None]
        accepted = (
            _sum_per_document(np.log(marginal[:, 0]), n_spans) > threshold[eligible]
        )
        shares[active[accepted]] = candidate_shares[accepted]
        active = active[accepted]
        likelihoods = likelihoods[np.repeat(accepted, n_spans)]
        n_spans = n_spans[accepted]
    return shares


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and, for each language, the log-probability of every n-gram bucket."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, text: Column, penalty: float = 10.0) -> Column:
        """Return a struct of the primary language `lang`, its `score`, and a `mixture` map of language to share.

        The score is the primary language's share, discounted if a language outside the mixture fits nearly as well.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.identify_batch(texts, penalty)

        valid_text = F.when(text.rlike(r"\p{L}"), sanitize_text(text))
        return batch_udf(
            predict_batch,
            "struct<lang:string,score:double,mixture:map<string,double>>",
            valid_text,
        )

    def identify_batch(self, texts: pa.Array, penalty: float) -> pa.Array:
        valid_texts = texts.drop_null() if self.languages else []
        chunk_size = (
            len(valid_texts)
            // (
                texts.nbytes
                // SPAN_BYTES
                * len(self.languages)
                // _LIKELIHOODS_PER_CHUNK
                + 1
            )
            + 1
        )
        chunks = (
            valid_texts[start : start + chunk_size]
            for start in range(0, len(valid_texts), chunk_size)
        )
        predictions = (
            prediction
            for chunk in chunks
            for prediction in self._verdicts(chunk, penalty)
        )
        fallback = (UNDETERMINED, 0.0, [])
        rows = [
            next(predictions, fallback) if is_valid else fallback
            for is_valid in texts.is_valid().tolist()
        ]
        fields = {
            "lang": pa.string(),
            "score": pa.float64(),
            "mixture": pa.map_(pa.string(), pa.float64()),
        }
        return pa.array(rows, pa.struct(fields))

    def _span_likelihoods(self, padded: bytes) -> np.ndarray:
        """Return each span's per-language likelihoods, relative to its most likely language.

        N-grams of different orders overlap, so log-probabilities are averaged across orders rather than summed.
        """
        chunk_scores = []
        for buckets in (chunk.astype(np.intp) for chunk in _iter_ngram_buckets(padded)):
            byte_log_probs = (
                table.take(buckets).mean(axis=0) for table in self.log_probabilities
            )
            chunk_scores.append(
                [
                    log_probs.reshape(-1, SPAN_BYTES).sum(axis=1)
                    for log_probs in byte_log_probs
                ]
            )
        log_likelihoods = np.hstack(chunk_scores).T.astype(np.float64)
        return np.maximum(
            np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)),
            _MIN_LIKELIHOOD,
        )

    def _verdicts(self, texts: pa.Array, penalty: float) -> Iterator[tuple]:
        padded, n_spans = _normalize_and_pad(texts)
        likelihoods = self._span_likelihoods(padded)
        shares = infer_shares(likelihoods, n_spans, penalty)
        primary = shares.argmax(axis=1)
        doc_loglik = _sum_per_document(np.log(likelihoods), n_spans)
        excluded_odds = np.exp(
            np.minimum(
                doc_loglik - np.take_along_axis(doc_loglik, primary[:, None], axis=1), 0
            )
        ) * (shares == 0)
        scores = np.minimum(shares.max(axis=1), 1) / (1 + excluded_odds.sum(axis=1))
        for lang_index, score, row in zip(primary, scores, shares, strict=True):
            yield self.languages[lang_index], score, [
                (self.languages[i], row[i]) for i in np.flatnonzero(row)
            ]


def fit_languages(docs: DataFrame, label_column: str = "lang") -> LanguageModel:
    """Fit a model on the n-grams of each labelled `text`. Only one count per language and bucket is collected."""
    labelled = (
        docs.filter(F.col("text").rlike(r"\p{L}"))
        .select(F.col(label_column).alias("label"), "text")
        .dropna()
    )
    partial_counts = map_batches(
        labelled.withColumn("text", sanitize_text(F.col("text"))),
        _count_ngrams,
        "label string, bucket long, n long",
    )
    if docs.select(label_column).dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_column} holds more than {MAX_LANGUAGES} languages"
        )
    totals = (
        partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(totals["label"].unique().to_pylist())
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    lang_indices = pc.index_in(totals["label"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    # Smooth towards the mean over all languages so that unseen n-grams do not favour any language.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = (frequencies.sum(axis=0) + 1 / counts.shape[1]) / (len(languages) + 1)
    return LanguageModel(
        languages,
        np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background).astype(
            np.float32
        ),
    )
