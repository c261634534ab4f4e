"""Main-text extraction using gradient-boosted trees over DOM nodes, with hierarchical decoding.

The model predicts the log-odds that each node contains main text. Decoding then finds the most likely
selection in which every selected node has a selected parent and, unless it is a leaf, a selected child.

Extraction is a column function that needs no shuffle and is unaffected by other columns or duplicate rows.
It returns an empty string for null or empty pages and pages without main text. Pages are parsed in full
regardless of length or depth, and nodes with log-odds of zero are dropped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.frames import bounded_sample
from forecourt.llm.pages import dom, layouts
from forecourt.llm.pages.boosting import BoostedTrees, fit_trees
from forecourt.llm.pages.features import Forest, node_features
from forecourt.llm.workers import batch_udf, map_batches, sanitize_text
from forecourt.session import materialize

TRAINING_PAGES = 2_000


def decode_tree(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the hierarchically consistent node mask that maximises the total log-odds.

    Parents must precede their children, and a root is its own parent.
    """
    gain = list(log_odds)
    best_child = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] is not None:
            gain[node] += min(gain[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gain[parent] += max(gain[node], 0)
            if best_child[parent] is None or gain[node] >= gain[best_child[parent]]:
                best_child[parent] = node
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        has_gain = gain[node] > 0
        selected.append(
            has_gain
            if parent == node
            else selected[parent] and (has_gain or best_child[parent] == node)
        )
    return selected


@dataclass(frozen=True)
class Extractor:
    trees: BoostedTrees

    def main_text(self, html: Column) -> Column:
        """Extract each page's main text in document order, one block per line."""

        def extract_batch(pages: pa.Array) -> pa.Array:
            return pa.array(self.extract(pages.to_pylist()), pa.string())

        return batch_udf(extract_batch, "string", sanitize_text(html))

    def extract(self, pages: Sequence[str]) -> list[str]:
        forest = Forest([dom.parse(html) for html in pages])
        selected = decode_tree(
            forest.parent.tolist(), self.trees.log_odds(node_features(forest)).tolist()
        )
        bounds = zip(forest.roots, forest.end[forest.roots], strict=True)
        return [
            "\n".join(filter(None, compress(forest.nodes.text[a:b], selected[a:b])))
            for a, b in bounds
        ]


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [dom.parse(html) for html in batch["html"].to_pylist()]
        main_lines = [
            set(text.split("\n")) - {""} for text in batch["main_text"].to_pylist()
        ]
        forest = Forest(pages)
        is_main = [
            node.text in lines
            for page, lines in zip(pages, main_lines, strict=True)
            for node in page
        ]
        labels = forest.subtree(is_main)
        features = node_features(forest)
        rows = pa.ListArray.from_arrays(
            np.arange(len(labels) + 1, dtype=np.int32) * len(features),
            features.T.ravel(),
        )
        yield pa.record_batch([rows, labels > 0], ["features", "label"])


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = TRAINING_PAGES, max_nodes: int = 150_000
) -> Extractor:
    """Train an extractor on `html` and `main_text` columns. A block is positive if it matches a line of `main_text`.

    The trees are fitted on at most `max_nodes` nodes from at most `max_pages` pages, both sampled by hash.
    """
    pages = labelled_df.select(
        *(sanitize_text(F.col(name)).alias(name) for name in ("html", "main_text"))
    )
    sample = bounded_sample(pages, "html", max_pages)
    nodes = (
        map_batches(sample, _label_nodes, "features array<float>, label boolean")
        .limit(max_nodes)
        .toArrow()
    )
    if not len(nodes):
        raise ValueError("There are no labelled pages to learn from")
    features = (
        nodes["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
        .T
    )
    return Extractor(fit_trees(features, nodes["label"].to_numpy().astype(float)))


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = TRAINING_PAGES, first_seed: int = 0
) -> DataFrame:
    """Generate pages with random layouts and their `main_text`, for training when no hand-labelled pages exist."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = map(layouts.generate_labelled_page, batch["id"].to_pylist())
            yield pa.record_batch(
                [*map(pa.array, zip(*pages, strict=True))], ["html", "main_text"]
            )

    seeds = spark.range(first_seed, first_seed + n_pages)
    return materialize(
        map_batches(seeds, generate_batches, "html string, main_text string")
    )
