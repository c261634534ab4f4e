"""Mix data sources to target weights with exact word counts.

Each source is allocated a word budget. Its documents are sorted by a hash key, and a prefix sum of their
sizes gives each document's offset. The mix includes as many full epochs of the source as the budget
allows, followed by a partial epoch truncated at the exact word where the budget runs out.

A null source is treated as its own group. Null and empty texts have size 0 and are never sampled. The key
hashes both id and text, so rows that share only a `doc_id`, including null, do not cause skew. Duplicate
rows are counted separately. Output is deterministic for a given seed, regardless of input partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.expressions import first_words, hash_uniform, word_count
from forecourt.llm.frames import (
    get_stashed_column,
    restore_columns,
    stash_columns,
    get_shuffle_partitions,
)
from forecourt.llm.prefix_sums import prefix_sums, range_offsets, sort_range
from forecourt.session import broadcast_if_small, materialize

# Ranges are hash-partitioned, so each task needs several for the load to be balanced.
_RANGES_PER_TASK = 8


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weight` is evaluated on one row per source, with the columns `source` and `source_size`; sources
    without a positive weight are excluded. The mix targets `scale` times the corpus word count, and
    includes each source at most `max_epochs` times.
    """

    weight: Column
    scale: float = 1.0
    max_epochs: int = 4
    seed: int = 0


def named_weights(weights: Mapping[str, float]) -> Column:
    """Look up each source's weight by name."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    return F.try_element_at(weight_map, "source")


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to sources sorted by name, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count in proportion to its weight, redistributing any excess over its cap.

    Uses water-filling: sources reach their caps in order of cap / weight. Capping them one by one raises
    the level (words per unit of weight) while the caps bind and lowers it afterwards, so the maximum
    level is the solution. The unpartitioned windows only process one row per source.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_epochs
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.coalesce(
        F.sum(cap).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    remaining_weight = F.sum(weight).over(full_window) - F.coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    level = F.try_divide(
        config.scale * F.sum("source_size").over(full_window) - capped_words,
        remaining_weight,
    )
    target = F.least(
        cap.cast("double"),
        weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0)),
    )
    return (
        sources.withColumn(
            "weight", F.greatest(config.weight.cast("double"), F.lit(0.0))
        )
        .withColumn("level", F.when(weight > 0, level))
        .select("source", "source_size", target.alias("target"))
    )


def _allocate_word_budget(docs: DataFrame, config: MixConfig) -> DataFrame:
    sort_key = hash_uniform(F.lit(config.seed), F.col("doc_id"), F.col("text"))
    # Keys are uniform, so equal-width ranges of [0, 1) are balanced and spread a skewed source across all tasks.
    range_key = sort_range(
        F.floor(sort_key * _RANGES_PER_TASK * get_shuffle_partitions(docs)),
        group=F.col("source"),
    )
    stashed_df = stash_columns(
        docs,
        doc_id=F.col("doc_id"),
        key=sort_key,
        range=range_key,
        size=word_count(F.col("text")),
    )

    offsets = materialize(range_offsets(stashed_df, ["size"]))
    sources = offsets.select(
        F.col("range.group").alias("source"), F.col("size_total").alias("source_size")
    ).distinct()
    budgets = offsets.join(
        compute_source_targets(sources, config),
        F.col("range.group").eqNullSafe(F.col("source")),
    )
    with_offsets = prefix_sums(
        stashed_df, broadcast_if_small(budgets), ["size"], ["key", "doc_id", "size"]
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        F.greatest(budget % epoch_size - F.col("size_before"), F.lit(0)), "size"
    )
    return with_offsets.withColumn(
        "taken",
        F.call_function("div", budget, epoch_size) * F.col("size")
        + partial_epoch_words,
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row, with the number of words `taken` from it across all epochs.

    Also includes `doc_id`, `source`, the `size` in words, the first word's `offset` in the source's sort
    order, and the source's `source_size` and `target`. No text is shuffled and other columns are ignored.
    """
    offset = F.col("size_before").alias("offset")
    return _allocate_word_budget(docs, config).select(
        "doc_id", "size", "source_size", "target", "taken", "source", offset
    )


def mix(
    docs: DataFrame, config: MixConfig, epoch_column: str | None = None
) -> DataFrame:
    """Return the mixed dataset: each row of `docs`, with all its columns, once per epoch that includes it.

    In each source, the row where the budget runs out has its `text` truncated after the last sampled word.
    If set, `epoch_column` holds the zero-based epoch number, replacing any existing column of that name.
    """
    epochs = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    )
    exploded = (
        _allocate_word_budget(docs, config)
        .filter(F.col("taken") > 0)
        .withColumn("epoch", epochs)
    )
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    text = get_stashed_column(docs, "text")
    extra_columns = {epoch_column: F.col("epoch")} if epoch_column else {}
    return restore_columns(
        exploded,
        docs,
        text=F.when(
            remaining_words < F.col("size"), first_words(text, remaining_words)
        ).otherwise(text),
        **extra_columns
    )
