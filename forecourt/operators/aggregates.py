"""Grouped aggregation from SQL expressions and a skew-resistant exact median."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute each named SQL aggregate."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in measures.items()]
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    sums: Mapping[str, str] | None = None,
    band_width: float = 2**14,
) -> DataFrame:
    """Compute `nb_values`, the exact `median` and the counts or integer sums in `sums` for each group.

    Null keys are kept; rows with a null value are excluded. For an even count, the middle two values are averaged.

    `percentile` would hold all of a group's distinct values in one task's memory. Instead, values are
    pre-aggregated into counts and partitioned into bands of width `band_width`. Cumulative band totals
    locate the band containing the median, and only that band is sorted. For 32-bit integers, a task
    therefore handles at most 2^14 values or 2^18 band totals per group, regardless of group size.
    """
    sums = dict(sums or {})
    values = df.withColumn("_value", F.expr(value)).filter("_value IS NOT NULL")
    band_key = [*keys, f"floor(_value / {band_width}D)"]
    # Pack the aggregates into one array so that both uses of `counts` need the same columns and Spark computes it once.
    counts = (
        summarize(
            values,
            [*keys, "_value"],
            _figures=f"array({', '.join(['count(*)', *sums.values()])})",
        )
        .selectExpr(f"struct({', '.join(band_key)}) AS _band", "_value", "_figures")
        .repartition("_band")
    )
    band_sums = {
        name: f"sum(_figures[{i}])" for i, name in enumerate(["_in_band", *sums])
    }
    group_window = Window.partitionBy(*keys)
    median_bands = (
        summarize(counts, ["_band"], _lowest="min(_value)", **band_sums)
        .select("*", "_band.*")
        .withColumns(
            {
                "nb_values": F.sum("_in_band").over(group_window),
                "_through_band": F.sum("_in_band").over(
                    group_window.orderBy("_lowest")
                ),
                **{name: F.sum(name).over(group_window) for name in sums},
            }
        )
        .filter(_contains_median("_through_band", "_in_band"))
    )
    median_values = (
        counts.join(median_bands, "_band")
        .withColumn(
            "_through_value",
            F.expr("sum(_figures[0]) OVER (PARTITION BY _band ORDER BY _value)"),
        )
        .filter(
            _contains_median("_through_band - _in_band + _through_value", "_figures[0]")
        )
    )
    # Return the keys via an aggregate, or a downstream filter on them would be pushed down to only one use of `counts`.
    totals = f"first(struct({', '.join([*keys, 'nb_values', *sums])}))"
    return summarize(median_values, keys, _totals=totals, median="avg(_value)").select(
        "_totals.*", "median"
    )


def _contains_median(last_position: str, length: str) -> str:
    """Return a SQL predicate for whether a run of sorted values includes the middle value, or either middle value."""
    return f"2 * ({last_position}) >= nb_values AND 2 * ({last_position} - {length}) <= nb_values"
