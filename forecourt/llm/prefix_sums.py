"""Exact distributed prefix sums over a global sort order, without moving a whole group to one task.

Rows are partitioned into consecutive sort ranges. A small offsets table holds the cumulative total
before each range, so each range can be sorted and summed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_range(index: Column, group: Column | None = None) -> Column:
    """Build a row's `range` key. `index` must be non-decreasing in sort order; sums restart for each `group`."""
    return F.struct(
        (F.lit(0) if group is None else group).alias("group"),
        index.cast("int").alias("index"),
    )


def range_offsets(df: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Return one row per `range` with each weight's offset (`<weight>_before`) and group total (`<weight>_total`)."""
    group_window = Window.partitionBy("range.group")
    preceding = group_window.orderBy("range.index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = df.groupBy("range").agg(
        *(F.sum(weight).alias(weight) for weight in weight_cols)
    )
    return range_sums.select(
        "range",
        *(
            F.coalesce(F.sum(weight).over(preceding), F.lit(0)).alias(
                f"{weight}_before"
            )
            for weight in weight_cols
        ),
        *(
            F.sum(weight).over(group_window).alias(f"{weight}_total")
            for weight in weight_cols
        ),
    )


def prefix_sums(
    df: DataFrame,
    offsets: DataFrame,
    weight_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Join `offsets` to `df` and set `<weight>_before` to each row's exclusive prefix sum within its group."""
    preceding = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.join(offsets, "range").withColumns(
        {
            f"{w}_before": F.col(f"{w}_before")
            + F.coalesce(F.sum(w).over(preceding), F.lit(0))
            for w in weight_cols
        }
    )
