"""The date dimension and daily trading weights."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.domain import HISTORY_END, HISTORY_START
from forecourt.functions.calendar import (
    DAY_NAMES,
    is_open,
    month_factor,
    weekday_factor,
)
from forecourt.functions.sql_text import quote_literal
from forecourt.operators.aggregates import summarize
from forecourt.plans.listings import read_clean_listings, with_sale_date
from forecourt.sources.tables import read_table


def _with_date_attributes(dates: DataFrame) -> DataFrame:
    return dates.selectExpr(
        "date_key",
        "weekday(date_key) + 1 AS day_of_week",
        f"elt(weekday(date_key) + 1, {', '.join(map(quote_literal, DAY_NAMES))}) AS day_name",
        "weekday(date_key) >= 5 AS is_weekend",
        "weekofyear(date_key) AS week_iso",
        "month(date_key) AS month",
        "quarter(date_key) AS quarter",
        "year(date_key) AS year",
    )


def build_calendar(
    spark: SparkSession, first_day: date = HISTORY_START, last_day: date = HISTORY_END
) -> DataFrame:
    """Build a calendar with one row per day from `first_day` to `last_day`, inclusive."""
    offsets = spark.range((last_day - first_day).days + 1, numPartitions=1)
    return _with_date_attributes(
        offsets.selectExpr(f"date_add(DATE '{first_day}', int(id)) AS date_key")
    )


def build_covering_calendar(
    df: DataFrame, first_day: date = HISTORY_START, last_day: date = HISTORY_END
) -> DataFrame:
    """Build a calendar for a date range, extended at either end to cover every `sale_date` in `df`."""
    date_range = summarize(
        df,
        [],
        first_day=f"least(min(sale_date), DATE '{first_day}')",
        last_day=f"greatest(max(sale_date), DATE '{last_day}')",
    )
    offsets = date_range.selectExpr(
        "first_day", "explode(sequence(0, datediff(last_day, first_day))) AS days_in"
    )
    return _with_date_attributes(
        offsets.selectExpr("date_add(first_day, days_in) AS date_key")
    )


def with_day_weights(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Add `is_open`, the month factor (`seasonality`) and the weekday factor (`dow_mult`)."""
    return df.withColumns(
        {
            "is_open": is_open(date_col),
            "seasonality": month_factor(date_col),
            "dow_mult": weekday_factor(date_col),
        }
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, extended to cover every listing's sale date."""
    dates = read_table(spark, data_dir, "car_listings").select("sale_date").distinct()
    return build_covering_calendar(with_sale_date(dates))


def calendar_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts per sale date, both raw and adjusted for seasonality and day of week."""
    per_day = summarize(
        read_clean_listings(spark, data_dir), ["sale_date"], nb_listings="count(*)"
    )
    return with_day_weights(per_day).selectExpr(
        "sale_date",
        "is_open",
        "seasonality",
        "dow_mult",
        "nb_listings",
        "if(is_open, nb_listings / seasonality / dow_mult, NULL) AS adjusted_listings",
    )
