"""Dealer and model trends, plus approximate aggregations for datasets too large for exact ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import IS_ELECTRIC
from forecourt.functions.calendar import is_open, open_day_date, open_day_number
from forecourt.operators.aggregates import exact_median, summarize
from forecourt.plans.listings import read_clean_listings
from forecourt.plans.marts import (
    DAILY_KPIS,
    MONTH_FROM_PARTS,
    compute_mart,
    with_sale_month,
)
from forecourt.session import materialize
from forecourt.sources.tables import read_table

# Bounds the relative rank error of percentile_approx to 1/2,000.
QUANTILE_ACCURACY = 2000
# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14


def price_trend(listings: DataFrame) -> DataFrame:
    """Compute volume rank, EV share, exact median price and its month-over-month change per model and month."""
    monthly_stats = exact_median(
        with_sale_month(listings),
        ["brand", "model", "year", "month"],
        "price",
        {"nb_ev": f"count_if({IS_ELECTRIC})"},
    )
    prev_month_window = "PARTITION BY brand, model ORDER BY 12 * year + month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return monthly_stats.selectExpr(
        "brand",
        "model",
        "year",
        "month",
        "nb_values AS nb_listings",
        "rank() OVER (PARTITION BY year, month ORDER BY nb_values DESC) AS rank_volume",
        "100 * nb_ev / nb_values AS ev_share_pct",
        "median AS median_price",
        f"max(median) OVER ({prev_month_window}) AS prev_median_price",
    ).selectExpr(
        "*",
        "100 * (median_price - prev_median_price) / prev_median_price AS price_change_pct",
    )


def rolling_kpis(kpis: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 28-day KPIs per dealer-day, and each dealer's daily rank within its group.

    The windows run over the dealer-day mart, so partition sizes do not depend on listing volume:
    each partition holds either one dealer's days or one group's dealers on a single day.
    """

    def rolling_sum(measure: str, days: int) -> str:
        frame = f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW"
        return f"sum({measure}) OVER (PARTITION BY concession_id ORDER BY day_number {frame})"

    rolling_totals = kpis.withColumn(
        "day_number", F.expr("unix_date(sale_date)")
    ).selectExpr(
        "concession_id",
        "sale_date",
        "group_id",
        f"{rolling_sum('nb_listings', 7)} AS listings_7d",
        f"{rolling_sum('total_revenue', 7)} AS revenue_7d",
        f"{rolling_sum('total_revenue', 28)} AS revenue_28d",
    )
    rank_expr = (
        "rank() OVER (PARTITION BY group_id, sale_date ORDER BY revenue_28d DESC)"
    )
    return rolling_totals.selectExpr("*", f"{rank_expr} AS rank_in_group")


def find_inactive_periods(
    listings: DataFrame, dealers: DataFrame, min_open_days: int = 6
) -> DataFrame:
    """Find each dealer's consecutive open days without listings, between the network's first and last sale dates.

    Periods are derived from the gaps between active days, which avoids generating a row per inactive day.
    """
    active_days = materialize(
        listings.select("concession_id", "sale_date")
        .distinct()
        .select(
            "concession_id",
            open_day_number("sale_date").alias("day"),
            is_open("sale_date").alias("is_open"),
        )
    )
    start_day, end_day = summarize(
        active_days, [], first="min(day)", end="max(day + int(is_open))"
    ).first()
    # Add a sentinel active day per dealer just after the date range to close any trailing gap.
    dealer_ids = dealers.select("concession_id")
    dealer_days = (
        active_days.filter("is_open")
        .drop("is_open")
        .join(dealer_ids, "concession_id", "left_semi")
        .unionByName(dealer_ids.withColumn("day", F.lit(end_day).cast("int")))
    )
    gap_start = F.expr("lag(day) OVER (PARTITION BY concession_id ORDER BY day) + 1")
    gaps = dealer_days.select(
        "concession_id", F.coalesce(gap_start, F.lit(start_day)).alias("since"), "day"
    )
    return gaps.filter(f"day - since >= {max(min_open_days, 1):d}").select(
        "concession_id",
        open_day_date("since").alias("first_day"),
        open_day_date("(day - 1)").alias("last_day"),
        F.expr("day - since AS nb_open_days"),
        (F.col("day") == F.lit(end_day)).alias("ongoing"),
    )


def price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per model, for each month and for the `all` period."""
    group_cols = ["brand", "model"]
    quantiles = (
        with_sale_month(listings)
        .groupingSets(
            [[*group_cols, "year", "month"], group_cols], *group_cols, "year", "month"
        )
        .agg(
            F.expr("count(*) AS nb_listings"),
            F.expr(
                f"percentile_approx(price, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY}) AS prices"
            ),
        )
    )
    return quantiles.selectExpr(
        *group_cols,
        f"coalesce({MONTH_FROM_PARTS}, 'all') AS period",
        "nb_listings",
        "prices[0] AS p10",
        "prices[1] AS p50",
        "prices[2] AS p90",
    )


def estimate_active_dealers(listings: DataFrame) -> DataFrame:
    """Estimate distinct dealers and listing ids per model and month, merging the HLL sketches for the `all` period."""

    def hll_sketch_expr(column: str) -> str:
        # HLL sketches ignore empty strings, which are valid ids here, so hash the values first.
        return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION})"

    monthly_sketches = summarize(
        with_sale_month(listings),
        ["model_id", "year", "month"],
        listed="count(*)",
        dealers=hll_sketch_expr("concession_id"),
        ids=hll_sketch_expr("listing_id"),
    )
    return summarize(
        monthly_sketches.withColumn(
            "period", F.expr(f"explode(array({MONTH_FROM_PARTS}, 'all'))")
        ),
        ["model_id", "period"],
        nb_listings="sum(listed)",
        approx_dealers="hll_sketch_estimate(hll_union_agg(dealers))",
        approx_listing_ids="hll_sketch_estimate(hll_union_agg(ids))",
    )


def model_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's monthly volume rank, EV share and change in median price."""
    return price_trend(read_clean_listings(spark, data_dir))


def dealer_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling revenue per dealer and day, ranked within the dealer's group."""
    return rolling_kpis(compute_mart(spark, data_dir, DAILY_KPIS))


def silent_dealer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dealer inactivity periods of at least six open days, which the daily mart shows only as missing rows."""
    return find_inactive_periods(
        read_clean_listings(spark, data_dir),
        read_table(spark, data_dir, "dim_concession"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per model and period, using bounded memory per group."""
    return price_quantiles(read_clean_listings(spark, data_dir))


def approx_active_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct dealer and listing counts per model and period, using bounded memory per group."""
    return estimate_active_dealers(read_clean_listings(spark, data_dir))
