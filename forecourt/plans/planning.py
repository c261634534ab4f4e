"""Listing volume planning and deterministic assignment of models to listing ids and groups to dealers."""

import sys
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import HISTORY_END, HISTORY_START
from forecourt.functions.calendar import is_open
from forecourt.functions.draws import uniform_or_midpoint
from forecourt.operators.aggregates import summarize
from forecourt.operators.assignment import (
    assign_by_hash,
    assign_within_area,
    repeat_rows,
)
from forecourt.plans.calendar import with_day_weights
from forecourt.plans.listings import read_clean_listings, sold_within
from forecourt.plans.marts import with_sale_month
from forecourt.session import repartition_across_cores
from forecourt.sources.tables import read_table

# Bounds on planned listings per open day. Their midpoint is the baseline for a medium dealer on a typical day.
MIN_DAILY_LISTINGS, MAX_DAILY_LISTINGS = 2, 15
# Volume multiplier relative to a medium dealer. Any size other than small or medium is treated as large.
SIZE_FACTOR = "CASE size WHEN 'S' THEN 0.6D WHEN 'M' THEN 1D ELSE 1.5D END"


def expand_to_open_days(
    dealers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per dealer and open `sale_date` in the inclusive date range."""
    if last_day < first_day:
        raise ValueError(f"The span {first_day} to {last_day} ends before it starts")
    sale_dates = F.expr(f"explode(sequence(DATE '{first_day}', DATE '{last_day}'))")
    return (
        repartition_across_cores(dealers, "concession_id")
        .withColumn("sale_date", sale_dates)
        .filter(is_open("sale_date"))
    )


def plan_volume(
    dealers: DataFrame,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    seed: str | None = None,
) -> DataFrame:
    """Compute the expected listing count per dealer and open day. A `seed` adds deterministic noise of up to 20%."""
    dealer_days = with_day_weights(
        expand_to_open_days(
            dealers.select("concession_id", "group_id", "size"), first_day, last_day
        )
    )
    base_volume = (MIN_DAILY_LISTINGS + MAX_DAILY_LISTINGS) / 2
    volume_expr = f"int({base_volume}D * {SIZE_FACTOR} * seasonality * dow_mult * (1 + 0.4D * (_draw - 0.5D)))"
    return dealer_days.withColumn(
        "_draw", uniform_or_midpoint(seed, "volume", "concession_id", "sale_date")
    ).selectExpr(
        "sale_date",
        "concession_id",
        "group_id",
        f"least(greatest({volume_expr}, {MIN_DAILY_LISTINGS}), {MAX_DAILY_LISTINGS}) AS nb_sales",
    )


def plan_totals(plan: DataFrame) -> tuple[int, int]:
    """Return the plan's dealer-day count and total expected listings."""
    return tuple(
        summarize(
            plan, [], dealer_days="count(*)", listings="coalesce(sum(nb_sales), 0)"
        ).first()
    )


def build_listing_slots(plan: DataFrame) -> DataFrame:
    """One row per planned listing, with an id such as CON-012-20251104-0003."""
    dealer_days = plan.withColumn(
        "_prefix", F.expr("concat(concession_id, date_format(sale_date, '-yyyyMMdd-'))")
    )
    padded_seq_expr = (
        "if(sale_seq < 1000, lpad(string(sale_seq), 4, '0'), string(sale_seq))"
    )
    return repeat_rows(dealer_days, "nb_sales", "sale_seq").selectExpr(
        f"concat(_prefix, {padded_seq_expr}) AS listing_id",
        "concession_id",
        "sale_date",
        "sale_seq",
        "group_id",
    )


def compare_with_plan(plan: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare planned and actual volume per dealer and planned month. Actuals include listings on closed days."""
    daily_actuals = summarize(
        listings, ["concession_id", "sale_date"], listed="count(*)"
    )
    dealer_days = with_sale_month(
        plan.join(daily_actuals, ["concession_id", "sale_date"], "full")
    )
    monthly_totals = summarize(
        dealer_days,
        ["concession_id", "year", "month"],
        group_id="max(group_id)",
        planned="sum(nb_sales)",
        actual="coalesce(sum(listed), 0)",
        attainment_pct="try_divide(100 * coalesce(sum(listed), 0), sum(nb_sales))",
        nb_days_met="count_if(listed >= nb_sales)",
    )
    return monthly_totals.filter("planned IS NOT NULL")


def expected_totals(dealers: DataFrame) -> tuple[int, int]:
    """Compute `plan_totals` for the unseeded plan, using one dealer per size to avoid expanding every dealer-day."""
    size_counts = summarize(
        dealers,
        ["size"],
        concession_id="min(concession_id)",
        group_id="min(group_id)",
        alike="count(*)",
    )
    plan = plan_volume(size_counts).join(
        size_counts.select("concession_id", "alike"), "concession_id"
    )
    return tuple(
        plan.selectExpr(
            "coalesce(sum(alike), 0)", "coalesce(sum(alike * nb_sales), 0)"
        ).first()
    )


def _print_to_stderr(message: str) -> None:
    print(message, file=sys.stderr)


def volume_spine(
    spark: SparkSession, data_dir: str, report: Callable[[str], None] = _print_to_stderr
) -> DataFrame:
    """Return expected listings per dealer and open day over the full history, logging the totals via `report`."""
    dealers = read_table(spark, data_dir, "dim_concession")
    report(
        "The plan covers {} dealer-days and {} listings".format(
            *expected_totals(dealers)
        )
    )
    return plan_volume(dealers)


def expand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the volume plan into numbered listing slots."""
    return build_listing_slots(
        plan_volume(read_table(spark, data_dir, "dim_concession"))
    ).drop("group_id")


def volume_against_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dealer's monthly listing count with the volume expected from its size and the calendar."""
    listings = read_clean_listings(
        spark, data_dir, sold_within(HISTORY_START, HISTORY_END)
    )
    return compare_with_plan(
        plan_volume(read_table(spark, data_dir, "dim_concession")), listings
    )


def hash_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a model to each listing id by hash, giving a uniform and deterministic distribution."""
    listing_ids = (
        read_table(spark, data_dir, "car_listings")
        .select("listing_id")
        .dropna()
        .distinct()
    )
    models = read_table(spark, data_dir, "dim_model").select(
        "model_id", "brand", "model", "version"
    )
    return assign_by_hash(listing_ids, "listing_id", models, "model_id")


def assign_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dealer to a group that covers its region, falling back to any group if none does."""
    dealers = read_table(spark, data_dir, "dim_concession").select(
        "concession_id", "region"
    )
    groups = read_table(spark, data_dir, "dim_concession_group")
    return assign_within_area(
        dealers, "concession_id", "region", groups, "group_id", "regions"
    )
