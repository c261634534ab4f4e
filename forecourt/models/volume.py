"""Daily listing volume per dealer: empirical estimates of the volume plan's factors, and forecasting."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import HISTORY_END, HISTORY_START
from forecourt.functions.calendar import OPEN_DAYS_PER_WEEK, is_open, open_days
from forecourt.operators.aggregates import summarize
from forecourt.plans.listings import read_clean_listings, sold_within
from forecourt.plans.planning import expand_to_open_days
from forecourt.session import materialize
from forecourt.sources.tables import read_table

_MAX_SCALING_STEPS = 10_000


def _count_listings_per_open_day(
    listings: DataFrame, dealers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the `listed` count and `size` per known dealer and open day in the range, omitting days with no listings."""
    in_range = listings.filter(sold_within(first_day, last_day))
    per_day = summarize(
        in_range, ["concession_id", "sale_date"], listed="count(*)"
    ).filter(is_open("sale_date"))
    return per_day.join(dealers.select("concession_id", "size"), "concession_id")


def _fit_rates(listed: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Fit daily rates as products of row and column factors that reproduce the marginal totals of `listed`."""

    def safe_divide(totals: np.ndarray, exposure: np.ndarray) -> np.ndarray:
        return np.divide(
            totals, exposure, out=np.zeros_like(totals), where=exposure > 0
        )

    column_factors = np.ones(days.shape[1])
    rates = np.zeros(days.shape)
    for _ in range(_MAX_SCALING_STEPS):
        row_factors = safe_divide(listed.sum(axis=1), days @ column_factors)
        column_factors = safe_divide(listed.sum(axis=0), row_factors @ days)
        rates, previous_rates = np.outer(row_factors, column_factors), rates
        if np.allclose(rates, previous_rates, rtol=1e-14, atol=0):
            return rates
    raise ArithmeticError(
        f"The month and weekday factors did not converge in {_MAX_SCALING_STEPS} steps"
    )


def fit_volume_factors(
    listings: DataFrame,
    dealers: DataFrame,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Fit listings per dealer-day as a product of size, month and weekday factors matching the marginal totals.

    All dealers are open on the same days, so the size factor is simply that size's share of listings per
    dealer. The remaining table of 12 months by 6 weekdays is solved by iterative proportional fitting.
    """
    keys = ["size", "month", "day_of_week"]
    per_day = _count_listings_per_open_day(
        listings, dealers, first_day, last_day
    ).selectExpr(
        "size",
        "month(sale_date) AS month",
        "weekday(sale_date) + 1 AS day_of_week",
        "listed",
    )
    observed = materialize(summarize(per_day, keys, listed="sum(listed)"))

    day_counts, listing_counts = np.zeros((2, 12, OPEN_DAYS_PER_WEEK))
    for day in open_days(first_day, last_day):
        day_counts[day.month - 1, day.weekday()] += 1
    for month, day_of_week, total in summarize(
        observed, keys[1:], listed="sum(listed)"
    ).collect():
        listing_counts[month - 1, day_of_week - 1] = total
    day_shares = _fit_rates(listing_counts, day_counts) / max(listing_counts.sum(), 1)

    rows = [
        f"{m + 1}, {d + 1}, {day_counts[m, d]:.0f}L, {day_shares[m, d]:.17e}"
        for m, d in np.argwhere(day_counts)
    ]
    return (
        summarize(dealers, ["size"], nb_dealers="count(*)")
        .selectExpr(
            "*",
            f"stack({len(rows)}, {', '.join(rows)}) AS (month, day_of_week, nb_days, day_share)",
        )
        .join(observed, keys, "left")
        .fillna({"listed": 0})
        .selectExpr(
            *keys,
            "nb_dealers * nb_days AS nb_dealer_days",
            "listed AS nb_listings",
            "sum(listed) OVER (PARTITION BY size) / nb_dealers * day_share AS fitted_per_day",
        )
    )


def forecast_volume(
    listings: DataFrame,
    dealers: DataFrame,
    first_day: date,
    trained_until: date,
    last_day: date,
    cap_factor: float = 3,
) -> DataFrame:
    """Return each dealer's `forecast` and `actual` listing counts per open day after `trained_until`, up to `last_day`.

    The forecast is the dealer's baseline volume times the network-wide weekday seasonality. Both are robust
    to spikes from a dealer resending its full inventory: seasonality uses medians, and daily counts are
    capped at `cap_factor` times the dealer's 90th percentile.
    """
    counts = materialize(
        _count_listings_per_open_day(listings, dealers, first_day, last_day).drop(
            "size"
        )
    )
    history = counts.filter(sold_within(first_day, trained_until))
    training_days = open_days(first_day, trained_until)

    daily_totals = dict(
        summarize(history, ["sale_date"], listed="sum(listed)").collect()
    )
    # Apply add-one smoothing to the weekday medians so that sparse history gives flat seasonality.
    weekday_volumes = [
        1
        + np.median(
            [
                daily_totals.get(day, 0)
                for day in training_days
                if day.weekday() == weekday
            ]
            or [0]
        )
        for weekday in range(OPEN_DAYS_PER_WEEK)
    ]
    exposure = sum(weekday_volumes[day.weekday()] for day in training_days) or 1
    day_share = f"array({', '.join(f'{volume / exposure:.17e}' for volume in weekday_volumes)})[weekday(sale_date)]"

    # Each window partition contains only one dealer's training days.
    dealer_p90 = "percentile(listed, 0.9) OVER (PARTITION BY concession_id)"
    capped = history.selectExpr(
        "concession_id", f"least(listed, {cap_factor} * {dealer_p90}) AS listed"
    )
    baselines = summarize(capped, ["concession_id"], level="sum(listed)")
    all_dealers = dealers.select("concession_id").join(
        baselines, "concession_id", "left"
    )
    return (
        expand_to_open_days(all_dealers, trained_until + timedelta(days=1), last_day)
        .join(
            counts.filter(F.col("sale_date") > trained_until),
            ["concession_id", "sale_date"],
            "left",
        )
        .fillna(0)
        .selectExpr(
            "concession_id",
            "sale_date",
            "listed AS actual",
            f"level * {day_share} AS forecast",
        )
    )


def volume_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit size, month and weekday factors to historical listings for comparison with the volume plan."""
    listings = read_clean_listings(
        spark, data_dir, sold_within(HISTORY_START, HISTORY_END)
    )
    return fit_volume_factors(listings, read_table(spark, data_dir, "dim_concession"))


def dealer_volume_forecast(
    spark: SparkSession, data_dir: str, last_day: date = date(2026, 1, 17)
) -> DataFrame:
    """Return forecast and actual listing counts per dealer and open day after the historical period."""
    dealers = read_table(spark, data_dir, "dim_concession")
    listings = read_clean_listings(
        spark, data_dir, sold_within(HISTORY_START, last_day)
    )
    return forecast_volume(listings, dealers, HISTORY_START, HISTORY_END, last_day)
