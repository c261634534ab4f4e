"""Weekday names, business day calculations and sales seasonality factors."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# French day names, Monday first.
DAY_NAMES = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")
# Sales volume multipliers by month and by ISO weekday. Missing keys default to 1.
MONTH_FACTORS = {1: 1.3, 3: 1.2, 6: 1.1, 8: 0.5, 9: 1.25, 12: 0.9}
WEEKDAY_FACTORS = {1: 0.8, 5: 1.2, 6: 1.8}

# Dealer business days are Monday to Saturday.
OPEN_DAYS_PER_WEEK = 6
_REFERENCE_MONDAY = "DATE '1970-01-05'"


def is_open(date_expr: str) -> Column:
    return F.expr(f"weekday({date_expr}) < {OPEN_DAYS_PER_WEEK}")


def month_factor(date_expr: str) -> Column:
    return _lookup_factor(f"month({date_expr})", MONTH_FACTORS)


def weekday_factor(date_expr: str) -> Column:
    return _lookup_factor(f"weekday({date_expr}) + 1", WEEKDAY_FACTORS)


def _lookup_factor(key_expr: str, factors: Mapping[int, float]) -> Column:
    branches = " ".join(
        f"WHEN {value} THEN {factor}D" for value, factor in factors.items()
    )
    return F.expr(f"CASE {key_expr} {branches} ELSE 1D END")


def open_day_number(date_expr: str) -> Column:
    """Return a date's sequential business day number. Non-business days roll forward to the next business day."""
    elapsed_days = f"datediff({date_expr}, {_REFERENCE_MONDAY})"
    return F.expr(
        f"int(floor({elapsed_days} / 7)) * {OPEN_DAYS_PER_WEEK} + pmod({elapsed_days}, 7)"
    )


def open_day_date(day_number: str) -> Column:
    """Convert a business day number from `open_day_number` back to a date."""
    weeks = f"int(floor({day_number} / {OPEN_DAYS_PER_WEEK}))"
    return F.expr(
        f"date_add({_REFERENCE_MONDAY}, {weeks} * 7 + pmod({day_number}, {OPEN_DAYS_PER_WEEK}))"
    )


def open_days(start_date: date, end_date: date) -> list[date]:
    """Return the business days from `start_date` to `end_date`, inclusive."""
    days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() < OPEN_DAYS_PER_WEEK]


def next_open_day(day: date) -> date:
    return open_days(day + timedelta(days=1), day + timedelta(days=7))[0]
