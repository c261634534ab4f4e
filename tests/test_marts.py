"""Test the layers, marts and business queries on datasets small enough to verify by hand."""

from datetime import date

import pytest

from forecourt.operators.rules import build_rule_report
from forecourt.plans import marts, questions
from forecourt.plans.calendar import build_calendar
from forecourt.plans.listings import (
    clean,
    get_rejected_rows,
    silver_rules,
    with_warnings,
)
from forecourt.plans.trends import find_inactive_periods
from tests.support import (
    make_clean_listings_df,
    make_dealer,
    make_input_df,
    make_listing,
    collect_sorted,
)

FIELDS = (
    "listing_id",
    "sale_date",
    "concession_id",
    "group_id",
    "etat",
    "energy",
    "price",
    "km",
)
LISTINGS = [
    ("L1", "2025-10-04", "CON-000", "GRP-01", "Neuf", "Électrique", "30000", "0"),
    (
        "L2",
        "2025-10-04",
        "CON-000",
        "GRP-01",
        "Occasion - Bon",
        "Diesel",
        "10000",
        "50000",
    ),
    ("L3", "2025-10-04", "CON-001", "GRP-02", None, "Hydrogène", "40000", "10"),
    ("L4", "2025-10-06", "CON-002", "GRP-03", "Neuf", "Hybride", "5001", "0"),
    ("L5", "2026-01-01", "CON-000", "GRP-01", "Neuf", "Essence", "20000", "0"),
    ("L6", "2025-10-04", "CON-XXX", "GRP-01", "Neuf", "GPL", "200000", "0"),
    ("L7", "2025-10-04", "CON-000", "GRP-01", "Neuf", "Essence", "0", "0"),
    ("L8", "2025-10-04", "CON-000", "GRP-01", "Neuf", "Essence", "9000", "-1"),
]


@pytest.fixture
def raw(spark):
    return make_input_df(
        spark,
        "car_listings",
        [make_listing(**dict(zip(FIELDS, row))) for row in LISTINGS],
    )


@pytest.fixture
def dealers(spark):
    return make_input_df(
        spark,
        "dim_concession",
        [make_dealer(f"CON-00{i}", f"GRP-0{i + 1}") for i in range(3)],
    )


def test_rules_drop_and_warn(raw):
    assert collect_sorted(
        get_rejected_rows(raw).select("listing_id", "layer", "failed_rules")
    ) == [
        ("L7", "bronze", ["valid_price"]),
        ("L8", "silver", ["non_negative_km"]),
    ]
    warnings_df = (
        with_warnings(clean(raw))
        .filter("size(warnings) > 0")
        .select("listing_id", "warnings")
    )
    assert collect_sorted(warnings_df) == [
        ("L3", ["valid_etat", "valid_energy"]),
        ("L6", ["reasonable_price"]),
    ]
    assert ("silver", "valid_year", "warn", 6, 6) in collect_sorted(
        build_rule_report(clean(raw), [silver_rules(latest_year=2021)])
    )


def test_detail_drops_unknown_dealers_and_keeps_dates_outside_calendar(
    spark, raw, dealers
):
    detail_df = marts.build_listings_detail(clean(raw), dealers, build_calendar(spark))
    assert collect_sorted(detail_df.select("listing_id", "day_name")) == [
        ("L1", "Samedi"),
        ("L2", "Samedi"),
        ("L3", "Samedi"),
        ("L4", "Lundi"),
        ("L5", None),
    ]


def test_null_condition_counts_as_neither_new_nor_used(spark, raw, dealers):
    kpis_df = marts.build_daily_kpis(clean(raw), dealers, build_calendar(spark)).filter(
        "sale_date = '2025-10-04'"
    )
    measures = [
        "nb_listings",
        "nb_neuf",
        "nb_occasion",
        "revenue_neuf",
        "revenue_occasion",
        "nb_thermique",
    ]
    actual_df = kpis_df.select("concession_id", *measures)
    assert collect_sorted(actual_df) == [
        ("CON-000", 2, 1, 1, 30000, 10000, 1),
        ("CON-001", 1, 0, 0, 0, 0, 0),
    ]


def test_model_performance_includes_unknown_dealers(raw):
    models_df = marts.build_model_performance(clean(raw))
    assert collect_sorted(
        models_df.select("month", "nb_listings", "total_revenue", "median_price")
    ) == [
        (1, 1, 20000, 20000.0),
        (10, 5, 285001, 30000.0),
    ]
    assert collect_sorted(questions.best_selling_model(models_df)) == [
        (2026, 1, "Veltrane", "Brisanne", 1)
    ]
    assert collect_sorted(questions.best_selling_model(models_df, (2025, 10))) == [
        (2025, 10, "Veltrane", "Brisanne", 5)
    ]


def test_tied_groups_share_a_rank_and_leave_a_gap(raw, dealers):
    october_df = marts.build_group_scorecard(clean(raw), dealers).filter("month = 10")
    assert collect_sorted(
        october_df.select("group_id", "rank_revenue", "rank_volume", "rank_ev_share")
    ) == [
        ("GRP-01", 1, 1, 1),
        ("GRP-02", 1, 2, 2),
        ("GRP-03", 3, 2, 2),
    ]


def test_inactive_periods_ignore_sundays(spark, dealers):
    days_by_dealer = {
        "CON-000": ["2025-10-05", "2025-10-12", "2025-10-19"],
        "CON-001": ["2025-10-08", "2025-10-16"],
    }
    listings_df = make_clean_listings_df(
        spark,
        [
            make_listing(concession_id=dealer_id, sale_date=day)
            for dealer_id in days_by_dealer
            for day in days_by_dealer[dealer_id]
        ],
    )
    assert collect_sorted(find_inactive_periods(listings_df, dealers)) == [
        ("CON-000", date(2025, 10, 6), date(2025, 10, 18), 12, True),
        ("CON-001", date(2025, 10, 9), date(2025, 10, 15), 6, False),
        ("CON-002", date(2025, 10, 6), date(2025, 10, 18), 12, True),
    ]
    assert collect_sorted(find_inactive_periods(listings_df.limit(0), dealers)) == []
