"""Tests for the cost reports, using synthetic billing data and hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

import pytest

from forecourt.plans import cost
from tests.support import make_arrow_table, append_input_file, collect_sorted


def feb_timestamp(day, hour=0):
    return datetime(2026, 2, day, hour)


def make_price(sku, start_time, end_time, amount):
    pricing = {"default": amount and Decimal(amount)}
    return {
        "sku_name": sku,
        "price_start_time": start_time,
        "price_end_time": end_time,
        "pricing": pricing,
    }


def make_usage(sku, start_time, quantity, tag=None, pipeline_id=None, product="SQL"):
    return {
        "record_id": quantity,
        "sku_name": sku,
        "billing_origin_product": product,
        "usage_quantity": Decimal(quantity),
        "usage_start_time": start_time,
        "usage_date": start_time.date(),
        "custom_tags": {"project": tag},
        "usage_metadata": {"dlt_pipeline_id": pipeline_id},
    }


# SKU A costs 2 until Feb 2, then 3 until Feb 3. It is unpriced until Feb 4 and has two overlapping prices from Feb 5.
PRICES = [
    make_price("A", datetime(2026, 1, 1), feb_timestamp(2), "2"),
    make_price("A", feb_timestamp(2), feb_timestamp(3), "3"),
    make_price("A", feb_timestamp(4), None, "5"),
    make_price("A", feb_timestamp(5), None, "0.5"),
    make_price("B", feb_timestamp(1), None, None),
]
USAGE = [
    make_usage("A", feb_timestamp(1, 23), 1, "showroom"),
    make_usage("A", feb_timestamp(2), 10, "showroom", "F1"),
    make_usage("A", feb_timestamp(3), 100, "showroom"),
    make_usage("A", feb_timestamp(5), 1000, "showroom-policy"),
    make_usage("B", feb_timestamp(2), 7, "showroom"),
    make_usage("A", feb_timestamp(4), 20, None, "F1", "DLT"),
    make_usage("A", feb_timestamp(4), 300, "Showroom", "F2"),
    make_usage("A", datetime(2026, 1, 28), 50_000, "showroom"),
]
PIPELINES = [
    {"pipeline_id": "F1", "name": "Ventes", "tags": {"project": "showroom"}}
] * 2 + [{"pipeline_id": "F2"}]

EXPECTED = {
    cost.cost_by_tag: [("SQL", "A", 11, 32), ("SQL", "B", 7, None)],
    cost.cost_by_flow: [
        ("DLT", "A", "Ventes", 40, 200),
        ("SQL", "A", "Ventes", 20, 60),
    ],
    cost.cost_all_sources: [("DLT", 20, 100), ("SQL", 18, 32)],
    cost.cost_by_policy_sku: [("SQL", "A", 2011, 5532), ("SQL", "B", 7, None)],
    cost.cost_by_policy_product: [("SQL", 2018, 5532)],
    cost.cost_daily_trend: [
        (feb_timestamp(1).date(), "SQL", 1, 2),
        (feb_timestamp(2).date(), "SQL", 17, 30),
        (feb_timestamp(5).date(), "SQL", 2000, 5500),
    ],
    cost.usage_by_sku: [("A", 50_111), ("B", 7)],
    cost.price_coverage_audit: [
        ("A", "overlap", 1, 1000, feb_timestamp(5), feb_timestamp(5)),
        ("A", "priced", 5, 50_331, datetime(2026, 1, 28), feb_timestamp(4)),
        ("A", "unpriced", 1, 100, feb_timestamp(3), feb_timestamp(3)),
        ("B", "null_price", 1, 7, feb_timestamp(2), feb_timestamp(2)),
    ],
}


@pytest.fixture(scope="module")
def bill(tmp_path_factory):
    billing_dir = tmp_path_factory.mktemp("bill")
    for table_name, records in {
        "list_prices": PRICES,
        "billing_usage": USAGE,
        "etl_flows": PIPELINES,
    }.items():
        append_input_file(
            billing_dir, table_name, make_arrow_table(table_name, records)
        )
    return str(billing_dir)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(spark, bill, report):
    assert collect_sorted(report(spark, bill)) == EXPECTED[report]


def test_price_interval_includes_start_and_excludes_end(spark, bill):
    unit_prices = collect_sorted(
        cost.effective_price_join(spark, bill).select("record_id", "unit_price")
    )
    assert unit_prices == [
        (1, 2),
        (7, None),
        (10, 3),
        (20, 5),
        (300, 5),
        (1000, 0.5),
        (1000, 5),
        (50_000, 2),
    ]
