"""Check sketch estimates against exact values, within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from forecourt.plans import trends
from forecourt.plans.listings import read_clean_listings


@pytest.fixture(scope="module")
def listings(spark, data_dir):
    """Return the sample listings plus one model with enough rows to force sketch compaction."""
    large_df = spark.range(60_000).selectExpr(
        "string(id) AS listing_id",
        "date_add(DATE '2025-10-01', int(id % 60)) AS sale_date",
        "string(id % 25000) AS concession_id",
        "int(pmod(hash(id), 90000)) + 1 AS price",
        *[f"'large' AS {column}" for column in ("model_id", "brand", "model")],
    )
    return (
        read_clean_listings(spark, data_dir)
        .select(*large_df.columns)
        .unionByName(large_df)
    )


def group_by_period(listings_df, *keys):
    groups = defaultdict(list)
    for row in listings_df.toArrow().to_pylist():
        for period in (row["sale_date"].isoformat()[:7], "all"):
            groups[*[row[key] for key in keys], period].append(row)
    return groups


def test_quantiles_are_observed_prices_within_rank_tolerance(listings):
    groups = group_by_period(listings, "brand", "model")
    actual = trends.price_quantiles(listings).collect()
    assert {row[:3]: row.nb_listings for row in actual} == {
        key: len(records) for key, records in groups.items()
    }
    for row in actual:
        prices = sorted(record["price"] for record in groups[row[:3]])
        tolerance = 0.001 * len(prices) + 1
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_three_percent(listings):
    groups = group_by_period(listings, "model_id")
    actual = trends.estimate_active_dealers(listings).collect()
    assert {row[:2]: row.nb_listings for row in actual} == {
        key: len(records) for key, records in groups.items()
    }
    for row in actual:
        for column, estimate in (
            ("concession_id", row.approx_dealers),
            ("listing_id", row.approx_listing_ids),
        ):
            assert estimate == pytest.approx(
                len({record[column] for record in groups[row[:2]]} - {None}), rel=0.03
            )
