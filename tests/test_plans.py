"""Test the physical plan properties needed to scale to large inputs."""

import re

import pytest

from forecourt.models.peers import build_dealer_features
from forecourt.plans import audits, cost, listings, planning, questions
from forecourt.plans.marts import LISTINGS_DETAIL, MODEL_PERFORMANCE, compute_mart
from forecourt.security.grants import SALES_LEAD, rls_filter
from forecourt.session import materialize, session_settings
from tests.support import make_dealer, make_input_df, get_query_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df):
    df.collect()
    return get_query_plan(df).partition("== Initial Plan ==")[0]


def test_top_dealers_query_prunes_unused_columns(spark, data_dir):
    expected_schema = (
        "listing_id:string,sale_date:string,concession_id:string,km:string,price:string"
    )
    assert f"ReadSchema: struct<{expected_schema}>" in get_query_plan(
        questions.top_dealers_by_revenue(spark, data_dir)
    )


def test_cost_by_flow_pushes_down_date_filter_and_prunes_nested_fields(spark, data_dir):
    plan = get_query_plan(cost.cost_by_flow(spark, data_dir))
    assert "GreaterThanOrEqual(usage_date,2026-01-29)" in plan
    assert "usage_metadata:struct<dlt_pipeline_id:string>" in plan


def test_sale_date_filter_is_pushed_down(spark, data_dir):
    assert "LessThanOrEqual(sale_date,2025-12-31)" in get_query_plan(
        planning.volume_against_plan(spark, data_dir)
    )


def test_rls_group_filter_is_pushed_down(spark, data_dir):
    assert re.search(
        r"PushedFilters:.*In\(group_id, \[GRP-01,",
        get_query_plan(rls_filter(spark, data_dir, [SALES_LEAD])),
    )


def test_listings_are_partially_deduplicated_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(listings.dedupe_listings(spark, data_dir)),
    )


def test_median_and_totals_share_one_scan(spark, data_dir):
    models_df = compute_mart(spark, data_dir, MODEL_PERFORMANCE)
    assert get_final_plan(models_df).count("Scan parquet") == 1
    assert (
        get_final_plan(
            models_df.filter("brand IS NOT NULL").select("median_price")
        ).count("Scan parquet")
        == 1
    )


def test_dealer_medians_share_one_scan(spark, data_dir):
    dealers_df = make_input_df(
        spark, "dim_concession", [make_dealer("CON-000", "GRP-01")]
    )
    features_df = build_dealer_features(
        listings.read_clean_listings(spark, data_dir), dealers_df
    )
    assert get_final_plan(features_df).count("Scan parquet") == 1


def test_skewed_dealer_triggers_skew_join_when_broadcast_is_disabled(spark, data_dir):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    clean_df = listings.read_clean_listings(spark, data_dir)
    hot_key_df = clean_df.filter("concession_id = 'CON-001'").selectExpr(
        "*", "explode(sequence(1, 400)) AS n"
    )
    skewed_df = materialize(
        clean_df.unionByName(
            hot_key_df.drop("km").withColumnRenamed("n", "km")
        ).repartition(8)
    )
    with session_settings(spark, NO_BROADCAST | skew_settings):
        assert "skew=true" in get_final_plan(
            compute_mart(spark, data_dir, LISTINGS_DETAIL, skewed_df)
        )


@pytest.mark.parametrize(
    "audit", [audits.mart_reconciliation, audits.snapshot_key_violations]
)
def test_audit_scans_raw_listings_once(spark, data_dir, audit, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        audits, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(audit(spark, data_dir))
    assert (
        sum(
            get_query_plan(captured_df).count("car_listings.parquet")
            for captured_df in captured_dfs
        )
        == 1
    )
