"""Check that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import pytest

from forecourt.jobs import (
    access,
    access_sql,
    corrections,
    corrections_sql,
    cost_reports,
    cost_reports_sql,
    exports,
    exports_sql,
    extracts,
    extracts_sql,
    lifecycle,
    lifecycle_sql,
    serving,
    serving_sql,
)
from forecourt.models import pricing, pricing_sql
from forecourt.plans import (
    asking,
    asking_sql,
    audits,
    audits_sql,
    calendar,
    calendar_sql,
    cost,
    cost_sql,
    dashboard,
    dashboard_sql,
    deliveries,
    deliveries_sql,
    glossary,
    glossary_sql,
    listings,
    listings_sql,
    marts,
    marts_sql,
    planning,
    planning_sql,
    questions,
    questions_sql,
    trends,
    trends_sql,
    vehicles,
    vehicles_sql,
)
from forecourt.security import (
    grants,
    grants_sql,
    mapping,
    mapping_sql,
    profiles,
    profiles_sql,
    roles,
    roles_sql,
)
from forecourt.streaming import (
    changes,
    changes_sql,
    layers,
    layers_sql,
    totals,
    totals_sql,
)
from tests.support import assert_no_cross_join, assert_matches_sql

ORDERED_QUERIES = {
    asking.natural_language_question: asking_sql.NATURAL_LANGUAGE_QUESTION,
    cost.cost_all_sources: cost_sql.COST_ALL_SOURCES,
    cost.cost_by_flow: cost_sql.COST_BY_FLOW,
    cost.cost_by_policy_product: cost_sql.COST_BY_POLICY_PRODUCT,
    cost.cost_by_policy_sku: cost_sql.COST_BY_POLICY_SKU,
    cost.cost_by_tag: cost_sql.COST_BY_TAG,
    cost.cost_daily_trend: cost_sql.COST_DAILY_TREND,
    cost.usage_by_sku: cost_sql.USAGE_BY_SKU,
    questions.ev_share_by_group: questions_sql.EV_SHARE_BY_GROUP,
    questions.group_ranking_new_share: questions_sql.GROUP_RANKING_NEW_SHARE,
    questions.monthly_ev_trend: questions_sql.MONTHLY_EV_TREND,
    questions.top_dealers_by_new: questions_sql.TOP_DEALERS_BY_NEW,
    questions.top_dealers_by_revenue: questions_sql.TOP_DEALERS_BY_REVENUE,
    questions.top_models_by_revenue: questions_sql.TOP_MODELS_BY_REVENUE,
    questions.top_models_by_volume: questions_sql.TOP_MODELS_BY_VOLUME,
    questions.used_price_by_year: questions_sql.USED_PRICE_BY_YEAR,
}
UNORDERED_QUERIES = {
    extracts.role_extract_job: extracts_sql.ROLE_EXTRACT_JOB,
    access.access_setup_job: access_sql.ACCESS_SETUP_JOB,
    audits.dimension_integrity_audit: audits_sql.DIMENSION_INTEGRITY_AUDIT,
    audits.mart_reconciliation: audits_sql.MART_RECONCILIATION,
    audits.price_outliers: audits_sql.PRICE_OUTLIERS,
    audits.snapshot_key_violations: audits_sql.SNAPSHOT_KEY_VIOLATIONS,
    calendar.calendar_weights: calendar_sql.CALENDAR_WEIGHTS,
    calendar.date_dimension: calendar_sql.DATE_DIMENSION,
    changes.stream_dedupe_listings: changes_sql.STREAM_DEDUPE_LISTINGS,
    changes.stream_mapping_changes: changes_sql.STREAM_MAPPING_CHANGES,
    corrections.listing_corrections_merge: corrections_sql.LISTING_CORRECTIONS_MERGE,
    cost.effective_price_join: cost_sql.EFFECTIVE_PRICE_JOIN,
    cost.price_coverage_audit: cost_sql.PRICE_COVERAGE_AUDIT,
    cost_reports.cost_report_job: cost_reports_sql.COST_REPORT_JOB,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_REFRESH,
    deliveries.csv_align_headers: deliveries_sql.CSV_ALIGN_HEADERS,
    deliveries.csv_schema_inference: deliveries_sql.CSV_SCHEMA_INFERENCE,
    deliveries.landing_file_audit: deliveries_sql.LANDING_FILE_AUDIT,
    exports.csv_partitioned_write: exports_sql.CSV_PARTITIONED_WRITE,
    exports.history_export_job: exports_sql.HISTORY_EXPORT_JOB,
    glossary.entity_value_index: glossary_sql.ENTITY_VALUE_INDEX,
    glossary.named_filters: glossary_sql.NAMED_FILTERS,
    glossary.named_measures: glossary_sql.NAMED_MEASURES,
    grants.access_layer_drift: grants_sql.ACCESS_LAYER_DRIFT,
    grants.nested_group_access: grants_sql.NESTED_GROUP_ACCESS,
    grants.rls_audit: grants_sql.RLS_AUDIT,
    grants.rls_filter: grants_sql.RLS_FILTER,
    layers.bronze_listings: layers_sql.BRONZE_LISTINGS,
    layers.silver_listings: layers_sql.SILVER_LISTINGS,
    lifecycle.initial_setup_job: lifecycle_sql.INITIAL_SETUP_JOB,
    listings.dedupe_listings: listings_sql.DEDUPE_LISTINGS,
    listings.quality_rule_report: listings_sql.QUALITY_RULE_REPORT,
    listings.rejected_listings: listings_sql.REJECTED_LISTINGS,
    listings.warned_listings: listings_sql.WARNED_LISTINGS,
    mapping.mapping_reassign: mapping_sql.MAPPING_REASSIGN,
    mapping.mapping_upsert: mapping_sql.MAPPING_UPSERT,
    marts.concession_daily_kpis: marts_sql.CONCESSION_DAILY_KPIS,
    marts.group_scorecard: marts_sql.GROUP_SCORECARD,
    marts.listings_detail: marts_sql.LISTINGS_DETAIL,
    marts.model_performance: marts_sql.MODEL_PERFORMANCE,
    planning.expand_rows: planning_sql.EXPAND_ROWS,
    planning.volume_against_plan: planning_sql.VOLUME_AGAINST_PLAN,
    planning.volume_spine: planning_sql.VOLUME_SPINE,
    pricing.depreciation_curve_fit: pricing_sql.DEPRECIATION_CURVE_FIT,
    profiles.top_dealers_per_caller: profiles_sql.TOP_DEALERS_PER_CALLER,
    questions.best_ev_group: questions_sql.BEST_EV_GROUP,
    questions.best_model_of_month: questions_sql.BEST_MODEL_OF_MONTH,
    questions.used_price_by_model: questions_sql.USED_PRICE_BY_MODEL,
    roles.role_scoped_view: roles_sql.ROLE_SCOPED_VIEW,
    roles.scoped_page: roles_sql.SCOPED_PAGE,
    serving.serving_setup_job: serving_sql.SERVING_SETUP_JOB,
    serving.snapshot_sync: serving_sql.SNAPSHOT_SYNC,
    totals.stream_dealer_daily_totals: totals_sql.STREAM_DEALER_DAILY_TOTALS,
    totals.stream_hourly_cost: totals_sql.STREAM_HOURLY_COST,
    totals.stream_quality_monitor: totals_sql.STREAM_QUALITY_MONITOR,
    trends.dealer_rolling_kpis: trends_sql.DEALER_ROLLING_KPIS,
    trends.model_price_trend: trends_sql.MODEL_PRICE_TREND,
    trends.silent_dealer_spells: trends_sql.SILENT_DEALER_SPELLS,
    vehicles.bounded_attributes: vehicles_sql.BOUNDED_ATTRIBUTES,
    vehicles.depreciated_price: vehicles_sql.DEPRECIATED_PRICE,
}
ALL_QUERIES = ORDERED_QUERIES | UNORDERED_QUERIES


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, duck, query):
    result_df = query(spark, data_dir)
    actual = result_df.toArrow()
    assert actual.num_rows > 0
    assert_matches_sql(
        actual, duck, ALL_QUERIES[query], ordered=query in ORDERED_QUERIES
    )
    assert_no_cross_join(result_df)
