"""DuckDB SQL for the totals of the six cost reports."""

from forecourt.plans import cost_sql

COST_REPORT_JOB = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS nb_rows,
               coalesce(sum(total_dbus), 0) AS total_dbus, coalesce(sum(cost_usd), 0) AS cost_usd
        FROM ({report_sql})"""
    for name, report_sql in (
        ("cost_by_tag", cost_sql.COST_BY_TAG),
        ("cost_by_flow", cost_sql.COST_BY_FLOW),
        ("cost_all_sources", cost_sql.COST_ALL_SOURCES),
        ("cost_by_policy_sku", cost_sql.COST_BY_POLICY_SKU),
        ("cost_by_policy_product", cost_sql.COST_BY_POLICY_PRODUCT),
        ("cost_daily_trend", cost_sql.COST_DAILY_TREND),
    )
)
