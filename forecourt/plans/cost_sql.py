"""The cost reports in DuckDB SQL, for the default scope."""

_EFFECTIVE_PRICE_CONDITION = """price.sku_name = record.sku_name AND price_start_time <= usage_start_time
               AND usage_start_time < coalesce(price_end_time, 'infinity')"""

CHARGES = f"""
    SELECT record.*, custom_tags['project'] AS project, usage_metadata.dlt_pipeline_id AS pipeline_id, price_start_time,
           pricing."default" AS unit_price, (usage_quantity::DECIMAL(19, 6) * unit_price)::DECIMAL(29, 10) AS cost
    FROM billing_usage AS record JOIN list_prices AS price ON {_EFFECTIVE_PRICE_CONDITION}"""

TOTALS = "round(sum(usage_quantity), 4)::DECIMAL(38, 4) AS total_dbus, round(sum(cost), 4)::DECIMAL(38, 4) AS cost_usd"
_TAGGED_FLOWS = "SELECT pipeline_id, name AS pipeline_name FROM etl_flows WHERE tags['project'] = 'showroom'"
_HAS_PROJECT_OR_POLICY_TAG = "project IN ('showroom', 'showroom-policy')"


def _report_sql(keys: str, condition: str, join: str = "", first_by: str = "") -> str:
    return f"""
        SELECT {keys}, {TOTALS}
        FROM ({CHARGES}) {join}
        WHERE usage_date >= DATE '2026-01-29' AND ({condition})
        GROUP BY ALL ORDER BY {first_by} cost_usd DESC NULLS LAST, {keys.replace(",", " NULLS FIRST,")} NULLS FIRST"""


EFFECTIVE_PRICE_JOIN = f"""
    SELECT record_id, sku_name, usage_start_time, usage_quantity, price_start_time, unit_price, cost AS cost_usd
    FROM ({CHARGES})"""

COST_BY_TAG = _report_sql("billing_origin_product, sku_name", "project = 'showroom'")
COST_BY_FLOW = _report_sql(
    "billing_origin_product, sku_name, pipeline_name",
    "true",
    join=f"JOIN ({_TAGGED_FLOWS}) USING (pipeline_id)",
)
COST_ALL_SOURCES = _report_sql(
    "billing_origin_product",
    f"project = 'showroom' OR pipeline_id IN (SELECT pipeline_id FROM ({_TAGGED_FLOWS}))",
)
COST_BY_POLICY_SKU = _report_sql(
    "billing_origin_product, sku_name", _HAS_PROJECT_OR_POLICY_TAG
)
COST_BY_POLICY_PRODUCT = _report_sql(
    "billing_origin_product", _HAS_PROJECT_OR_POLICY_TAG
)
COST_DAILY_TREND = _report_sql(
    "usage_date, billing_origin_product",
    _HAS_PROJECT_OR_POLICY_TAG,
    first_by="usage_date DESC,",
)

USAGE_BY_SKU = """
    FROM billing_usage AS record
    SELECT sku_name, round(sum(usage_quantity), 2)::DECIMAL(38, 2) AS dbus
    WHERE custom_tags['project'] = 'showroom'
       OR EXISTS (FROM etl_flows
                  WHERE pipeline_id = record.usage_metadata.dlt_pipeline_id AND contains(name, 'Showroom'))
    GROUP BY ALL ORDER BY 2 DESC, 1"""

PRICE_COVERAGE_AUDIT = f"""
    FROM (SELECT record_id, record.sku_name, usage_quantity, usage_start_time,
                 count(price.sku_name) AS nb_prices, count(pricing."default") AS nb_amounts
          FROM billing_usage AS record LEFT JOIN list_prices AS price ON {_EFFECTIVE_PRICE_CONDITION}
          GROUP BY ALL)
    SELECT sku_name,
           CASE nb_prices WHEN 0 THEN 'unpriced' WHEN 1 THEN if(nb_amounts = 0, 'null_price', 'priced')
                          ELSE 'overlap' END AS status,
           count(*) AS nb_records, sum(usage_quantity) AS total_dbus,
           min(usage_start_time) AS first_start, max(usage_start_time) AS last_start
    GROUP BY ALL"""
