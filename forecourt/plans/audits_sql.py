"""The audits in DuckDB SQL."""

from forecourt.plans.listings_sql import CLEAN_LISTINGS
from forecourt.plans.marts_sql import KEYS, SALE_MONTH, mart_queries

DIMENSION_INTEGRITY_AUDIT = f"""
    WITH listing AS ({CLEAN_LISTINGS}),
    issues AS (
        SELECT 'unknown_dealer' AS issue, concession_id AS ref_id, price, sale_date
        FROM listing ANTI JOIN dim_concession USING (concession_id)
        UNION ALL
        SELECT 'group_mismatch', concession_id, price, sale_date
        FROM listing SEMI JOIN dim_concession AS known USING (concession_id)
        ANTI JOIN dim_concession USING (concession_id, group_id)
        UNION ALL
        SELECT 'unknown_model', model_id, price, sale_date FROM listing ANTI JOIN dim_model USING (model_id)
        UNION ALL
        SELECT 'model_mismatch', model_id, price, sale_date
        FROM listing SEMI JOIN dim_model AS known USING (model_id)
        ANTI JOIN dim_model USING (model_id, brand, model, version, segment))
    SELECT issue, ref_id, count(*) AS nb_listings, sum(price)::BIGINT AS revenue,
           min(sale_date) AS first_date, max(sale_date) AS last_date
    FROM issues GROUP BY ALL"""

SNAPSHOT_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_text,
               count(*) AS nb_rows, list_count(parts) < len(parts) AS has_null
        FROM (SELECT [{KEYS[name].replace(",", "::TEXT,")}::TEXT] AS parts FROM ({query}))
        GROUP BY parts HAVING nb_rows > 1 OR has_null"""
    for name, query in mart_queries().items()
)

MART_RECONCILIATION = f"""
    SELECT {SALE_MONTH}, count(*) AS nb_silver, sum(price)::BIGINT AS revenue_silver, revenue_silver AS revenue_models,
           coalesce(sum(price) FILTER (known), 0)::BIGINT AS revenue_kpis,
           revenue_kpis AS revenue_scorecard, revenue_kpis AS revenue_detail,
           count(*) - count(known) AS nb_no_dealer, revenue_silver - revenue_kpis AS revenue_no_dealer,
           count(known) FILTER (sale_date NOT BETWEEN '2025-10-01' AND '2025-12-31') AS nb_no_calendar
    FROM ({CLEAN_LISTINGS}) LEFT JOIN (SELECT concession_id, true AS known FROM dim_concession) USING (concession_id)
    GROUP BY 1, 2"""

PRICE_OUTLIERS = f"""
    SELECT *, if(price > median_price, 'high', 'low') AS direction
    FROM (SELECT listing_id, concession_id, model_id, year_immat, price,
                 count(*) OVER peers AS nb_peers, median(price::DOUBLE) OVER peers AS median_price
          FROM ({CLEAN_LISTINGS})
          WHERE model_id IS NOT NULL AND year_immat IS NOT NULL
          WINDOW peers AS (PARTITION BY model_id, year_immat))
    WHERE nb_peers >= 5 AND (price > 3 * median_price OR 3 * price::BIGINT < median_price)"""
