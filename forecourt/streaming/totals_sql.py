"""DuckDB SQL equivalents of the streaming aggregations' final results."""

from forecourt.plans.cost_sql import CHARGES, TOTALS
from forecourt.plans.listings_sql import LISTINGS_WITH_RULE_RESULTS
from forecourt.plans.marts_sql import CONCESSION_DAILY_KPIS

STREAM_DEALER_DAILY_TOTALS = f"""
    SELECT concession_id, sale_date, group_id, nb_listings, nb_neuf, nb_electrique, total_revenue
    FROM ({CONCESSION_DAILY_KPIS})"""

STREAM_QUALITY_MONITOR = f"""
    SELECT arrival_date, group_id, count(*) AS nb_rows, count(*) FILTER ('drop' IN actions) AS nb_dropped,
           count(*) FILTER ('warn' IN actions AND 'drop' NOT IN actions) AS nb_warned,
           count(*) FILTER (arrival_date - sale_date > 1) AS nb_late,
           max(arrival_date - sale_date)::INTEGER AS max_delay_days
    FROM (SELECT *, arrived_at::DATE AS arrival_date,
                 [rule.action FOR rule IN outcomes IF rule.holds IS NOT TRUE] AS actions
          FROM ({LISTINGS_WITH_RULE_RESULTS}))
    GROUP BY ALL"""

STREAM_HOURLY_COST = f"""
    SELECT date_trunc('hour', usage_start_time) AS hour_start, project, billing_origin_product, {TOTALS}
    FROM ({CHARGES}) GROUP BY ALL"""
