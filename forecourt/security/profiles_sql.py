"""DuckDB SQL for each user's top dealers, ranked over all rows visible to the user."""

from forecourt.plans.marts_sql import CONCESSION_DAILY_KPIS
from forecourt.security.grants_sql import USERS, visible_rows_sql

_DEALERS = f"""
    SELECT group_id, concession_name, region, group_name, sum(total_revenue) AS revenue, sum(nb_listings) AS listed
    FROM ({CONCESSION_DAILY_KPIS}) GROUP BY ALL"""

TOP_DEALERS_PER_CALLER = f"""
    SELECT caller,
           (row_number() OVER (PARTITION BY caller
                               ORDER BY ca DESC, concession_name, region, group_name))::INTEGER AS place,
           * EXCLUDE (caller)
    FROM (SELECT caller, concession_name, region, group_name,
                 sum(revenue)::BIGINT AS ca, sum(listed)::BIGINT AS nb_annonces
          FROM ({visible_rows_sql(_DEALERS, USERS)}) GROUP BY ALL)
    QUALIFY place <= 10"""
