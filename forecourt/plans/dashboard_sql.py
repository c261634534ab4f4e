"""DuckDB SQL for the dashboard datasets, computed per viewer."""

from forecourt.plans.marts_sql import CONCESSION_DAILY_KPIS, MODEL_PERFORMANCE
from forecourt.security.grants_sql import USERS, visible_rows_sql

_MEASURES = ("nb_listings", "total_revenue", "nb_neuf", "nb_electrique")
_SUMS = ", ".join(f"sum({name})::BIGINT AS {name}" for name in _MEASURES)
_DEALER_MONTHS = f"""
    SELECT group_id, concession_name, region, group_name, strftime(sale_date, '%Y-%m') AS sale_month, {_SUMS}
    FROM ({CONCESSION_DAILY_KPIS}) GROUP BY ALL"""
_VIEWERS = f"""
    SELECT user_or_group AS caller FROM user_group_mapping
    WHERE caller IS NOT NULL AND (is_admin OR group_id IS NOT NULL)
    EXCEPT SELECT directory_group FROM directory_members
    EXCEPT SELECT member_name FROM directory_members WHERE member_type <> 'user'
    UNION {USERS}"""

DASHBOARD_REFRESH = f"""
    WITH seen AS ({visible_rows_sql(_DEALER_MONTHS, _VIEWERS)}),
    top_models AS (
        SELECT *, row_number() OVER (ORDER BY total_revenue DESC, brand NULLS FIRST, model NULLS FIRST) AS place
        FROM (SELECT brand, model, {_SUMS} FROM ({MODEL_PERFORMANCE}) GROUP BY ALL)
        QUALIFY place <= 10),
    entries AS (
        SELECT caller, 'overview' AS page, 'months' AS dataset, sale_month AS label, {_SUMS} FROM seen GROUP BY ALL
        UNION ALL BY NAME
        SELECT caller, 'dealers' AS page, 'regions' AS dataset, region AS label, {_SUMS} FROM seen GROUP BY ALL
        UNION ALL BY NAME
        SELECT caller, 'groups' AS page, 'groups' AS dataset, group_name AS label, {_SUMS} FROM seen GROUP BY ALL
        UNION ALL BY NAME
        SELECT *, 'dealers' AS page, 'top_dealers' AS dataset, concession_name AS label, row_number() OVER (
                   PARTITION BY caller ORDER BY total_revenue DESC, concession_name, region, group_name) AS place
        FROM (SELECT caller, concession_name, region, group_name, {_SUMS} FROM seen GROUP BY ALL)
        QUALIFY place <= 10
        UNION ALL BY NAME
        SELECT *, 'models' AS page, 'top_models' AS dataset, concat_ws(' ', brand, model) AS label,
               unnest((SELECT list(caller) FROM ({_VIEWERS}))) AS caller
        FROM top_models)
    SELECT caller AS viewer, page, dataset, label, place::INTEGER AS place, nb_listings, total_revenue,
           ((2 * total_revenue + nb_listings) // (2 * nb_listings))::DOUBLE AS prix_moyen,
           (2000 * nb_neuf + nb_listings) // (2 * nb_listings) / 10 AS part_neuf_pct,
           (2000 * nb_electrique + nb_listings) // (2 * nb_listings) / 10 AS part_ev_pct
    FROM entries"""
