"""DuckDB SQL for the row-level security rule and its audit reports."""

from forecourt.plans.marts_sql import LISTINGS_DETAIL

ADMINS = "SELECT DISTINCT user_or_group AS caller FROM user_group_mapping WHERE is_admin AND user_or_group IS NOT NULL"
USERS = "SELECT DISTINCT member_name AS caller FROM directory_members WHERE member_type = 'user'"
_EFFECTIVE_GRANTS = """
    SELECT user_or_group AS caller, group_id FROM user_group_mapping
    UNION
    SELECT member_name, group_id
    FROM directory_members JOIN (SELECT DISTINCT * FROM user_group_mapping) ON user_or_group = directory_group"""


def visible_rows_sql(rows_sql: str, callers_sql: str) -> str:
    """Build a query that returns each row of `rows_sql` once per `caller` authorized to see it."""
    return f"""
        WITH shown AS ({rows_sql}), asking AS ({callers_sql})
        SELECT unnest((SELECT list(caller) FROM asking SEMI JOIN ({ADMINS}) USING (caller))) AS caller, * FROM shown
        UNION ALL BY NAME
        FROM (FROM asking ANTI JOIN ({ADMINS}) USING (caller))
        JOIN ({_EFFECTIVE_GRANTS}) USING (caller) JOIN shown USING (group_id)"""


_LISTINGS_PER_GROUP = (
    f"SELECT group_id, count(*) AS listed FROM ({LISTINGS_DETAIL}) GROUP BY ALL"
)
_KNOWN_PRINCIPALS = """
    SELECT user_or_group AS caller FROM user_group_mapping WHERE caller IS NOT NULL
    UNION SELECT member_name FROM directory_members"""

RLS_FILTER = visible_rows_sql(
    f"SELECT listing_id, sale_date, concession_id, group_id, price FROM ({LISTINGS_DETAIL})",
    "SELECT unnest(['admin', 'lead', 'deputy', 'guest']) || '@hq.example' AS caller",
)

RLS_AUDIT = f"""
    SELECT caller AS principal, caller IN ({ADMINS}) AS is_admin, coalesce(sum(listed), 0)::BIGINT AS nb_rows,
           count(DISTINCT group_id) AS nb_groups, (SELECT count(*) FROM ({LISTINGS_DETAIL})) AS total_rows
    FROM ({_KNOWN_PRINCIPALS}) LEFT JOIN ({visible_rows_sql(_LISTINGS_PER_GROUP, _KNOWN_PRINCIPALS)}) USING (caller)
    GROUP BY caller"""

ACCESS_LAYER_DRIFT = f"""
    SELECT sp_role, role.group_id,
           coalesce(sum(seen.listed) FILTER (seen.group_id = role.group_id), 0)::BIGINT AS nb_both,
           coalesce(any_value(own.listed), 0) - nb_both AS nb_role_only,
           coalesce(sum(seen.listed), 0)::BIGINT - nb_both AS nb_view_only, nb_role_only + nb_view_only = 0 AS in_sync
    FROM sp_group_mapping AS role
    LEFT JOIN ({_LISTINGS_PER_GROUP}) AS own ON own.group_id = role.group_id
    LEFT JOIN ({visible_rows_sql(_LISTINGS_PER_GROUP, "SELECT sp_role AS caller FROM sp_group_mapping")}) AS seen ON caller = sp_role
    GROUP BY 1, 2"""

NESTED_GROUP_ACCESS = f"""
    WITH RECURSIVE reached(user_name, name, hops) USING KEY (user_name, name) AS (
        SELECT caller, caller, 0 FROM ({USERS})
        UNION ALL
        SELECT DISTINCT step.user_name, directory_group, step.hops + 1
        FROM reached AS step JOIN directory_members ON member_name = step.name
        WHERE NOT EXISTS (FROM recurring.reached AS old
                          WHERE old.user_name = step.user_name AND old.name = directory_group))
    SELECT DISTINCT ON (user_name, group_id) user_name, group_id, hops, name AS granted_to
    FROM reached JOIN user_group_mapping ON user_or_group = name
    WHERE group_id IS NOT NULL
    ORDER BY hops, name"""
