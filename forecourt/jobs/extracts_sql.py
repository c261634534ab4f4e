"""DuckDB SQL for the page summaries of each service role."""

from forecourt.plans.marts_sql import KEYS, revenue, snapshot_queries


def _page_summary_sql(mart_name: str, snapshot_sql: str) -> str:
    row_filter = (
        "true" if mart_name == "model_performance" else "shown.group_id = role_group"
    )
    return f"""
        SELECT sp_role, '{mart_name}' AS mart, (row_no - 1) // 1000 + 1 AS page_no, count(key_text) AS nb_rows,
               {revenue(mart_name)} AS revenue, min_by(key_text, row_no) AS first_key, max_by(key_text, row_no) AS last_key,
               (sum(count(key_text)) OVER (PARTITION BY sp_role))::BIGINT AS total_visible
        FROM (SELECT *, row_number() OVER (PARTITION BY sp_role ORDER BY {KEYS[mart_name]}) AS row_no
              FROM sp_group_mapping AS role(sp_role, role_group)
              LEFT JOIN (SELECT *, concat_ws('|', {KEYS[mart_name]}) AS key_text FROM ({snapshot_sql})) AS shown ON {row_filter})
        GROUP BY sp_role, page_no"""


ROLE_EXTRACT_JOB = " UNION ALL ".join(
    _page_summary_sql(name, query) for name, query in snapshot_queries().items()
)
