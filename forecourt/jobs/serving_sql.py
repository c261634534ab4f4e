"""DuckDB SQL for the snapshot totals visible to each service role."""

from forecourt.plans.marts_sql import revenue, snapshot_queries


def _visible_totals_sql(mart_name: str, snapshot_sql: str) -> str:
    row_filter = (
        "true" if mart_name == "model_performance" else "shown.group_id = role.group_id"
    )
    visible_rows_sql = f"FROM ({snapshot_sql}) AS shown WHERE {row_filter}"
    return f"""
        SELECT sp_role, '{mart_name}' AS mart, (SELECT count(*) {visible_rows_sql}) AS nb_visible,
               (SELECT {revenue(mart_name)} {visible_rows_sql}) AS revenue
        FROM sp_group_mapping AS role"""


SERVING_SETUP_JOB = " UNION ALL ".join(
    _visible_totals_sql(name, query) for name, query in snapshot_queries().items()
)
SNAPSHOT_SYNC = snapshot_queries()["listings_detail"]
