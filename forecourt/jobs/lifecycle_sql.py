"""DuckDB SQL for the row count and revenue of the ten warehouse tables."""

from forecourt.jobs.exports_sql import LANDED_HISTORY
from forecourt.plans.listings_sql import bronze, clean, parse_date_sql
from forecourt.plans.marts_sql import mart_queries, revenue, snapshot_queries


def _sale_month_sql(table_name: str) -> str:
    if table_name.startswith(("model", "group")):
        return "printf('%04d-%02d', year, month)"
    return f"strftime({parse_date_sql('sale_date::VARCHAR')}, '%Y-%m')"


def table_totals_sql(landed_sql: str, by_month: bool = False) -> str:
    queries = {
        "bronze_listings": bronze("FROM landed"),
        "silver_listings": "FROM silver",
    } | mart_queries("FROM silver")
    queries |= {
        f"{name}_synced": query
        for name, query in snapshot_queries("FROM silver").items()
    }
    totals_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, {f"{_sale_month_sql(name)} AS sale_month," * by_month}
                   count(*) AS nb_rows, {revenue(name)} AS revenue
            FROM ({query}) {"GROUP BY sale_month" * by_month}"""
        for name, query in queries.items()
    )
    return f"WITH landed AS MATERIALIZED ({landed_sql}), silver AS MATERIALIZED ({clean('FROM landed')}) {totals_sql}"


INITIAL_SETUP_JOB = table_totals_sql(LANDED_HISTORY)
