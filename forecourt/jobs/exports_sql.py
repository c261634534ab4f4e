"""DuckDB SQL equivalents of the export jobs."""

from forecourt.plans.listings_sql import (
    DEDUPE_LISTINGS,
    RAW_LISTINGS,
    with_sale_date,
    cast_integer_columns,
)


def csv_round_trip_sql(raw_sql: str) -> str:
    """Build a query that simulates a CSV round trip, which converts empty strings to null."""
    return rf"""SELECT nullif(COLUMNS(*), '') AS "\0" FROM ({raw_sql})"""


def partition_totals_sql(raw_sql: str) -> str:
    return f"""
        SELECT sale_date, count(*) AS nb_rows, count(DISTINCT concession_id) AS nb_dealers,
               coalesce(sum(price), 0)::BIGINT AS revenue
        FROM ({with_sale_date(cast_integer_columns(raw_sql))}) GROUP BY ALL"""


LANDED_HISTORY = csv_round_trip_sql(DEDUPE_LISTINGS)
HISTORY_EXPORT_JOB = partition_totals_sql(LANDED_HISTORY)
CSV_PARTITIONED_WRITE = with_sale_date(csv_round_trip_sql(RAW_LISTINGS))
