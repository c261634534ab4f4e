"""DuckDB SQL for the row counts and revenue of catalog tables. Free-text descriptions are omitted."""

from forecourt.jobs.lifecycle_sql import table_totals_sql
from forecourt.plans.listings_sql import RAW_LISTINGS

CATALOG_TABLE_TOTALS = (
    f"FROM ({table_totals_sql(RAW_LISTINGS)}) WHERE table_name NOT LIKE '%synced'"
)
