"""DuckDB SQL queries for the final bronze and silver tables."""

from forecourt.plans.listings_sql import RAW_LISTINGS, bronze, clean

BRONZE_LISTINGS = bronze(RAW_LISTINGS)
SILVER_LISTINGS = clean(RAW_LISTINGS)
