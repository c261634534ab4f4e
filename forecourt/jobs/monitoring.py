"""Monitoring tables: data quality audits of stored data and running totals of incoming data."""

from pyspark.sql import DataFrame

from forecourt.functions.sql_text import quote_literal
from forecourt.operators.keyed import union_all
from forecourt.plans import audits, trends
from forecourt.plans.marts import MARTS
from forecourt.session import map_concurrently
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming import totals
from forecourt.warehouse import Warehouse


def write_audit_results(warehouse: Warehouse) -> DataFrame:
    """Audit the silver and mart tables, write the results as tables, and return their row counts."""
    silver_df = warehouse.layers().silver.read()
    dealers_df = warehouse.read("dim_concession")
    mart_dfs = {mart: warehouse.read(mart.name) for mart in MARTS}
    audit_results = {
        "audit_revenue": audits.reconcile_revenue(
            silver_df, mart_dfs, dealers_df, warehouse.read("dim_date")
        ),
        "audit_dimensions": audits.find_dimension_mismatches(
            silver_df, dealers_df, warehouse.read("dim_model")
        ),
        "audit_keys": audits.find_mart_key_violations(mart_dfs),
        "audit_prices": audits.find_price_outliers(silver_df),
        "audit_silent_dealers": trends.find_inactive_periods(silver_df, dealers_df),
    }
    return _write_tables(warehouse, audit_results)


def update_running_totals(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Update the running totals from new listing and usage files, publish them, and return their row counts."""
    spark = warehouse.spark
    state_dir = warehouse.root / "running"
    raw_df = stream_table(spark, data_dir, "car_listings")
    usage_df = stream_table(spark, data_dir, "billing_usage")
    dealers_df = read_table(spark, data_dir, "dim_concession")
    prices_df = read_table(spark, data_dir, "list_prices")
    metrics = {
        "dealer_daily_totals": totals.update_dealer_totals(
            raw_df, dealers_df, state_dir / "dealers"
        ),
        "feed_quality": totals.update_feed_quality(raw_df, state_dir / "feed"),
        "hourly_cost": totals.update_hourly_cost(
            usage_df, prices_df, state_dir / "cost"
        ),
    }
    return _write_tables(warehouse, metrics)


def _write_tables(warehouse: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    def write_and_count(name: str) -> DataFrame:
        warehouse.table(name).replace(tables[name])
        return warehouse.read(name).selectExpr(
            f"{quote_literal(name)} AS table_name", "count(*) AS nb_rows"
        )

    return union_all(map_concurrently(warehouse.spark, write_and_count, tables))
