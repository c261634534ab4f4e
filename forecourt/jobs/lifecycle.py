"""Warehouse lifecycle jobs: setup, daily update and partition overwrite. A failed step aborts the remaining steps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.sql_text import quote_literal
from forecourt.jobs.access import DEFAULT_ADMINS, secure_marts, store_grants
from forecourt.jobs.exports import export_history, publish_dimensions
from forecourt.jobs.refresh import load_and_refresh
from forecourt.jobs.serving import publish_snapshots, write_roles
from forecourt.operators.aggregates import summarize
from forecourt.operators.keyed import union_all
from forecourt.plans.listings import with_sale_date
from forecourt.plans.marts import MARTS, MONTH_FROM_SALE_DATE
from forecourt.security.views import create_views, build_role_snapshot_views
from forecourt.session import run_concurrently
from forecourt.sources.tables import read_table
from forecourt.streaming.layers import MedallionPipeline
from forecourt.warehouse import Warehouse


def update_warehouse(
    warehouse: Warehouse, full_refresh: bool = False
) -> MedallionPipeline:
    """Ingest newly landed files and refresh the marts, then publish the serving snapshots."""
    pipeline = load_and_refresh(warehouse, full_refresh)
    publish_snapshots(warehouse)
    return pipeline


def replace_days(warehouse: Warehouse, delivery_df: DataFrame) -> list[date]:
    """Overwrite or add the data for each valid sale date in `delivery_df`, in the landing folder and all tables.

    A date's old rows are deleted even if all its new rows fail validation. Any update completes an interrupted run.
    """
    days = warehouse.landing.replace_days(with_sale_date(delivery_df))
    update_warehouse(warehouse)
    return days


def _land_history(
    warehouse: Warehouse, data_dir: str, calendar_end: date | None
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: publish_dimensions(warehouse, data_dir, calendar_end=calendar_end),
        lambda: export_history(
            warehouse, read_table(warehouse.spark, data_dir, "car_listings")
        ),
    )


def load_history(
    warehouse: Warehouse, data_dir: str, calendar_end: date | None = None
) -> None:
    """Publish the dimensions, land the listing history, and build every table from those files."""
    _land_history(warehouse, data_dir, calendar_end)
    update_warehouse(warehouse)


def set_up_warehouse(
    warehouse: Warehouse,
    data_dir: str,
    calendar_end: date | None = None,
    admins: Sequence[str] = DEFAULT_ADMINS,
) -> None:
    """Build the warehouse from the input tables, including grants and views. Requires a catalog schema.

    Grants are written concurrently with the listings load. Views are created only after both succeed.
    """
    spark = warehouse.spark

    def write_grants_and_roles() -> None:
        store_grants(warehouse, data_dir, admins)
        write_roles(warehouse, read_table(spark, data_dir, "sp_group_mapping"))

    _land_history(warehouse, data_dir, calendar_end)
    run_concurrently(spark, lambda: update_warehouse(warehouse), write_grants_and_roles)
    run_concurrently(
        spark,
        lambda: secure_marts(warehouse),
        lambda: create_views(warehouse, build_role_snapshot_views),
    )


def compute_table_totals(warehouse: Warehouse, by_month: bool = False) -> DataFrame:
    """Return the current row count and revenue of the bronze, silver, mart and snapshot tables.

    With `by_month`, returns one row per table and non-empty `sale_month`. Undated rows have a null `sale_month`.
    """

    def compute_totals(
        name: str,
        df: DataFrame,
        revenue_expr: str = "price",
        month_expr: str = MONTH_FROM_SALE_DATE,
    ) -> DataFrame:
        amounts_df = df.selectExpr(
            f"{month_expr} AS sale_month", f"{revenue_expr} AS amount"
        )
        totals_df = summarize(
            amounts_df,
            ["sale_month"] * by_month,
            nb_rows="count(*)",
            revenue="coalesce(sum(amount), 0)",
        )
        return totals_df.selectExpr(f"{quote_literal(name)} AS table_name", "*")

    pipeline = warehouse.layers()
    table_totals = [
        compute_totals("bronze_listings", with_sale_date(pipeline.bronze.read())),
        compute_totals("silver_listings", pipeline.silver.read()),
    ]
    for mart in MARTS:
        names = (mart.name, mart.snapshot_name)
        table_totals += [
            compute_totals(name, warehouse.read(name), mart.revenue, mart.layout.period)
            for name in names
        ]
    return union_all(table_totals)


def initial_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a new warehouse and return the totals for its ten tables."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    set_up_warehouse(warehouse, data_dir)
    return compute_table_totals(warehouse)
