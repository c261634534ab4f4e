"""Write the six cost reports for an as-of date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql_text import quote_literal
from forecourt.operators.keyed import union_all
from forecourt.plans import cost
from forecourt.plans.cost import PRODUCT, CostScope
from forecourt.session import materialize, map_concurrently
from forecourt.sources.stored import PartitionLayout
from forecourt.sources.tables import read_table
from forecourt.warehouse import Warehouse


def write_cost_reports(
    warehouse: Warehouse, data_dir: str, scope: CostScope
) -> DataFrame:
    """Write each report, overwriting only the `scope.as_of` partition, and return the report totals.

    Usage is read and priced once, then pre-aggregated to the coarsest grain that supports all six reports.
    """
    spark = warehouse.spark
    priced_df = cost.read_recent_charges(spark, data_dir, scope)
    attributed_df = priced_df.withColumn(
        "project", F.expr(f"if({scope.has_either_tag}, project, NULL)")
    )
    charges_df = materialize(
        cost.sum_charges(
            attributed_df, ["usage_date", PRODUCT, "sku_name", "project", "pipeline_id"]
        )
    )
    flows_df = read_table(spark, data_dir, "etl_flows")
    reports = {
        "cost_by_tag": cost.tagged_cost(charges_df, scope),
        "cost_by_flow": cost.flow_cost(charges_df, flows_df, scope),
        "cost_all_sources": cost.project_cost(charges_df, flows_df, scope),
        "cost_by_policy_sku": cost.policy_cost(
            charges_df, scope, [PRODUCT, "sku_name"]
        ),
        "cost_by_policy_product": cost.policy_cost(charges_df, scope, [PRODUCT]),
        "cost_daily_trend": cost.daily_policy_cost(charges_df, scope),
    }

    def write_report(name: str) -> DataFrame:
        table = warehouse.table(name, PartitionLayout("string(as_of)"))
        partitions = [scope.as_of.isoformat()]
        table.replace(
            reports[name].withColumn("as_of", F.expr(f"DATE '{scope.as_of}'")),
            partitions,
        )
        return table.read(partitions).selectExpr(
            f"{quote_literal(name)} AS report",
            "count(*) AS nb_rows",
            "coalesce(sum(total_dbus), 0) AS total_dbus",
            "coalesce(sum(cost_usd), 0) AS cost_usd",
        )

    return union_all(map_concurrently(spark, write_report, reports))


def cost_report_job(
    spark: SparkSession, data_dir: str, scope: CostScope = CostScope()
) -> DataFrame:
    """Write the six cost reports to a scratch warehouse, and return the totals of each."""
    return write_cost_reports(Warehouse.scratch(spark), data_dir, scope)
