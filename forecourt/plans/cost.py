"""Warehouse compute cost reports: metered usage priced at the list price effective at its start time.

Usage is attributed to the project if it has the project tag or its budget policy tag. Data flows do
not propagate their tags to billing, so their usage is attributed through the flow registry.

Reports read *charges*: rows with a quantity and a cost, either one per priced record or
pre-aggregated. All arithmetic is decimal, and only the final totals are rounded.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql_text import in_predicate, quote_literal
from forecourt.operators.aggregates import summarize
from forecourt.sources.tables import read_table

PRODUCT = "billing_origin_product"
_EFFECTIVE_PRICE_CONDITION = """priced_sku = sku_name AND price_start_time <= usage_start_time
               AND coalesce(usage_start_time < price_end_time, true)"""


@dataclass(frozen=True)
class CostScope:
    """The tags to report on and the reporting window, which starts `lookback_days` before `as_of` and has no end."""

    as_of: date = date(2026, 2, 5)
    lookback_days: int = 7
    project_tag: str = "showroom"
    policy_tag: str = "showroom-policy"

    @property
    def is_recent(self) -> str:
        return f"usage_date >= DATE '{self.as_of - timedelta(days=self.lookback_days)}'"

    @property
    def has_project_tag(self) -> str:
        return f"project = {quote_literal(self.project_tag)}"

    @property
    def has_either_tag(self) -> str:
        return in_predicate("project", [self.project_tag, self.policy_tag])


def _with_attribution(usage: DataFrame) -> DataFrame:
    return usage.selectExpr(
        "*",
        "custom_tags['project'] AS project",
        "usage_metadata.dlt_pipeline_id AS pipeline_id",
    )


def _price_periods(prices: DataFrame) -> DataFrame:
    return prices.selectExpr(
        "sku_name AS priced_sku",
        "price_start_time",
        "price_end_time",
        "pricing.default AS unit_price",
    )


def compute_charges(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one charge per usage record and price effective at its start time. Unpriced records are dropped.

    The join is on the SKU, with the price's validity as a residual condition. The price list is
    small enough for Spark to broadcast, so usage is not shuffled.
    """
    priced = _with_attribution(usage).join(
        _price_periods(prices), F.expr(_EFFECTIVE_PRICE_CONDITION)
    )
    return priced.withColumn("cost_usd", F.expr("usage_quantity * unit_price"))


def sum_charges(charges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate charges by `keys` without losing precision."""
    return summarize(
        charges,
        keys,
        usage_quantity="cast(sum(usage_quantity) AS decimal(28, 6))",
        cost_usd="cast(sum(cost_usd) AS decimal(38, 10))",
    )


def format_report(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the report columns from aggregated charges, rounded to four decimal places."""
    return totals.selectExpr(
        *keys,
        "cast(usage_quantity AS decimal(38, 4)) AS total_dbus",
        "cast(cost_usd AS decimal(38, 4)) AS cost_usd",
    )


def _build_cost_report(charges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return format_report(sum_charges(charges, keys), keys).orderBy(
        F.desc("cost_usd"), *keys
    )


def _tagged_flows(flows: DataFrame, scope: CostScope) -> DataFrame:
    return flows.filter(f"tags['project'] = {quote_literal(scope.project_tag)}")


def _filter_tagged_or_in_flows(totals: DataFrame, flows: DataFrame) -> DataFrame:
    """Keep rows that are `tagged` or belong to one of `flows`, without duplicating them in the join."""
    flow_ids = (
        flows.select("pipeline_id")
        .distinct()
        .selectExpr("pipeline_id", "true AS listed")
    )
    return totals.join(flow_ids, "pipeline_id", "left").filter("tagged OR listed")


def tagged_cost(charges: DataFrame, scope: CostScope) -> DataFrame:
    """Sum charges with the project tag by product and SKU."""
    return _build_cost_report(
        charges.filter(scope.has_project_tag), [PRODUCT, "sku_name"]
    )


def flow_cost(charges: DataFrame, flows: DataFrame, scope: CostScope) -> DataFrame:
    """Sum charges by product, SKU and flow name, counting a flow's usage once per tagged version.

    Both sides are pre-aggregated and the version count becomes a multiplier, which avoids join fan-out
    for flows with many usage records and versions. The casts keep the multiplication exact.
    """
    per_flow = sum_charges(charges, ["pipeline_id", PRODUCT, "sku_name"])
    versions = summarize(
        _tagged_flows(flows, scope),
        ["pipeline_id", "name"],
        copies="cast(count(*) AS decimal(9, 0))",
    )
    weighted_charges = per_flow.join(versions, "pipeline_id").selectExpr(
        PRODUCT,
        "sku_name",
        "name AS pipeline_name",
        "usage_quantity * copies AS usage_quantity",
        "cast(cost_usd AS decimal(28, 10)) * copies AS cost_usd",
    )
    return _build_cost_report(weighted_charges, [PRODUCT, "sku_name", "pipeline_name"])


def project_cost(charges: DataFrame, flows: DataFrame, scope: CostScope) -> DataFrame:
    """Sum charges with the project tag or in a tagged flow by product, without double counting."""
    flagged = charges.withColumn("tagged", F.expr(scope.has_project_tag))
    per_flow = sum_charges(flagged, ["pipeline_id", "tagged", PRODUCT])
    return _build_cost_report(
        _filter_tagged_or_in_flows(per_flow, _tagged_flows(flows, scope)), [PRODUCT]
    )


def policy_cost(charges: DataFrame, scope: CostScope, keys: Sequence[str]) -> DataFrame:
    """Sum charges with the project or policy tag by `keys`."""
    return _build_cost_report(charges.filter(scope.has_either_tag), keys)


def daily_policy_cost(charges: DataFrame, scope: CostScope) -> DataFrame:
    """Return `policy_cost` by day and product, newest day first."""
    per_day = policy_cost(charges, scope, ["usage_date", PRODUCT])
    return per_day.orderBy(F.desc("usage_date"), F.desc("cost_usd"), PRODUCT)


def project_usage(
    usage: DataFrame, flows: DataFrame, scope: CostScope, flow_name_part: str
) -> DataFrame:
    """Sum quantities per SKU for usage with the project tag or in a flow whose name contains `flow_name_part`."""
    flagged = _with_attribution(usage).withColumn(
        "tagged", F.expr(scope.has_project_tag)
    )
    per_flow = summarize(
        flagged, ["pipeline_id", "tagged", "sku_name"], quantity="sum(usage_quantity)"
    )
    attributed = _filter_tagged_or_in_flows(
        per_flow, flows.filter(F.col("name").contains(flow_name_part))
    )
    per_sku = summarize(
        attributed, ["sku_name"], dbus="cast(sum(quantity) AS decimal(38, 2))"
    )
    return per_sku.orderBy(F.desc("dbus"), "sku_name")


def price_coverage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarize usage by SKU and price coverage status: `priced`, `unpriced`, `overlap` or `null_price`.

    The price list is split into non-overlapping intervals of constant coverage, so each usage record
    joins to at most one interval and no per-record aggregation is needed.
    """
    boundaries = _price_periods(prices).selectExpr(
        "priced_sku",
        "unit_price IS NOT NULL AS has_amount",
        "stack(2, price_start_time, 1, price_end_time, -1) AS (moment, step)",
        "coalesce(price_start_time < price_end_time, true) AS ever_in_force",
    )
    deltas = summarize(
        boundaries.filter("ever_in_force AND moment IS NOT NULL"),
        ["priced_sku", "moment"],
        prices="sum(step)",
        amounts="sum(if(has_amount, step, 0))",
    )
    sku_window = "OVER (PARTITION BY priced_sku ORDER BY moment)"
    intervals = deltas.selectExpr(
        "priced_sku",
        "moment AS price_start_time",
        f"lead(moment) {sku_window} AS price_end_time",
        f"sum(prices) {sku_window} AS nb_prices",
        f"sum(amounts) {sku_window} AS nb_amounts",
    )
    status = """CASE WHEN nb_prices > 1 THEN 'overlap' WHEN nb_amounts = 1 THEN 'priced'
                     WHEN nb_prices = 1 THEN 'null_price' ELSE 'unpriced' END"""
    return summarize(
        usage.join(intervals, F.expr(_EFFECTIVE_PRICE_CONDITION), "left").withColumn(
            "status", F.expr(status)
        ),
        ["sku_name", "status"],
        nb_records="count(*)",
        total_dbus="cast(sum(usage_quantity) AS decimal(38, 6))",
        first_start="min(usage_start_time)",
        last_start="max(usage_start_time)",
    )


def read_recent_charges(
    spark: SparkSession, data_dir: str, scope: CostScope
) -> DataFrame:
    usage = read_table(spark, data_dir, "billing_usage").filter(scope.is_recent)
    return compute_charges(usage, read_table(spark, data_dir, "list_prices"))


def effective_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each usage record to the list price effective at its start time and compute its exact cost."""
    charges = compute_charges(
        read_table(spark, data_dir, "billing_usage"),
        read_table(spark, data_dir, "list_prices"),
    )
    return charges.select(
        "record_id",
        "sku_name",
        "usage_start_time",
        "usage_quantity",
        "price_start_time",
        "unit_price",
        "cost_usd",
    )


def cost_by_tag(
    spark: SparkSession, data_dir: str, scope: CostScope = CostScope()
) -> DataFrame:
    """Report the recent cost of usage with the project tag, by product and SKU."""
    return tagged_cost(read_recent_charges(spark, data_dir, scope), scope)


def cost_by_flow(
    spark: SparkSession, data_dir: str, scope: CostScope = CostScope()
) -> DataFrame:
    """Report the recent cost of the project's data flows, by product, SKU and flow name."""
    return flow_cost(
        read_recent_charges(spark, data_dir, scope),
        read_table(spark, data_dir, "etl_flows"),
        scope,
    )


def cost_all_sources(
    spark: SparkSession, data_dir: str, scope: CostScope = CostScope()
) -> DataFrame:
    """Report total recent project cost by product, counting usage that is tagged or in a tagged flow once."""
    return project_cost(
        read_recent_charges(spark, data_dir, scope),
        read_table(spark, data_dir, "etl_flows"),
        scope,
    )


def cost_by_policy_sku(
    spark: SparkSession, data_dir: str, scope: CostScope = CostScope()
) -> DataFrame:
    """Report recent cost under the project or policy tag, by product and SKU."""
    return policy_cost(
        read_recent_charges(spark, data_dir, scope), scope, [PRODUCT, "sku_name"]
    )


def cost_by_policy_product(
    spark: SparkSession, data_dir: str, scope: CostScope = CostScope()
) -> DataFrame:
    """Report recent cost under the project or policy tag, by product."""
    return policy_cost(read_recent_charges(spark, data_dir, scope), scope, [PRODUCT])


def cost_daily_trend(
    spark: SparkSession, data_dir: str, scope: CostScope = CostScope()
) -> DataFrame:
    """Report recent cost under the project or policy tag, by day and product, newest first."""
    return daily_policy_cost(read_recent_charges(spark, data_dir, scope), scope)


def usage_by_sku(
    spark: SparkSession,
    data_dir: str,
    scope: CostScope = CostScope(),
    flow_name_part: str = "Showroom",
) -> DataFrame:
    """Report the project's all-time usage per SKU, attributed by tag or flow name."""
    usage = read_table(spark, data_dir, "billing_usage")
    return project_usage(
        usage, read_table(spark, data_dir, "etl_flows"), scope, flow_name_part
    )


def price_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit price coverage to find usage that the cost reports drop, double count or leave with a null cost."""
    return price_coverage(
        read_table(spark, data_dir, "billing_usage"),
        read_table(spark, data_dir, "list_prices"),
    )
