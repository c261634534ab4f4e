"""Audits beyond row-level quality rules: referential integrity, key violations, revenue reconciliation, outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql_text import any_of, quote_literal
from forecourt.operators.aggregates import exact_median, summarize
from forecourt.operators.keyed import key_violations, union_all
from forecourt.plans.calendar import build_calendar
from forecourt.plans.listings import read_clean_listings
from forecourt.plans.marts import (
    DAILY_KPIS,
    GROUP_SCORECARD,
    LISTINGS_DETAIL,
    MARTS,
    MODEL_COLUMNS,
    MODEL_PERFORMANCE,
    Mart,
    build_model_totals,
    compute_mart,
    with_sale_month,
)
from forecourt.session import limit_task_size, materialize
from forecourt.sources.tables import read_table

_REVENUE_COLUMNS = {
    MODEL_PERFORMANCE: "revenue_models",
    DAILY_KPIS: "revenue_kpis",
    GROUP_SCORECARD: "revenue_scorecard",
    LISTINGS_DETAIL: "revenue_detail",
}


def _reference_attributes(
    dimension: DataFrame, subject: str, columns: Sequence[str]
) -> DataFrame:
    """Select a dimension's reference values. `columns` is its key, then the attributes denormalized onto listings."""
    key, *attributes = columns
    reference_exprs = [f"{name} AS true_{name}" for name in attributes]
    return dimension.selectExpr(
        f"'{subject}' AS subject", f"{key} AS ref_id", "true AS known", *reference_exprs
    )


def find_dimension_mismatches(
    listings: DataFrame, dealers: DataFrame, models: DataFrame
) -> DataFrame:
    """Summarize listings whose dealer or model is missing from or inconsistent with its dimension, by issue and id.

    Grouping sets aggregate the listings by dealer attributes and by model attributes in a single scan.
    Only those aggregates are joined to the dimensions.
    """
    dealer_cols = ["concession_id", "group_id"]
    model_cols = ["model_id", *MODEL_COLUMNS]
    totals = listings.groupingSets(
        [dealer_cols, model_cols], *dealer_cols, *model_cols
    ).agg(
        F.expr("if(grouping(model_id) = 1, 'dealer', 'model') AS subject"),
        F.count("*").alias("listed"),
        F.sum("price").alias("revenue"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    reference = _reference_attributes(dealers, "dealer", dealer_cols).unionByName(
        _reference_attributes(models, "model", model_cols), allowMissingColumns=True
    )
    has_mismatch = any_of(
        f"{name} IS DISTINCT FROM true_{name}" for name in ("group_id", *MODEL_COLUMNS)
    )
    issue = f"""CASE WHEN known IS NULL THEN concat('unknown_', subject)
                     WHEN {has_mismatch} THEN if(subject = 'dealer', 'group_mismatch', 'model_mismatch') END"""
    issues = (
        totals.withColumn("ref_id", F.coalesce("concession_id", "model_id"))
        .join(reference, ["subject", "ref_id"], "left")
        .withColumn("issue", F.expr(issue))
        .filter("issue IS NOT NULL")
    )
    return summarize(
        issues,
        ["issue", "ref_id"],
        nb_listings="sum(listed)",
        revenue="sum(revenue)",
        first_date="min(first_date)",
        last_date="max(last_date)",
    )


def find_mart_key_violations(marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Return the null and duplicate keys of each mart, formatted as text.

    Nearly every key is distinct, so a task's aggregation state grows with its input. The counts are
    therefore materialized eagerly, with a limit on task size.
    """

    def find_violations(mart: Mart) -> DataFrame:
        values = ", ".join(f"coalesce(string({name}), '<null>')" for name in mart.key)
        return key_violations(marts[mart], mart.key).selectExpr(
            f"{quote_literal(mart.name)} AS mart",
            f"concat_ws('|', {values}) AS key_text",
            "nb_rows",
            "has_null",
        )

    violations = union_all(map(find_violations, marts))
    with limit_task_size(violations.sparkSession):
        return materialize(violations)


def reconcile_revenue(
    listings: DataFrame,
    marts: Mapping[Mart, DataFrame],
    dealers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Compare monthly revenue in silver and each mart, and count listings with no matching dealer or calendar day."""
    flagged = listings.join(
        calendar.selectExpr("date_key AS sale_date", "true AS has_day"),
        "sale_date",
        "left",
    )
    dealer_months = summarize(
        with_sale_month(flagged),
        ["concession_id", "year", "month", "has_day"],
        listed="count(*)",
        revenue="sum(price)",
    )
    known_dealers = dealers.selectExpr("concession_id", "true AS has_dealer")
    metrics = dealer_months.join(known_dealers, "concession_id", "left").selectExpr(
        "year",
        "month",
        "listed AS nb_silver",
        "revenue AS revenue_silver",
        "if(has_dealer, 0, listed) AS nb_no_dealer",
        "if(has_dealer, 0, revenue) AS revenue_no_dealer",
        "if(has_dealer AND has_day IS NULL, listed, 0) AS nb_no_calendar",
    )
    for mart, name in _REVENUE_COLUMNS.items():
        mart_df = (
            with_sale_month(marts[mart])
            if "sale_date" in marts[mart].columns
            else marts[mart]
        )
        revenue = summarize(
            mart_df, ["year", "month"], **{name: f"sum({mart.revenue})"}
        )
        metrics = metrics.unionByName(revenue, allowMissingColumns=True)
    unmatched_cols = ["nb_no_dealer", "revenue_no_dealer", "nb_no_calendar"]
    columns = [
        "nb_silver",
        "revenue_silver",
        *_REVENUE_COLUMNS.values(),
        *unmatched_cols,
    ]
    return summarize(
        metrics,
        ["year", "month"],
        **{name: f"coalesce(sum({name}), 0)" for name in columns},
    )


def find_price_outliers(
    listings: DataFrame, min_peers: int = 5, factor: int = 3
) -> DataFrame:
    """Find listings priced more than `factor` times above or below the median for their model and registration year."""
    peer_key = ["model_id", "year_immat"]
    comparable = listings.dropna(subset=peer_key)
    peer_medians = exact_median(comparable, peer_key, "price").filter(
        f"nb_values >= {min_peers:d}"
    )
    return (
        comparable.join(materialize(peer_medians), peer_key)
        .filter(f"price > {factor:d} * median OR {factor:d} * bigint(price) < median")
        .selectExpr(
            "listing_id",
            "concession_id",
            *peer_key,
            "price",
            "nb_values AS nb_peers",
            "median AS median_price",
            "if(price > median, 'high', 'low') AS direction",
        )
    )


def _materialize_columns(listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize only `columns` and set the rest to null, to avoid re-parsing the listings for each mart."""
    null_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in listings.dtypes
        if name not in columns
    }
    return materialize(listings.select(*columns)).withColumns(null_cols)


def _compute_marts(
    spark: SparkSession, data_dir: str, listings: DataFrame
) -> dict[Mart, DataFrame]:
    """Compute the marts, using model totals for the model mart: same keys and revenue, without the costly medians."""
    marts = {
        mart: compute_mart(spark, data_dir, mart, listings)
        for mart in MARTS
        if mart != MODEL_PERFORMANCE
    }
    return marts | {MODEL_PERFORMANCE: build_model_totals(listings)}


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimension mismatches that drop listings from the marts or expose them to the wrong group."""
    return find_dimension_mismatches(
        read_clean_listings(spark, data_dir),
        read_table(spark, data_dir, "dim_concession"),
        read_table(spark, data_dir, "dim_model"),
    )


def snapshot_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key violations that exclude mart rows from the serving snapshots."""
    keys = ["listing_id", "sale_date", "concession_id", "group_id", *MODEL_COLUMNS]
    with limit_task_size(spark):
        listings = _materialize_columns(read_clean_listings(spark, data_dir), keys)
    with limit_task_size(spark, listings.count()):
        return find_mart_key_violations(_compute_marts(spark, data_dir, listings))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly mart revenue against silver. Only listings with an unknown dealer should cause a difference."""
    listings = _materialize_columns(
        read_clean_listings(spark, data_dir),
        ["sale_date", "concession_id", "group_id", "price"],
    )
    dealers = read_table(spark, data_dir, "dim_concession")
    return reconcile_revenue(
        listings,
        _compute_marts(spark, data_dir, listings),
        dealers,
        build_calendar(spark),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price outliers among comparable vehicles, such as an extra digit, that a fixed threshold would miss."""
    return find_price_outliers(read_clean_listings(spark, data_dir))
