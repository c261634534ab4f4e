"""Standard business queries, each reading from a single mart.

Pass a secured view instead of the mart to restrict results to one caller. Ties are broken by the
displayed names in ascending order, so rankings are deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import IS_USED
from forecourt.functions.sql_text import rounded_percent, rounded_ratio
from forecourt.operators.aggregates import summarize
from forecourt.plans.listings import read_clean_listings
from forecourt.plans.marts import (
    DAILY_KPIS,
    GROUP_SCORECARD,
    LISTINGS_DETAIL,
    MODEL_COLUMNS,
    build_model_totals,
    compute_mart,
)

# Dealer columns shown in rankings. Dealers that match on all three are aggregated into one row.
DEALER_LABEL = ("concession_name", "region", "group_name")
MEAN_PRICE = rounded_ratio("sum(price)", "count(*)")


def dealers_by_revenue(kpis: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` dealers by revenue. `prix_moyen` is revenue divided by listing count."""
    totals = summarize(
        kpis,
        DEALER_LABEL,
        ca="sum(total_revenue)",
        nb_annonces="sum(nb_listings)",
        prix_moyen=rounded_ratio("sum(total_revenue)", "sum(nb_listings)"),
    )
    return totals.orderBy(F.desc("ca"), *DEALER_LABEL).limit(k)


def dealers_by_new_vehicles(kpis: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` dealer names by new vehicle count. Dealers with the same name are aggregated together."""
    totals = summarize(kpis, ["concession_name"], nb_neuf="sum(nb_neuf)")
    return totals.orderBy(F.desc("nb_neuf"), "concession_name").limit(k)


def groups_by_electric_share(scorecard: DataFrame) -> DataFrame:
    """Return each group's electric vehicle (EV) share across all months, highest first."""
    shares = summarize(
        scorecard,
        ["group_name"],
        total="sum(nb_listings)",
        nb_ev="sum(nb_ev)",
        part_ev_pct=rounded_percent("sum(nb_ev)", "sum(nb_listings)"),
    )
    return shares.orderBy(F.desc("part_ev_pct"), "group_name")


def most_electric_group(scorecard: DataFrame) -> DataFrame:
    """Return the group with the highest EV share, compared after rounding to one decimal place."""
    return (
        groups_by_electric_share(scorecard).limit(1).select("group_name", "part_ev_pct")
    )


def groups_by_revenue(kpis: DataFrame) -> DataFrame:
    """Rank groups by revenue, with their new vehicle share. The unpartitioned window holds only one row per group."""
    totals = summarize(
        kpis,
        ["group_name"],
        ca="sum(total_revenue)",
        part_neuf_pct=rounded_percent("sum(nb_neuf)", "sum(nb_listings)"),
    )
    ranked = totals.selectExpr("*", "rank() OVER (ORDER BY ca DESC) AS rank_revenue")
    return ranked.orderBy("rank_revenue", "group_name")


def electric_share_by_month(kpis: DataFrame) -> DataFrame:
    """Return the monthly EV share. Listings outside the calendar's date range form one row with a null month."""
    shares = summarize(
        kpis,
        ["year", "month"],
        nb_ev="sum(nb_electrique)",
        total="sum(nb_listings)",
        part_ev_pct=rounded_percent("sum(nb_electrique)", "sum(nb_listings)"),
    )
    return shares.orderBy("year", "month")


def models_by_volume(models: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` model versions by listing count. `prix_moyen` is the unweighted mean of monthly means."""
    totals = summarize(
        models,
        MODEL_COLUMNS,
        nb_annonces="sum(nb_listings)",
        ca="sum(total_revenue)",
        prix_moyen="round(avg(avg_price))",
    )
    return totals.orderBy(F.desc("nb_annonces"), *MODEL_COLUMNS).limit(k)


def models_by_revenue(models: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` model versions by revenue, aggregated across segments."""
    group_cols = ["brand", "model", "version"]
    return (
        summarize(models, group_cols, ca="sum(total_revenue)")
        .orderBy(F.desc("ca"), *group_cols)
        .limit(k)
    )


def best_selling_model(
    models: DataFrame, year_month: tuple[int, int] | None = None
) -> DataFrame:
    """Return the model with the most listings across all versions in a month (the latest by default)."""
    if year_month is not None:
        models = models.filter("year = {:d} AND month = {:d}".format(*year_month))
    totals = summarize(
        models, ["year", "month", "brand", "model"], nb_annonces="sum(nb_listings)"
    )
    return totals.orderBy(
        F.desc("year"), F.desc("month"), F.desc("nb_annonces"), "brand", "model"
    ).limit(1)


def used_prices_of_model(detail: DataFrame, model: str) -> DataFrame:
    """Return the mean price and mileage of a model's used listings per registration year, newest first."""
    used_listings = detail.filter(IS_USED).filter(F.col("model") == model)
    means = summarize(
        used_listings,
        ["year_immat"],
        nb="count(*)",
        prix_moyen=MEAN_PRICE,
        km_moyen=rounded_ratio("sum(km)", "count(*)"),
    )
    return means.orderBy(F.desc("year_immat"))


def used_prices_of_brand(detail: DataFrame, brand: str) -> DataFrame:
    """Return the mean price of a brand's used listings per model."""
    used_listings = detail.filter(IS_USED).filter(F.col("brand") == brand)
    return summarize(used_listings, ["model"], nb="count(*)", prix_moyen=MEAN_PRICE)


def top_dealers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dealers by revenue, with their listing count and mean price."""
    return dealers_by_revenue(compute_mart(spark, data_dir, DAILY_KPIS))


def top_dealers_by_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dealer names by new vehicle count."""
    return dealers_by_new_vehicles(compute_mart(spark, data_dir, DAILY_KPIS))


def ev_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer group's EV share, highest first."""
    return groups_by_electric_share(compute_mart(spark, data_dir, GROUP_SCORECARD))


def best_ev_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer group with the highest EV share."""
    return most_electric_group(compute_mart(spark, data_dir, GROUP_SCORECARD))


def group_ranking_new_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dealer groups by revenue, with their new vehicle share."""
    return groups_by_revenue(compute_mart(spark, data_dir, DAILY_KPIS))


def monthly_ev_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EV count and share per month."""
    return electric_share_by_month(compute_mart(spark, data_dir, DAILY_KPIS))


def top_models_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten model versions by listing count."""
    return models_by_volume(build_model_totals(read_clean_listings(spark, data_dir)))


def top_models_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three model versions by revenue."""
    return models_by_revenue(build_model_totals(read_clean_listings(spark, data_dir)))


def best_model_of_month(
    spark: SparkSession, data_dir: str, year_month: tuple[int, int] | None = None
) -> DataFrame:
    """Return the best-selling model of a month (the latest by default)."""
    return best_selling_model(
        build_model_totals(read_clean_listings(spark, data_dir)), year_month
    )


def used_price_by_year(
    spark: SparkSession, data_dir: str, model: str = "Brisanne"
) -> DataFrame:
    """Return the mean price and mileage of a model's used listings per registration year, newest first."""
    return used_prices_of_model(compute_mart(spark, data_dir, LISTINGS_DETAIL), model)


def used_price_by_model(
    spark: SparkSession, data_dir: str, brand: str = "Veltrane"
) -> DataFrame:
    """Return the mean price of a brand's used listings per model."""
    return used_prices_of_brand(compute_mart(spark, data_dir, LISTINGS_DETAIL), brand)
