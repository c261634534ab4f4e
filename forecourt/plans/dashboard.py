"""Datasets for the four-page sales dashboard, computed for all viewers in one job.

overview   months          volume, revenue and mix per month
dealers    top_dealers     top ten dealers by revenue
dealers    regions         the same metrics per region
groups     groups          the same metrics per dealer group
models     top_models      top ten models by revenue, network-wide
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql_text import rounded_percent, rounded_ratio
from forecourt.operators.aggregates import summarize
from forecourt.plans.listings import read_clean_listings
from forecourt.plans.marts import (
    DAILY_KPIS,
    MONTH_FROM_SALE_DATE,
    build_model_totals,
    compute_mart,
)
from forecourt.plans.questions import DEALER_LABEL
from forecourt.security.grants import AccessRules
from forecourt.security.profiles import (
    expand_to_principals,
    top_k_per_profile,
    aggregate_per_profile,
    get_user_profiles,
)
from forecourt.session import materialize

TOP_N = 10
_MEASURES = ("total_revenue", "nb_listings", "nb_neuf", "nb_electrique")
_SUMS = {name: f"sum({name})" for name in _MEASURES}
_ENTRY_KEY = ("page", "dataset", "label")


def build_dashboard_datasets(
    kpis: DataFrame, models: DataFrame, rules: AccessRules, viewers: DataFrame
) -> DataFrame:
    """Return one row per `principal` in `viewers` and dashboard entry, restricted to the groups they can access.

    `place` is set only for the top-N datasets. The model mart has no group column, so that page is
    visible even to users without a grant.
    """
    dealer_days = kpis.withColumn("sale_month", F.expr(MONTH_FROM_SALE_DATE))
    monthly = materialize(
        summarize(dealer_days, ["group_id", *DEALER_LABEL, "sale_month"], **_SUMS)
    )
    profiles = materialize(get_user_profiles(rules, viewers, monthly))

    entries = monthly.selectExpr(
        "*",
        """stack(3, 'overview', 'months', sale_month, 'dealers', 'regions', region, 'groups', 'groups', group_name)
           AS (page, dataset, label)""",
    )
    breakdowns = aggregate_per_profile(
        profiles,
        summarize(entries, ["group_id", *_ENTRY_KEY], **_SUMS),
        _ENTRY_KEY,
        _MEASURES,
    )
    per_dealer = summarize(monthly, ["group_id", *DEALER_LABEL], **_SUMS)
    top_dealers = top_k_per_profile(
        profiles, per_dealer, DEALER_LABEL, _MEASURES, TOP_N
    ).selectExpr(
        "profile",
        "'dealers' AS page",
        "'top_dealers' AS dataset",
        "concession_name AS label",
        "place",
        *_MEASURES,
    )
    secured = expand_to_principals(
        profiles, breakdowns.unionByName(top_dealers, allowMissingColumns=True)
    )

    return secured.unionByName(_top_models_for(viewers, models)).selectExpr(
        "principal AS viewer",
        *_ENTRY_KEY,
        "place",
        "nb_listings",
        "total_revenue",
        f"{rounded_ratio('total_revenue', 'nb_listings')} AS prix_moyen",
        f"{rounded_percent('nb_neuf', 'nb_listings')} AS part_neuf_pct",
        f"{rounded_percent('nb_electrique', 'nb_listings')} AS part_ev_pct",
    )


def _top_models_for(viewers: DataFrame, models: DataFrame) -> DataFrame:
    per_model = summarize(models, ["brand", "model"], **_SUMS)
    top_models = per_model.orderBy(F.desc("total_revenue"), "brand", "model").limit(
        TOP_N
    )
    ranking_expr = f"sort_array(collect_list(struct(-total_revenue AS behind, brand, model, {', '.join(_MEASURES)})))"
    return viewers.select(
        "principal", F.posexplode(top_models.selectExpr(ranking_expr).scalar())
    ).selectExpr(
        "principal",
        "'models' AS page",
        "'top_models' AS dataset",
        "concat_ws(' ', col.brand, col.model) AS label",
        "pos + 1 AS place",
        *[f"col.{name}" for name in _MEASURES],
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales dashboard datasets for every directory user and any other principal with a grant."""
    models = build_model_totals(read_clean_listings(spark, data_dir))
    rules = AccessRules.read(spark, data_dir)
    return build_dashboard_datasets(
        compute_mart(spark, data_dir, DAILY_KPIS), models, rules, rules.viewers()
    )
