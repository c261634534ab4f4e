"""Evaluate a query for all callers at once.

Callers with access to the same dealer groups share a *profile*, and there are far fewer profiles than
callers. Metrics are aggregated per group, rolled up per profile, and only then joined to the callers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.aggregates import summarize
from forecourt.operators.keyed import top_k_per_key
from forecourt.plans.marts import DAILY_KPIS, compute_mart
from forecourt.plans.questions import DEALER_LABEL
from forecourt.security.grants import AccessRules
from forecourt.session import broadcast_if_small, materialize, repartition_across_cores

# An empty array identifies admins, since every other profile contains at least one group.
_ADMIN_PROFILE = "cast(array() AS array<string>)"


def get_user_profiles(
    rules: AccessRules, users_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    """Return (principal, profile) for each user in `users_df` with access to any `group_id` in `metrics_df`."""
    groups_df = (
        metrics_df.select("group_id").distinct().withColumn("present", F.lit(True))
    )
    grants_df = (
        rules.grants().join(groups_df, "group_id", "left").filter("is_admin OR present")
    )
    profile_expr = (
        f"if(bool_or(is_admin), {_ADMIN_PROFILE}, sort_array(collect_set(group_id)))"
    )
    return summarize(grants_df, ["principal"], profile=profile_expr).join(
        users_df, "principal", "left_semi"
    )


def _join_profiles(
    profiles_df: DataFrame, metrics_df: DataFrame, admin_metrics_df: DataFrame
) -> DataFrame:
    """Join metrics to every profile containing their group, and append `admin_metrics_df` under the admin profile."""
    profile_groups_df = (
        profiles_df.select("profile")
        .distinct()
        .withColumn("group_id", F.explode("profile"))
    )
    return profile_groups_df.join(metrics_df, "group_id").unionByName(
        admin_metrics_df.withColumn("profile", F.expr(_ADMIN_PROFILE))
    )


def _sum_per_profile(
    df: DataFrame, label_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return summarize(
        df, ["profile", *label_cols], **{name: f"sum({name})" for name in measures}
    )


def aggregate_per_profile(
    profiles_df: DataFrame,
    metrics_df: DataFrame,
    label_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum `metrics_df`, keyed by `group_id` and `label_cols`, over the groups in each profile."""
    return _sum_per_profile(
        _join_profiles(profiles_df, metrics_df, metrics_df), label_cols, measures
    )


def top_k_per_profile(
    profiles_df: DataFrame,
    metrics_df: DataFrame,
    label_cols: Sequence[str],
    measures: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top `k` labels per profile by the sum of the first measure, which must be non-negative.

    A label that occurs in only one group can reach a profile's top `k` only if it is in that group's top `k`,
    so the rest are pruned before the join to profiles. Labels shared by several groups are all kept.
    """
    order_by = [F.desc(measures[0]), *label_cols]
    flagged_df = metrics_df.withColumn(
        "shared", F.count("*").over(Window.partitionBy(*label_cols)) > 1
    )
    group_top_k_df = top_k_per_key(
        flagged_df.filter("NOT shared"), ["group_id"], order_by, k, "place"
    ).drop("place")
    candidates_df = group_top_k_df.unionByName(flagged_df.filter("shared")).drop(
        "shared"
    )
    totals_df = _sum_per_profile(
        _join_profiles(profiles_df, candidates_df, metrics_df), label_cols, measures
    )
    return top_k_per_key(totals_df, ["profile"], order_by, k, "place")


def expand_to_principals(
    profiles_df: DataFrame, per_profile_df: DataFrame
) -> DataFrame:
    """Join each `principal` to its profile's rows. Repartition by principal, since most may share one profile."""
    return (
        repartition_across_cores(profiles_df, "principal")
        .join(broadcast_if_small(per_profile_df), "profile")
        .drop("profile")
    )


def top_dealers_per_user(
    kpis_df: DataFrame, rules: AccessRules, k: int = 10
) -> DataFrame:
    """Return each directory user's top `k` dealers by revenue, within the groups the user can access."""
    metrics_df = materialize(
        summarize(
            kpis_df,
            ["group_id", *DEALER_LABEL],
            ca="sum(total_revenue)",
            nb_annonces="sum(nb_listings)",
        )
    )
    profiles_df = materialize(get_user_profiles(rules, rules.users(), metrics_df))
    top_dealers_df = top_k_per_profile(
        profiles_df, metrics_df, DEALER_LABEL, ["ca", "nb_annonces"], k
    )
    return expand_to_principals(profiles_df, top_dealers_df).selectExpr(
        "principal AS caller", "place", *DEALER_LABEL, "ca", "nb_annonces"
    )


def top_dealers_per_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each directory user's top ten dealers by revenue, among those the user can access."""
    return top_dealers_per_user(
        compute_mart(spark, data_dir, DAILY_KPIS), AccessRules.read(spark, data_dir)
    )
