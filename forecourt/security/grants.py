"""Row-level security rules and access audit reports.

A caller with a direct admin grant in the mapping can see all rows. Other callers see the dealer groups
granted to them or to a directory group they are a direct member of. Admin access is never inherited,
only admins see rows with a null `group_id`, and unknown callers see no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql_text import any_of, in_predicate, quote_literal
from forecourt.operators.aggregates import summarize
from forecourt.operators.reachability import inherit_labels
from forecourt.plans.marts import GROUP_SCORECARD, LISTINGS_DETAIL, Mart, compute_mart
from forecourt.session import materialize
from forecourt.sources.tables import read_table

ADMIN = "admin@hq.example"
SALES_LEAD = "lead@hq.example"
HEAD_OFFICE = (ADMIN, SALES_LEAD, "deputy@hq.example", "guest@hq.example")

# Up to this many grants are inlined as a filter for predicate pushdown; larger sets use a join.
MAX_GRANTS_IN_FILTER = 1000


@dataclass(frozen=True)
class AccessRules:
    """Access rules built from `user_group_mapping` grants and `directory_members` memberships."""

    mapping: DataFrame
    members: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "AccessRules":
        return cls(
            read_table(spark, data_dir, "user_group_mapping"),
            read_table(spark, data_dir, "directory_members"),
        )

    def users(self) -> DataFrame:
        """Return the distinct directory users in a `principal` column."""
        return (
            self.members.filter("member_type = 'user'")
            .selectExpr("member_name AS principal")
            .distinct()
        )

    def viewers(self) -> DataFrame:
        """Return all possible callers: directory users, plus direct grantees that are not directory groups."""
        grantees = self.mapping.filter("is_admin OR group_id IS NOT NULL").selectExpr(
            "user_or_group AS principal"
        )
        directory_groups = self.members.selectExpr(
            "explode(array(directory_group, if(member_type = 'user', NULL, member_name))) AS principal"
        )
        return (
            grantees.dropna()
            .join(directory_groups.distinct(), "principal", "left_anti")
            .union(self.users())
            .distinct()
        )

    def grants(self) -> DataFrame:
        """Return distinct (principal, group_id, is_admin) rows, with at least one per known principal.

        `group_id` is null in admin rows and in rows that grant no access.
        """
        direct_grants = self.mapping.filter("user_or_group IS NOT NULL").selectExpr(
            "user_or_group AS principal",
            "if(is_admin, NULL, group_id) AS group_id",
            "is_admin IS TRUE AS is_admin",
        )
        group_grants = self.mapping.selectExpr(
            "user_or_group AS directory_group", "group_id"
        ).distinct()
        inherited_grants = self.members.join(
            group_grants, "directory_group", "left"
        ).selectExpr("member_name AS principal", "group_id", "false AS is_admin")
        return direct_grants.unionByName(inherited_grants).distinct()

    def visible_to(self, df: DataFrame, caller: str) -> DataFrame:
        """Filter `df` to rows whose `group_id` the caller can access."""
        return self.visible_to_each(df, [caller]).drop("caller")

    def secured(self, mart: Mart, rows: DataFrame, caller: str) -> DataFrame:
        """Apply row-level security to a mart for the caller. Marts without dealer groups are returned unfiltered."""
        return self.visible_to(rows, caller) if mart.secured else rows

    def visible_to_each(self, df: DataFrame, callers: Sequence[str]) -> DataFrame:
        """Return each row of `df` once per authorized caller in `callers`, identified by a `caller` column."""
        grants = self.grants().filter(
            in_predicate(
                "principal", [caller for caller in callers if caller is not None]
            )
        )
        collected_grants = grants.limit(MAX_GRANTS_IN_FILTER + 1).collect()
        if len(collected_grants) > MAX_GRANTS_IN_FILTER:
            return _join_grants(df, materialize(grants))
        predicates = {}
        for caller in sorted({grant.principal for grant in collected_grants}):
            caller_grants = [
                grant for grant in collected_grants if grant.principal == caller
            ]
            group_ids = sorted(
                grant.group_id for grant in caller_grants if grant.group_id is not None
            )
            predicates[caller] = (
                "true"
                if any(grant.is_admin for grant in caller_grants)
                else in_predicate("group_id", group_ids)
            )
        caller_exprs = ", ".join(
            f"if({condition}, {quote_literal(caller)}, NULL)"
            for caller, condition in predicates.items()
        )
        return (
            df.filter(any_of(predicates.values()))
            .selectExpr(
                f"explode(cast(array({caller_exprs}) AS array<string>)) AS caller", "*"
            )
            .filter("caller IS NOT NULL")
        )


def _join_grants(df: DataFrame, grants: DataFrame) -> DataFrame:
    admins = grants.filter("is_admin").select("principal")
    non_admin_grants = grants.join(admins, "principal", "left_anti").selectExpr(
        "principal AS caller", "group_id"
    )
    # The array size is bounded by the number of requested callers.
    admin_names = admins.agg(F.collect_list("principal")).scalar()
    return df.select(F.explode(admin_names).alias("caller"), "*").unionByName(
        df.join(non_admin_grants, "group_id")
    )


def _count_listings_per_group(scorecard: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the listing counts per group, the total listing count and the number of groups."""
    counts = materialize(
        summarize(scorecard, ["group_id"], group_rows="sum(nb_listings)")
    )
    return (
        counts,
        *counts.selectExpr("coalesce(sum(group_rows), 0)", "count(group_id)").first(),
    )


def audit_access(scorecard: DataFrame, rules: AccessRules) -> DataFrame:
    """Count the listings and groups visible to each principal, joining to group totals instead of listing rows."""
    counts, total_rows, num_groups = _count_listings_per_group(scorecard)
    return summarize(
        rules.grants().join(counts, "group_id", "left"),
        ["principal"],
        is_admin="bool_or(is_admin)",
        nb_rows=f"if(bool_or(is_admin), {total_rows}L, coalesce(sum(group_rows), 0))",
        nb_groups=f"if(bool_or(is_admin), {num_groups}L, count(group_rows))",
        total_rows=f"{total_rows}L",
    )


def compare_access_layers(
    scorecard: DataFrame, rules: AccessRules, roles: DataFrame
) -> DataFrame:
    """Count the listings each service role can access via its serving grant only, the secured views only, or both."""
    counts, total_rows, _ = _count_listings_per_group(scorecard)
    view_grants = (
        rules.grants()
        .join(counts, "group_id", "left")
        .selectExpr(
            "principal AS sp_role",
            "is_admin",
            "group_id AS granted_id",
            "group_rows AS granted_rows",
        )
    )
    role_counts = summarize(
        roles.join(counts, "group_id", "left").join(view_grants, "sp_role", "left"),
        ["sp_role", "group_id"],
        by_role="coalesce(max(group_rows), 0)",
        by_view=f"if(bool_or(is_admin), {total_rows}L, coalesce(sum(granted_rows), 0))",
        nb_both="if(bool_or(is_admin OR granted_id = group_id), coalesce(max(group_rows), 0), 0)",
    )
    return role_counts.selectExpr(
        "sp_role",
        "group_id",
        "nb_both",
        "by_role - nb_both AS nb_role_only",
        "by_view - nb_both AS nb_view_only",
        "by_role = nb_both AND by_view = nb_both AS in_sync",
    )


def find_reachable_groups(rules: AccessRules) -> DataFrame:
    """Return the groups each user could access if membership were transitive, with the minimum `hops` and grantee."""
    transitive_grants = inherit_labels(
        rules.mapping.selectExpr("user_or_group AS node", "group_id AS label").dropna(),
        rules.members.selectExpr("directory_group AS parent", "member_name AS child"),
    )
    return transitive_grants.join(
        rules.users().toDF("node"), "node", "left_semi"
    ).selectExpr(
        "node AS user_name", "label AS group_id", "hops", "origin AS granted_to"
    )


def rls_filter(
    spark: SparkSession, data_dir: str, callers: Sequence[str] = HEAD_OFFICE
) -> DataFrame:
    """Return the listings visible to each of the given callers."""
    detail = compute_mart(spark, data_dir, LISTINGS_DETAIL)
    listings = detail.select(
        "listing_id", "sale_date", "concession_id", "group_id", "price"
    )
    return AccessRules.read(spark, data_dir).visible_to_each(listings, callers)


def rls_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each known principal's visible listing and group counts alongside the unfiltered total."""
    return audit_access(
        compute_mart(spark, data_dir, GROUP_SCORECARD),
        AccessRules.read(spark, data_dir),
    )


def access_layer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the secured views and the serving layer grant each service role access to the same listings."""
    scorecard = compute_mart(spark, data_dir, GROUP_SCORECARD)
    return compare_access_layers(
        scorecard,
        AccessRules.read(spark, data_dir),
        read_table(spark, data_dir, "sp_group_mapping"),
    )


def nested_group_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer groups each user can reach through directory groups nested to any depth."""
    return find_reachable_groups(AccessRules.read(spark, data_dir))
