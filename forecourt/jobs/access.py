"""Set up and verify row-level security."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs.serving import create_warehouse_with_marts
from forecourt.operators.aggregates import summarize
from forecourt.plans.marts import LISTINGS_DETAIL
from forecourt.security.grants import ADMIN, AccessRules
from forecourt.security.mapping import (
    create_mapping_if_absent,
    create_grants_df,
    reassign_grants,
    upsert_grants,
)
from forecourt.security.views import (
    CallerViews,
    create_views,
    create_access_function,
    build_secured_mart_views,
)
from forecourt.session import map_concurrently, run_concurrently
from forecourt.sources.tables import literal_table, read_table
from forecourt.warehouse import Warehouse

OPERATOR = "setup@hq.example"
DEFAULT_ADMINS = (ADMIN, OPERATOR)
VERIFICATION_GROUPS = ("GRP-01", "GRP-02")
_STEP_SCHEMA = "step_no int, nb_visible bigint, nb_groups bigint, nb_mart_rows bigint, nb_mapping_rows bigint"


class AccessCheckError(RuntimeError):
    """Raised when the rows visible through the secured views do not match the caller's grants."""


def load_access_rules(warehouse: Warehouse) -> AccessRules:
    return AccessRules(
        warehouse.read("user_group_mapping"), warehouse.read("directory_members")
    )


def store_grants(
    warehouse: Warehouse, data_dir: str, admins: Sequence[str] = DEFAULT_ADMINS
) -> None:
    """Write the directory members, then upsert grants for admins and each dealer group's `dir-<group id>` group.

    Other mapping entries are preserved. A missing mapping table is initialized from the input table.
    """
    spark = warehouse.spark
    warehouse.table("directory_members").replace(
        read_table(spark, data_dir, "directory_members")
    )
    initial_df = read_table(spark, data_dir, "user_group_mapping")
    mapping = create_mapping_if_absent(
        warehouse.table("user_group_mapping"), initial_df
    )
    directory_grants_df = warehouse.read("dim_concession_group").selectExpr(
        "concat('dir-', lower(group_id)) AS user_or_group",
        "group_id",
        "group_name",
        "false AS is_admin",
    )
    admin_grants_df = create_grants_df(
        spark, *[(name, None, None, True) for name in set(admins)]
    )
    upsert_grants(mapping, directory_grants_df.unionByName(admin_grants_df))


def secure_marts(warehouse: Warehouse) -> None:
    """Create the secured views, and publish the access rule as a SQL function."""
    run_concurrently(
        warehouse.spark,
        lambda: create_views(warehouse, build_secured_mart_views),
        lambda: create_access_function(warehouse),
    )


def set_up_access(
    warehouse: Warehouse, data_dir: str, admins: Sequence[str] = DEFAULT_ADMINS
) -> None:
    """Store the grants and apply row-level security to the marts."""
    store_grants(warehouse, data_dir, admins)
    secure_marts(warehouse)


def verify_access(
    warehouse: Warehouse,
    operator: str = OPERATOR,
    groups: Sequence[str] = VERIFICATION_GROUPS,
) -> DataFrame:
    """Check the listings visible to the operator as an admin, in each of `groups`, and as an admin again.

    Raises `AccessCheckError` if an admin cannot see every row or a non-admin sees a group without a grant.
    The operator is left with admin access even if the check fails.
    """
    spark = warehouse.spark
    mapping = warehouse.table("user_group_mapping")
    views = CallerViews(warehouse)

    def reassign_and_summarize(group_id: str | None) -> DataFrame:
        reassign_grants(
            mapping,
            create_grants_df(spark, (operator, group_id, None, group_id is None)),
        )
        return _summarize_visibility(
            views.read(f"v_{LISTINGS_DETAIL.name}", operator),
            load_access_rules(warehouse),
            operator,
        )

    summary_dfs = []
    try:
        summary_dfs += map(reassign_and_summarize, [None, *groups])
    finally:
        summary_dfs.append(reassign_and_summarize(None))

    nb_mart_rows = warehouse.read(LISTINGS_DETAIL.name).count()
    steps = []
    for group_id, summary in zip(
        [None, *groups, None], map_concurrently(spark, DataFrame.first, summary_dfs)
    ):
        if group_id is None and summary.nb_visible != nb_mart_rows:
            raise AccessCheckError(
                f"As an admin, {operator} sees {summary.nb_visible} of {nb_mart_rows} listings"
            )
        if group_id is not None and summary.nb_ungranted:
            raise AccessCheckError(
                f"In {group_id}, {operator} sees {summary.nb_ungranted} groups without a grant"
            )
        steps.append(
            (
                len(steps) + 1,
                summary.nb_visible,
                summary.nb_groups,
                nb_mart_rows,
                summary.nb_mapping_rows,
            )
        )
    return literal_table(spark, steps, _STEP_SCHEMA)


def _summarize_visibility(
    view_df: DataFrame, rules: AccessRules, caller: str
) -> DataFrame:
    """Return a one-row summary comparing a view with the caller's grants, computed independently of the view's SQL."""
    grants_df = rules.grants().filter(F.col("principal") == caller)
    summary_df = summarize(
        summarize(view_df, ["group_id"], listed="count(*)").join(
            grants_df, "group_id", "left"
        ),
        [],
        nb_visible="coalesce(sum(listed), 0)",
        nb_groups="count(group_id)",
        nb_ungranted="count_if(principal IS NULL)",
    )
    return summary_df.withColumn(
        "nb_mapping_rows", rules.mapping.selectExpr("count(*)").scalar()
    )


def access_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secure the marts built from the listing history, and return the result of each verification step."""
    warehouse = create_warehouse_with_marts(spark, data_dir)
    set_up_access(warehouse, data_dir)
    return verify_access(warehouse)
