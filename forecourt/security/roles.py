"""Serving-layer access control: a service role sees only its own group's snapshot rows, with no admin bypass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sql_text import any_of, quote_literal
from forecourt.operators.aggregates import summarize
from forecourt.operators.keyed import top_k_per_key, union_all, filter_valid_keys
from forecourt.plans.marts import GROUP_SCORECARD, LISTINGS_DETAIL, Mart, compute_mart
from forecourt.session import materialize
from forecourt.sources.tables import read_table

PAGE_COLUMNS = (
    "listing_id",
    "brand",
    "model",
    "price",
    "etat",
    "concession_name",
    "group_id",
)


def join_roles(snapshot_df: DataFrame, roles_df: DataFrame) -> DataFrame:
    """Return each snapshot row once per role mapped to its group."""
    return snapshot_df.join(roles_df, "group_id").select(
        "sp_role", *snapshot_df.columns
    )


def paginate_per_role(
    snapshot_df: DataFrame,
    roles_df: DataFrame,
    key_cols: Sequence[str],
    offsets: Sequence[int],
    limit: int,
) -> DataFrame:
    """Return `limit` rows per role at each offset, in key order, with their `row_no` and the exact `total_visible`.

    Pages are computed once per group and shared by its roles. For deep pagination, use `get_page_after`.
    """
    page_predicate = any_of(
        f"row_no BETWEEN {offset + 1:d} AND {offset + limit:d}" for offset in offsets
    )
    pages_df = top_k_per_key(
        snapshot_df, ["group_id"], key_cols, max(offsets) + limit, "row_no"
    ).filter(page_predicate)
    totals_df = summarize(snapshot_df, ["group_id"], total_visible="count(*)")
    return (
        pages_df.join(totals_df, "group_id")
        .join(roles_df, "group_id")
        .selectExpr(
            "sp_role", "bigint(row_no) AS row_no", *snapshot_df.columns, "total_visible"
        )
    )


def get_page_after(
    df: DataFrame, key_cols: Sequence[str], cursor: Sequence | None, limit: int
) -> DataFrame:
    """Return the next `limit` rows after the key `cursor`, or the first page if it is None.

    Uses keyset pagination, so a page costs the same at any depth.
    """
    if cursor is not None:
        key_values = zip(key_cols, cursor, strict=True)
        cursor_literals = [
            F.lit(value).cast(df.schema[name].dataType).alias(name)
            for name, value in key_values
        ]
        df = df.filter(F.col(key_cols[0]) >= cursor_literals[0]).filter(
            F.struct(*key_cols) > F.struct(*cursor_literals)
        )
    return df.orderBy(*key_cols).limit(limit)


def totals_per_role(
    snapshots: Mapping[Mart, DataFrame], roles_df: DataFrame
) -> DataFrame:
    """Return the row count and revenue visible to each role in each snapshot."""

    def compute_mart_totals(mart: Mart) -> DataFrame:
        metrics_expr = f"struct(count(*) AS nb_visible, sum({mart.revenue}) AS revenue)"
        if mart.secured:
            totals_df = roles_df.join(
                summarize(snapshots[mart], ["group_id"], figures=metrics_expr),
                "group_id",
                "left",
            )
        else:
            totals_df = roles_df.withColumn(
                "figures", summarize(snapshots[mart], [], figures=metrics_expr).scalar()
            )
        return totals_df.selectExpr(
            "sp_role", f"{quote_literal(mart.name)} AS mart", "figures.*"
        ).fillna(0)

    return union_all(map(compute_mart_totals, snapshots))


def role_scoped_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service role's rows of the scorecard snapshot, with their network-wide ranks."""
    snapshot_df = filter_valid_keys(
        compute_mart(spark, data_dir, GROUP_SCORECARD), GROUP_SCORECARD.key
    )
    return join_roles(snapshot_df, read_table(spark, data_dir, "sp_group_mapping"))


def scoped_page(
    spark: SparkSession,
    data_dir: str,
    offsets: Sequence[int] = (0, 100),
    limit: int = 5,
) -> DataFrame:
    """Return pages of each service role's listings, ordered by listing ID."""
    detail_df = compute_mart(spark, data_dir, LISTINGS_DETAIL).select(*PAGE_COLUMNS)
    snapshot_df = materialize(filter_valid_keys(detail_df, LISTINGS_DETAIL.key))
    roles_df = read_table(spark, data_dir, "sp_group_mapping")
    return paginate_per_role(snapshot_df, roles_df, LISTINGS_DETAIL.key, offsets, limit)
