"""Paginated reads of stored snapshots for service roles. Reading a page never triggers a rebuild."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.jobs.serving import set_up_serving, create_warehouse_with_marts
from forecourt.operators.aggregates import summarize
from forecourt.operators.keyed import number_rows, union_all
from forecourt.plans.marts import MARTS, Mart
from forecourt.security.roles import get_page_after
from forecourt.security.views import CallerViews, build_role_snapshot_views
from forecourt.session import map_concurrently
from forecourt.warehouse import Warehouse

PAGE_SIZE = 1000


def _read_visible_rows(
    warehouse: Warehouse, views: CallerViews, mart: Mart, role: str
) -> DataFrame:
    return (
        views.read(f"v_{mart.snapshot_name}", role)
        if mart.secured
        else warehouse.read(mart.snapshot_name)
    )


def read_page(
    warehouse: Warehouse,
    role: str,
    mart: Mart,
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
    columns: Sequence[str] = ("*",),
    after: Sequence | None = None,
) -> tuple[DataFrame, int]:
    """Return one page of the snapshot rows visible to a role, ordered by key, and the exact visible row count.

    Offset pagination (`page_no`) gets more expensive with depth. Keyset pagination (`after`) does not.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError("Pages are numbered from 1 and hold at least one row")
    visible_df = _read_visible_rows(
        warehouse, CallerViews(warehouse, build_role_snapshot_views), mart, role
    )
    if after:
        page_df = get_page_after(visible_df, mart.key, after, page_size)
    else:
        page_df = (
            visible_df.orderBy(*mart.key)
            .offset((page_no - 1) * page_size)
            .limit(page_size)
        )
    return page_df.select(*columns), visible_df.count()


def _summarize_pages(df: DataFrame, mart: Mart, page_size: int) -> DataFrame:
    """Summarize each page per `audience`. The window runs after aggregation, over one row per page."""
    key_expr = f"concat_ws('|', {', '.join(f'string({name})' for name in mart.key)})"
    numbered_df = number_rows(
        df.select("audience", *mart.key, mart.revenue), "audience", mart.key, "row_no"
    )
    pages_df = summarize(
        numbered_df.withColumn(
            "page_no", F.expr(f"(row_no - 1) div {page_size:d} + 1")
        ),
        ["audience", "page_no"],
        nb_rows="count(*)",
        revenue=f"sum({mart.revenue})",
        first_key=f"min_by({key_expr}, row_no)",
        last_key=f"max_by({key_expr}, row_no)",
    )
    return pages_df.withColumn(
        "total_visible", F.sum("nb_rows").over(Window.partitionBy("audience"))
    )


def extract_pages(warehouse: Warehouse, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the row count, revenue, key range and total visible rows for each role, snapshot and page.

    Roles in a group see the same rows, so only one per group is queried. A role with no rows gets one empty page.
    """
    views = CallerViews(warehouse, build_role_snapshot_views)
    roles_df = warehouse.read("sp_group_mapping")
    audiences_df = roles_df.select(
        "sp_role",
        F.min("sp_role").over(Window.partitionBy("group_id")).alias("audience"),
    )
    reader_roles = [
        row.audience for row in audiences_df.select("audience").distinct().collect()
    ] or [""]
    visible_by_mart = {
        mart: union_all(
            _read_visible_rows(warehouse, views, mart, role).withColumn(
                "audience", F.lit(role)
            )
            for role in (reader_roles if mart.secured else reader_roles[:1])
        )
        for mart in MARTS
    }

    def extract_mart_pages(mart: Mart) -> DataFrame:
        pages_df = _summarize_pages(visible_by_mart[mart], mart, page_size)
        if not mart.secured:
            pages_df = pages_df.withColumn("audience", F.explode(F.lit(reader_roles)))
        role_pages_df = (
            audiences_df.withColumn("mart", F.lit(mart.name))
            .join(pages_df, "audience", "left")
            .drop("audience")
        )
        return role_pages_df.fillna(
            {"page_no": 1, "nb_rows": 0, "revenue": 0, "total_visible": 0}
        )

    return union_all(map_concurrently(warehouse.spark, extract_mart_pages, MARTS))


def role_extract_job(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Set up the serving layer from the listing history and return the page summaries for each role."""
    warehouse = create_warehouse_with_marts(spark, data_dir)
    set_up_serving(warehouse, data_dir)
    return extract_pages(warehouse, page_size)
