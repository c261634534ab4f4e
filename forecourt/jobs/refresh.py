"""Refresh the bronze, silver and mart tables."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.parsing import PARSERS
from forecourt.functions.sql_text import quote_literal
from forecourt.operators.aggregates import summarize
from forecourt.operators.keyed import union_all
from forecourt.plans.deliveries import infer_schema
from forecourt.plans.marts import MARTS, Mart
from forecourt.session import broadcast_if_fits_heap, map_concurrently
from forecourt.streaming.layers import MedallionPipeline
from forecourt.warehouse import Warehouse

log = logging.getLogger(__name__)


def _build_mart(warehouse: Warehouse, mart: Mart, listings_df: DataFrame) -> DataFrame:
    """Build a mart. At listing grain, broadcast dimensions that fit in memory to avoid shuffling full listing rows."""
    dimensions = map(warehouse.read, mart.dimensions)
    return mart.build(
        listings_df,
        *(
            map(broadcast_if_fits_heap, dimensions)
            if mart.row_per_listing
            else dimensions
        ),
    )


def write_marts(warehouse: Warehouse, listings_df: DataFrame) -> None:
    """Rebuild all four marts from the given clean listings, bypassing silver."""
    map_concurrently(
        warehouse.spark,
        lambda mart: warehouse.mart(mart).replace(
            _build_mart(warehouse, mart, listings_df)
        ),
        MARTS,
    )


def refresh_mart(
    warehouse: Warehouse, mart: Mart, append: bool = False
) -> list[str] | None:
    """Incrementally refresh a mart from silver. Return the changed months, or None after a full rebuild.

    Medians, distinct counts and ranks cannot be updated from new rows alone, so every month with
    new rows is recomputed. With `append`, a listing-grain mart only appends the new rows.
    Each mart version records its source versions: an interrupted refresh resumes with the
    stale marts, and a new load or dimension version triggers a full rebuild.
    """
    table = warehouse.mart(mart)
    pipeline = warehouse.layers()
    source_versions = {
        "load": warehouse.load_number(),
        **{name: warehouse.table(name).number() for name in mart.dimensions},
    }
    silver_version = pipeline.silver.current()
    last_build = table.notes()
    if (
        last_build
        and last_build["basis"]["load"] != source_versions["load"]
        and not pipeline.has_caught_up()
    ):
        raise RuntimeError(
            f"Silver is being loaded anew; finish the update before {mart.name} is rebuilt from it"
        )
    months = (
        silver_version.changed_since(last_build["silver"])
        if last_build.get("basis") == source_versions
        else None
    )
    metadata = {"basis": source_versions, "silver": silver_version.periods}
    if months == []:
        # A previous run may have failed after writing the mart but before registering it in the catalog.
        table.register()
    elif months and append and mart.row_per_listing:
        added_df = pipeline.silver.read(
            version=silver_version.added_since(last_build["silver"])
        )
        table.extend(
            _build_mart(warehouse, mart, added_df),
            silver_version.rewritten_since(last_build["silver"]),
            metadata,
        )
    else:
        log.info("Rewriting %s for %s", mart.name, months or "all months")
        table.replace(
            _build_mart(warehouse, mart, pipeline.silver.read(months, silver_version)),
            months,
            metadata,
        )
    return months


def refresh_marts(
    warehouse: Warehouse, append: bool = False
) -> dict[Mart, list[str] | None]:
    """Refresh all four marts concurrently and return the changed months for each."""
    return dict(
        zip(
            MARTS,
            map_concurrently(
                warehouse.spark,
                lambda mart: refresh_mart(warehouse, mart, append),
                MARTS,
            ),
        )
    )


def load_and_refresh(
    warehouse: Warehouse, full_refresh: bool = False
) -> MedallionPipeline:
    """Load newly landed files into bronze, silver and the marts. With `full_refresh`, reload all files from scratch."""
    if full_refresh:
        warehouse.start_new_load()
    pipeline = warehouse.layers()
    pipeline.load_landed(warehouse.landing)
    if not pipeline.silver_counts.nb_added:
        warehouse.register_layers()
    refresh_marts(warehouse, append=True)
    return pipeline


def adopt_landed_schema(warehouse: Warehouse) -> DataFrame:
    """Infer and store the schema of the landed files.

    Subsequent loads keep all columns outside the listing schema as strings in the `added` map.
    A full refresh backfills the map for previously loaded files.
    """
    table = warehouse.table("landing_schema")
    table.replace(infer_schema(warehouse.landing.read_fields()))
    return table.read()


def get_added_column(warehouse: Warehouse, name: str) -> Column:
    """Parse a column from the bronze or silver `added` map as its last inferred type. Invalid values become null."""
    schema_row = (
        warehouse.read("landing_schema").filter(F.col("column_name") == name).first()
    )
    return PARSERS[schema_row.final_type if schema_row else "string"](
        f"added[{quote_literal(name)}]"
    ).alias(name)


def apply_group_takeover(
    dealers_df: DataFrame, acquirer_id: str, acquired_id: str, new_name: str
) -> DataFrame:
    """Assign the dealers of both groups to the acquiring group under a new name."""
    is_merged = F.col("group_id").isin(acquirer_id, acquired_id)
    return dealers_df.withColumns(
        {
            "group_id": F.when(is_merged, acquirer_id).otherwise(F.col("group_id")),
            "group_name": F.when(is_merged, new_name).otherwise(F.col("group_name")),
        }
    )


def republish_dimension(
    warehouse: Warehouse, name: str, dimension_df: DataFrame
) -> None:
    """Overwrite a dimension and rebuild its dependent marts. Silver and the other marts are unchanged."""
    warehouse.table(name).replace(dimension_df)
    dependent_marts = [mart for mart in MARTS if name in mart.dimensions]
    map_concurrently(
        warehouse.spark, lambda mart: refresh_mart(warehouse, mart), dependent_marts
    )


def compute_group_totals(warehouse: Warehouse) -> DataFrame:
    """Return the listing count and revenue by group ID and name for each mart with group columns."""

    def compute_totals(mart: Mart) -> DataFrame:
        aggregations = {
            "nb_listings": f"sum({mart.volume})",
            "revenue": f"sum({mart.revenue})",
        }
        totals_df = summarize(
            warehouse.read(mart.name), ["group_id", "group_name"], **aggregations
        )
        return totals_df.selectExpr(f"{quote_literal(mart.name)} AS mart", "*")

    return union_all(compute_totals(mart) for mart in MARTS if mart.secured)
