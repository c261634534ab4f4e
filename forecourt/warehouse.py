"""Warehouse storage layout.

<root>/landing/sales/sale_date=<date>/   CSV files, unless an external landing folder is configured
<root>/loads/load-<n>/                   bronze and silver tables, their checkpoints and rule counts
<root>/tables/<name>/                    dimensions, marts, snapshots, grants and reports
<root>/running/                          running totals and their streaming checkpoints
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.sql_text import quote_identifier, quote_literal
from forecourt.operators.rules import RuleSet
from forecourt.plans.listings import SILVER_RULES
from forecourt.plans.marts import MARTS, Mart
from forecourt.session import new_work_folder, map_concurrently
from forecourt.sources.folders import Folder
from forecourt.sources.landing import LandingFolder
from forecourt.sources.stored import CatalogEntry, PartitionLayout, VersionedTable
from forecourt.streaming.layers import MedallionPipeline

# Catalog metadata for the main tables: (quality tier, description, file sort columns).
DOCUMENTED_TABLES = {
    "bronze_listings": (
        "bronze",
        "Listings as delivered, with typed numbers. One row per line with a price.",
        (),
    ),
    "silver_listings": (
        "silver",
        "Clean, dated listings with the vehicle's age. One row per accepted line.",
        (),
    ),
    **{mart.name: ("gold", mart.description, mart.layout.sort_by) for mart in MARTS},
}


class Warehouse:
    """A warehouse stored under `root`. If `schema` is set, each table is also a catalog view with the same name."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: str | None = None,
        schema: str | None = None,
        silver_rules: RuleSet = SILVER_RULES,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.schema = schema
        self.silver_rules = silver_rules
        self._landing = Folder(spark, landing) if landing else self.root / "landing"
        if schema:
            location = quote_literal((self.root / "catalog").absolute_path())
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION {location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder."""
        root = new_work_folder(spark, "warehouse")
        return cls(
            spark,
            root,
            schema=root.rpartition("/")[2].replace("-", "_") if in_catalog else None,
        )

    @property
    def landing(self) -> LandingFolder:
        return LandingFolder(self._landing, self._keeps_added_columns())

    def layers(self) -> MedallionPipeline:
        """Return the pipeline holding the current load's bronze and silver tables."""
        folder = self.root / f"loads/load-{self.load_number()}"
        return MedallionPipeline(
            folder, self.silver_rules, self._keeps_added_columns(), self._entry
        )

    def load_number(self) -> int:
        return max(map(int, (self.root / "loads").suffixes("load-")), default=0)

    def start_new_load(self) -> None:
        """Switch to empty bronze and silver tables with no checkpoints. Previous loads remain on disk, unused."""
        (self.root / f"loads/load-{self.load_number() + 1}").create()

    def table(
        self, name: str, layout: PartitionLayout = PartitionLayout()
    ) -> VersionedTable:
        return VersionedTable(self.root / "tables" / name, layout, self._entry(name))

    def mart(self, mart: Mart) -> VersionedTable:
        return self.table(mart.name, mart.layout)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def tables(self) -> dict[str, VersionedTable]:
        """Return the tables that have been written, keyed by name."""
        candidates = {name: self.table(name) for name in (self.root / "tables").names()}
        return {name: table for name, table in candidates.items() if table.exists()}

    def sql_name(self, name: str) -> str:
        if not self.schema:
            raise ValueError("SQL views need a warehouse with a catalog schema")
        return f"{quote_identifier(self.schema)}.{quote_identifier(name)}"

    def register_layers(self) -> None:
        layers = self.layers()
        layers.bronze.register()
        layers.silver.register()

    def register_tables(self) -> None:
        """Register all tables in the catalog, for sessions without a persistent metastore."""
        self.register_layers()
        map_concurrently(self.spark, VersionedTable.register, self.tables().values())

    def superseded_folders(self) -> list[str]:
        """Return the paths of old loads and table versions no longer in use. Call only while no job is writing."""
        loads = self.root / "loads"
        current_load = f"load-{self.load_number()}"
        old_loads = [
            (loads / name).path for name in loads.names() if name != current_load
        ]
        return old_loads + [
            folder
            for table in self.tables().values()
            for folder in table.superseded_folders()
        ]

    def _entry(self, name: str) -> CatalogEntry | None:
        if not self.schema:
            return None
        if name not in DOCUMENTED_TABLES:
            return CatalogEntry(self.sql_name(name))
        tier, description, sort_by = DOCUMENTED_TABLES[name]
        return CatalogEntry(
            self.sql_name(name),
            description,
            {"quality": tier, "layout_columns": ",".join(sort_by)},
        )

    def _keeps_added_columns(self) -> bool:
        return self.table("landing_schema").exists()
