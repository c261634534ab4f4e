"""Incremental, exactly-once loading of the bronze and silver tables."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import INTEGER_COLUMNS, listing_schema
from forecourt.functions.sql_text import in_predicate
from forecourt.operators.rules import REPORT_SCHEMA, RuleSet
from forecourt.plans.listings import (
    BRONZE_RULES,
    SILVER_RULES,
    with_date_and_age,
    cast_integer_columns,
    with_sale_date,
)
from forecourt.plans.marts import MONTH_FROM_SALE_DATE
from forecourt.session import session_settings
from forecourt.sources.folders import Folder, create_scratch_folder
from forecourt.sources.landing import ADDED_COLUMN_DDL, LandingFolder
from forecourt.sources.stored import CatalogEntry, PartitionLayout, StreamTable
from forecourt.sources.tables import stream_table
from forecourt.streaming.runs import process_available_batches

log = logging.getLogger(__name__)

_INTEGERS = dict.fromkeys(INTEGER_COLUMNS, "int")
BRONZE_SCHEMA = listing_schema(**_INTEGERS)
TYPED_SCHEMA = listing_schema(sale_date="date", **_INTEGERS)
SILVER_SCHEMA = f"{TYPED_SCHEMA}, age int, _ingestion_ts timestamp"

# Month partition from the bronze sale date, which is still an unvalidated string.
_RAW_SALE_MONTH_EXPR = (
    r"if(sale_date RLIKE r'\A[0-9]{4}-[01][0-9]', substring(sale_date, 1, 7), 'other')"
)
# A task's rows span few months, so it keeps one writer open per month. Spark sorts only above this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass
class RunCounts:
    """Counts of rows validated and appended for one layer during a run."""

    nb_checked: int = 0
    nb_added: int = 0


class MedallionPipeline:
    """A single run over the bronze and silver tables in `folder`, which also stores checkpoints and rule metrics.

    A bronze table must always use the same source: a landing folder or another stream of raw listings.
    """

    def __init__(
        self,
        folder: Folder,
        silver_rules: RuleSet = SILVER_RULES,
        keep_added: bool = False,
        get_catalog_entry: Callable[[str], CatalogEntry | None] = lambda name: None,
    ) -> None:
        def build_table(name: str, schema: str, month_expr: str) -> StreamTable:
            table_schema = f"{schema}, {ADDED_COLUMN_DDL}" if keep_added else schema
            return StreamTable(
                folder / name,
                table_schema,
                PartitionLayout(month_expr),
                get_catalog_entry(name),
            )

        self.folder = folder
        self.silver_rules = silver_rules
        self.bronze = build_table(
            "bronze_listings", BRONZE_SCHEMA, _RAW_SALE_MONTH_EXPR
        )
        self.silver = build_table(
            "silver_listings", SILVER_SCHEMA, MONTH_FROM_SALE_DATE
        )
        self.run_id = uuid.uuid4().hex
        self.bronze_counts = RunCounts()
        self.silver_counts = RunCounts()

    def load_landed(self, landing: LandingFolder) -> None:
        """Ingest new landing files into bronze and then silver. Files are identified by path.

        Existing rows for dates that were replaced in the landing folder are deleted first.
        """

        def append_batch(lines: DataFrame, batch_id: int) -> None:
            self.append_bronze(landing.align(lines), batch_id)

        self._forget_replaced_days(landing)
        with landing.small_file_settings():
            process_available_batches(
                landing.stream_lines(), self.folder / "checkpoints/bronze", append_batch
            )
        self.load_silver()

    def load_bronze(self, raw: DataFrame) -> None:
        process_available_batches(
            raw, self.folder / "checkpoints/bronze", self.append_bronze
        )

    def load_silver(self) -> None:
        self._drain_bronze()
        if not self.has_caught_up():
            self.folder.write_json("caught_up.json", {"run_id": self.run_id})

    def has_caught_up(self) -> bool:
        """Return whether any run has finished loading silver. Until then, the tables are only partially loaded."""
        return self.folder.holds("caught_up.json")

    def append_bronze(self, raw: DataFrame, batch_id: int) -> None:
        self._append_checked(
            cast_integer_columns(raw),
            batch_id,
            self.bronze,
            BRONZE_RULES,
            self.bronze_counts,
        )

    def append_silver(self, bronze_df: DataFrame, batch_id: int) -> None:
        typed_df = with_date_and_age(bronze_df).withColumn(
            "_ingestion_ts", F.current_timestamp()
        )
        self._append_checked(
            typed_df, batch_id, self.silver, self.silver_rules, self.silver_counts
        )

    def rule_counts(self) -> DataFrame:
        """Return the counts of checked and failed rows per rule, batch and run."""
        reader = self.folder.spark.read.schema(
            f"run_id string, batch_id bigint, {REPORT_SCHEMA}"
        )
        return reader.json((self.folder / "rule_counts").create().path)

    def _drain_bronze(self) -> None:
        process_available_batches(
            self.bronze.stream(), self.folder / "checkpoints/silver", self.append_silver
        )

    def _forget_replaced_days(self, landing: LandingFolder) -> None:
        """Delete rows for replaced dates. Completion is recorded before ingestion, so retries never delete new rows."""
        processed_folder = self.folder / "replacements"
        pending = landing.replacements(known=processed_folder.names())
        if days := sorted({day for days in pending.values() for day in days}):
            # Unprocessed bronze rows must reach silver before they can be deleted from it.
            self._drain_bronze()
            for table in (self.bronze, self.silver):
                table.remove(
                    in_predicate("string(sale_date)", days), {day[:7] for day in days}
                )
        for replacement_id, replaced_days in pending.items():
            processed_folder.write_json(replacement_id, replaced_days)

    def _append_checked(
        self,
        typed_df: DataFrame,
        batch_id: int,
        table: StreamTable,
        rules: RuleSet,
        counts: RunCounts,
    ) -> None:
        """Validate and append a batch. Rule metrics are collected during the write and recorded before the commit."""
        observation = Observation()

        def record_metrics() -> None:
            metrics = observation.get
            counts.nb_checked += metrics["nb_checked"]
            counts.nb_added += metrics["nb_kept"]
            log.info(
                "%s keeps %d of %d new rows",
                rules.layer,
                metrics["nb_kept"],
                metrics["nb_checked"],
            )
            reports_folder = self.folder / "rule_counts"
            file_name = f"{rules.layer}-{batch_id}.json"
            if not reports_folder.holds(file_name):
                batch_metadata = {"run_id": self.run_id, "batch_id": batch_id}
                reports_folder.write_json(
                    file_name,
                    [batch_metadata | row for row in rules.report_rows(metrics)],
                )

        observed_df = typed_df.select(*table.schema.names).observe(
            observation, *rules.counters()
        )
        with session_settings(observed_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            table.append(
                rules.enforce(observed_df), batch_id, before_commit=record_metrics
            )


def ingest_landing_files(landing: LandingFolder, folder: Folder) -> DataFrame:
    """Append all rows from new landing files to the table in `folder`, typed but unfiltered, and return the table."""
    table = StreamTable(
        folder,
        f"file_path string, {TYPED_SCHEMA}"
        + f", {ADDED_COLUMN_DDL}" * landing.keep_added,
    )

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        table.append(
            with_sale_date(cast_integer_columns(landing.align(lines))), batch_id
        )

    with landing.small_file_settings():
        process_available_batches(
            landing.stream_lines(), folder / "_checkpoint", append_batch
        )
    return table.read()


def bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing history into bronze, casting integer columns and dropping rows without a positive price."""
    pipeline = MedallionPipeline(create_scratch_folder(spark, "layers"))
    pipeline.load_bronze(stream_table(spark, data_dir, "car_listings"))
    return pipeline.bronze.read()


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing history through bronze into silver, and return the clean listings without `_ingestion_ts`."""
    pipeline = MedallionPipeline(create_scratch_folder(spark, "layers"))
    pipeline.load_bronze(stream_table(spark, data_dir, "car_listings"))
    pipeline.load_silver()
    return pipeline.silver.read().drop("_ingestion_ts")
