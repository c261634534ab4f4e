"""Versioned Parquet tables that support reads during writes and safe retries after a failure.

Every write is an ordinary Spark write to a new folder, which is committed only once it is complete.
Files are never modified or deleted. Each table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.sql_text import quote_identifier, quote_literal
from forecourt.session import limit_task_size
from forecourt.sources.folders import Folder, create_scratch_folder, unique_name
from forecourt.sources.tables import FILE_STREAM_OPTIONS, literal_table

# Maps each partition value (period) to its data folders. Unpartitioned tables use the single key "".
PartitionFolders = Mapping[str, list[str]]

# A row group is the smallest unit a task can read, so it must be well below the task size limit.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 4 << 20}
MIN_ROWS_PER_FILE = 2000


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning and sort order for a table's files.

    `period` is the SQL partition expression, such as a row's month; it must return a non-null,
    path-safe string. Rows are sorted by `sort_by`, so filters on those columns can skip row groups.
    `ranged` uses range partitioning so the files of a write do not overlap; it suits nearly unique sort keys.
    `in_place` skips the shuffle, so each task sorts and writes its own rows; it suits large tables.
    """

    period: str | None = None
    sort_by: tuple[str, ...] = ()
    ranged: bool = False
    in_place: bool = False

    def write(self, df: DataFrame, folder: Folder) -> None:
        partition_by = []
        if self.period:
            df = df.withColumn("period", F.expr(self.period))
            partition_by = ["period"]
        sort_columns = [*partition_by, *self.sort_by]
        if self.in_place:
            df = df.sortWithinPartitions(*sort_columns)
        elif self.ranged:
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        elif self.sort_by:
            # Unlike a repartition, a rebalance splits a skewed key across several tasks.
            df = df.hint(
                "rebalance", *partition_by, self.sort_by[0]
            ).sortWithinPartitions(*sort_columns)
        with limit_task_size(df.sparkSession):
            df.write.partitionBy(*partition_by).options(**_PARQUET_OPTIONS).parquet(
                folder.path
            )

    def periods_in(self, df: DataFrame) -> list[str]:
        return sorted(row[0] for row in df.selectExpr(self.period).distinct().collect())


def meets_min_rows_per_file(df: DataFrame, partition_expr: str) -> bool:
    """Return whether a partitioned write without a shuffle would average at least `MIN_ROWS_PER_FILE` rows per file."""
    rows_per_file = (
        df.selectExpr("spark_partition_id() AS task", f"{partition_expr} AS period")
        .groupBy("task", "period")
        .count()
    )
    return (rows_per_file.agg(F.avg("count")).first()[0] or 0) >= MIN_ROWS_PER_FILE


@dataclass(frozen=True)
class CatalogEntry:
    """A table's name, description and properties in the SQL catalog."""

    name: str
    description: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, partition folders and commit metadata (`notes`)."""

    number: int
    schema: dict
    periods: PartitionFolders
    notes: dict

    def paths(self, periods: Collection[str] | None = None) -> list[str]:
        selected = (
            self.periods.keys()
            if periods is None
            else self.periods.keys() & set(periods)
        )
        return [path for period in sorted(selected) for path in self.periods[period]]

    def changed_since(self, earlier: PartitionFolders) -> list[str]:
        """Return the partitions whose folders differ from an earlier version's `periods`."""
        return sorted(
            period
            for period in {*self.periods, *earlier}
            if self.periods.get(period) != earlier.get(period)
        )

    def rewritten_since(self, earlier: PartitionFolders) -> list[str]:
        """Return the partitions that were overwritten or removed, excluding append-only changes."""
        active_paths = set(self.paths())
        return sorted(
            period
            for period, paths in earlier.items()
            if not active_paths.issuperset(paths)
        )

    def added_since(self, earlier: PartitionFolders) -> "Version":
        """Return a snapshot of only the folders added since an earlier version."""
        old_paths = {path for paths in earlier.values() for path in paths}
        added = {
            period: [path for path in paths if path not in old_paths]
            for period, paths in self.periods.items()
        }
        return Version(self.number, self.schema, added, self.notes)


class VersionedTable:
    """A table with full and per-partition overwrites. The latest `version-<n>` manifest lists its current folders.

    If `entry` is given, a catalog view tracks the current version.
    """

    def __init__(
        self,
        folder: Folder,
        layout: PartitionLayout = PartitionLayout(),
        entry: CatalogEntry | None = None,
    ) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.layout = layout
        self.entry = entry

    def number(self) -> int:
        """Return the current version number, or 0 before the first write."""
        return max(map(int, self.folder.suffixes("version-")), default=0)

    def exists(self) -> bool:
        return self.number() > 0

    def current(self) -> Version:
        if not (number := self.number()):
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return Version(**self.folder.read_json(f"version-{number}"))

    def notes(self) -> dict:
        return self.current().notes if self.exists() else {}

    def read(
        self, periods: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot, by default the current version. Later writes do not affect the returned DataFrame.

        If `periods` is given, other partitions are pruned before file listing.
        """
        version = version or self.current()
        schema = StructType.fromJson(version.schema)
        paths = version.paths(periods)
        if not paths:
            return literal_table(self.spark, [], schema.toNullable().toDDL())
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[(self.folder / path).path for path in paths])

    def replace(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the table's data and schema with `df`, or only the partitions in `periods` if given."""
        written = self._write(df)
        if periods is not None and not written.keys() <= set(periods):
            raise ValueError(
                f"Rows for {sorted(written)} were given to replace only {sorted(periods)}"
            )
        self._switch(df.schema, written, periods, notes)

    def extend(
        self,
        df: DataFrame,
        replacing: Collection[str] | None = (),
        notes: Mapping | None = None,
    ) -> None:
        """Truncate the partitions in `replacing` (all if None) and append `df` in a single commit."""
        self._switch(df.schema, self._write(df), replacing, notes)

    def register(self) -> None:
        """Point the catalog entry at the current version.

        Uses a view, which is resolved on every read. A catalog table would be cached by other sessions.
        """
        if not self.entry:
            return
        version = self.current()
        fields = StructType.fromJson(version.schema)
        null_columns = ", ".join(
            f"NULL::{column.dataType.simpleString()} AS {quote_identifier(column.name)}"
            for column in fields
        )
        # Exclude map columns from the view: files written before the `added` map was enabled do not have it.
        columns = ", ".join(
            quote_identifier(column.name)
            for column in fields
            if column.dataType.typeName() != "map"
        )
        path_glob = quote_identifier(
            f"{self.folder.absolute_path()}/{{{','.join(version.paths())}}}"
        )
        source = (
            f"parquet.{path_glob}"
            if version.paths()
            else f"(SELECT {null_columns} WHERE false)"
        )
        properties = ", ".join(
            f"{quote_literal(name)} = {quote_literal(value)}"
            for name, value in self.entry.properties.items()
        )
        metadata_sql = f"COMMENT {quote_literal(self.entry.description)}" + (
            f" TBLPROPERTIES ({properties})" if properties else ""
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.entry.name} {metadata_sql} AS SELECT {columns} FROM {source}"
        )

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the current version, including those of failed and in-progress writes."""
        paths = set(self.current().paths())
        active_folders = {path.partition("/")[0] for path in paths}
        unused = {
            f"data-{name}" for name in self.folder.suffixes("data-")
        } - active_folders
        for name in active_folders:
            unused |= {
                f"{name}/period={period}"
                for period in (self.folder / name).suffixes("period=")
            } - paths
        return sorted((self.folder / name).path for name in unused)

    def _write(self, df: DataFrame) -> PartitionFolders:
        name = unique_name("data")
        self.layout.write(df, self.folder / name)
        return self._periods_of(name)

    def _periods_of(self, name: str) -> PartitionFolders:
        if self.layout.period:
            return {
                period: [f"{name}/period={period}"]
                for period in (self.folder / name).suffixes("period=")
            }
        return {"": [name]} if (self.folder / name).suffixes("part-") else {}

    def _switch(
        self,
        schema: StructType,
        added: PartitionFolders,
        replacing: Collection[str] | None,
        notes: Mapping | None,
    ) -> None:
        number, retained = self.number() + 1, {}
        if number > 1 and replacing is not None:
            retained = {
                period: paths
                for period, paths in self.current().periods.items()
                if period not in replacing
            }
        periods = retained | {
            period: [*retained.get(period, ()), *paths]
            for period, paths in added.items()
        }
        version = Version(number, schema.jsonValue(), periods, dict(notes or {}))
        self.folder.write_json(f"version-{number}", vars(version))
        self.register()


def create_scratch_table(
    spark: SparkSession, name: str, layout: PartitionLayout = PartitionLayout()
) -> VersionedTable:
    """Create an empty table in the session's shared scratch folder, for jobs that run without a warehouse."""
    return VersionedTable(create_scratch_folder(spark, name), layout)


class StreamTable(VersionedTable):
    """An initially empty table that appends micro-batches by ID and can also be read as a stream."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        layout: PartitionLayout = PartitionLayout(),
        entry: CatalogEntry | None = None,
    ) -> None:
        super().__init__(folder, layout, entry)
        self.schema = StructType.fromDDL(schema)
        self._batches = folder / "batches"

    def current(self) -> Version:
        stored = super().current() if self.exists() else Version(0, {}, {}, {})
        return Version(
            stored.number, self.schema.jsonValue(), stored.periods, stored.notes
        )

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return self.notes().get("batch", -1)

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        before_commit: Callable[[], None] = lambda: None,
    ) -> None:
        """Append a batch idempotently by `batch_id`. Suitable for `foreachBatch`."""
        if not self._batches.holds(str(batch_id)):
            with self._batches.staged(str(batch_id)) as staging:
                self.layout.write(df, staging)
                before_commit()
        self._adopt(batch_id)

    def remove(self, condition: str, periods: Collection[str]) -> None:
        """Delete rows matching `condition` by rewriting `periods`. Streaming readers do not see the deletes."""
        self._adopt(self.last_batch() + 1)
        if self.current().paths(periods):
            self.replace(
                self.read(periods).filter(f"({condition}) IS NOT TRUE"),
                periods,
                self.notes(),
            )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **FILE_STREAM_OPTIONS
        )
        return reader.parquet(self._batches.create().path)

    def _adopt(self, batch_id: int) -> None:
        """Commit a written batch to the table, unless it is already committed."""
        if batch_id > self.last_batch() and self._batches.holds(str(batch_id)):
            self._switch(
                self.schema,
                self._periods_of(f"batches/{batch_id}"),
                (),
                {"batch": batch_id},
            )
