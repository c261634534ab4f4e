"""The landing folder: headered CSV files under `sales/sale_date=<date>/`, in any column order.

A file's first non-empty line is its header. Fields go to columns by exact name; empty fields,
absent columns and missing trailing fields are null. The sale date always comes from the folder.

Delivered text is never altered. An export puts the rare rows with a line break in files of their own,
named `escaped-part-*`, and only those are percent-encoded.

Landed files may be a dealer's only copy, so an export never deletes them. What it replaces is
kept under `_replaced-<id>/`, where no load looks.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.domain import LISTING_COLUMNS, listing_schema
from forecourt.functions.csv import (
    escape_line_breaks,
    field_at,
    has_line_break,
    split_fields,
    unescape_line_breaks,
)
from forecourt.functions.sql_text import quote_literal
from forecourt.session import session_settings
from forecourt.sources.folders import Folder, unique_name
from forecourt.sources.headers import with_split_metadata, with_file_columns
from forecourt.sources.tables import FILE_STREAM_OPTIONS

# Column orders for the history and daily exports.
HISTORY_COLUMNS = tuple(name for name in LISTING_COLUMNS if name != "sale_date")
DAILY_COLUMNS = tuple(sorted(LISTING_COLUMNS))
UNKNOWN_DATE = "unknown"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}
# Each task keeps one writer open per date partition. Spark falls back to sorting only above this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_DATE_PARTITION_PATTERN = "(?:^|/)sale_date=([^/]*)/"
PARTITION_DATE_EXPR = f"if(file_path RLIKE '{_DATE_PARTITION_PATTERN}', regexp_extract(file_path, '{_DATE_PARTITION_PATTERN}'), NULL)"
ADDED_COLUMN_DDL = "added map<string,string>"

_ESCAPED_FILE_PREFIX = "escaped-part-"
# Spark treats these names as hidden, so such files are read from a visible copy in the same folder.
_HIDDEN_NAME_PATTERN = r"\.|_[^=]*$"
_VISIBLE_COPY_PREFIX = "copy-of="
_REPLACING = "_replacing-days-"
_REPLACED = "_replaced-days-"


def header_positions_expr() -> str:
    """Return SQL for the zero-based positions of the listing columns in a `header` array, with -1 if missing."""
    positions = [
        f"int(array_position(header, {quote_literal(name)})) - 1"
        for name in HISTORY_COLUMNS
    ]
    return f"array({', '.join(positions)})"


def with_listing_columns(lines: DataFrame) -> DataFrame:
    """Add the 14 listing columns as strings, using each line's `fields` and header `positions`."""
    columns = [
        field_at("fields", f"positions[{index}]") + f" AS {name}"
        for index, name in enumerate(HISTORY_COLUMNS)
    ]
    return lines.selectExpr("*", *columns)


def _extract_file_metadata(root_depth: int, uri: str, header: list[str]) -> dict:
    *folders, name = re.sub("^[^/]*(//[^/]*)?/", "", uri).split("/")[root_depth:]
    path = "/".join(
        [
            *folders,
            re.sub(f"^{_VISIBLE_COPY_PREFIX}(?={_HIDDEN_NAME_PATTERN})", "", name),
        ]
    )
    first_positions = {
        column: position for position, column in reversed(list(enumerate(header)))
    }
    return {
        "file_path": path,
        "sale_date": next(iter(re.findall(_DATE_PARTITION_PATTERN, path)), None),
        "is_escaped": name.startswith(_ESCAPED_FILE_PREFIX),
        "header": header,
        "positions": [first_positions.get(column, -1) for column in HISTORY_COLUMNS],
        "added": sorted(
            item
            for item in first_positions.items()
            if item[0] not in ("", *LISTING_COLUMNS)
        ),
    }


class LandingFolder:
    """Reads and writes landing files. Extra columns are ignored unless `keep_added` collects them in an `added` map."""

    def __init__(self, folder: Folder, keep_added: bool = False) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.sales = folder / "sales"
        self.keep_added = keep_added

    def days(self) -> list[date]:
        """Return the dates of all partitions, including empty ones."""
        self.finish_replacements()
        return _list_partition_dates(self.sales)

    def replace_all(
        self, listings: DataFrame, compressed: bool = False, in_place: bool = False
    ) -> int:
        """Overwrite `sales/` with the listings and return the row count. Null dates share one partition.

        With `compressed`, files are written as `*.csv.gz`, which all read methods handle transparently.
        With `in_place`, rows are not shuffled by date first: each task writes its own files.
        """
        self.finish_replacements()
        with self.folder.staged("sales") as staging:
            row_count = _write_by_day(listings, staging, compressed, in_place)
            if self.folder.holds("sales"):
                self.folder.rename("sales", unique_name("_replaced"))
        return row_count

    def replace_days(self, listings: DataFrame) -> list[date]:
        """Overwrite or add the date partitions in `listings` and return their dates. Other partitions are unchanged.

        All new partitions are staged before any is moved into place. The replacement is then committed:
        if it is interrupted, the next operation on the folder completes it.
        """
        self.finish_replacements()
        with self.folder.staged(unique_name(_REPLACING.rstrip("-"))) as staging:
            _write_by_day(
                listings.filter("sale_date IS NOT NULL"), staging / "incoming"
            )
            days = _list_partition_dates(staging / "incoming")
            staging.write_json("days.json", list(map(str, days)))
        self.finish_replacements()
        return days

    def finish_replacements(self) -> None:
        """Complete pending replacements by moving their staged partitions into place."""
        for replacement_id in self.folder.suffixes(_REPLACING):
            pending_dir = _REPLACING + replacement_id
            for name in (
                f"sale_date={day}"
                for day in _list_partition_dates(self.folder / pending_dir / "incoming")
            ):
                if self.sales.create().holds(name):
                    self.folder.rename(
                        f"sales/{name}", f"{pending_dir}/{unique_name(name)}"
                    )
                self.folder.rename(f"{pending_dir}/incoming/{name}", f"sales/{name}")
            self.folder.rename(pending_dir, _REPLACED + replacement_id)

    def replacements(self, known: Iterable[str]) -> dict[str, list[str]]:
        """Map each replacement ID not in `known` to its dates. Loaders must delete their older rows for those dates."""
        self.finish_replacements()
        new_ids = set(self.folder.suffixes(_REPLACED)).difference(known)
        return {
            new_id: (self.folder / (_REPLACED + new_id)).read_json("days.json")
            for new_id in new_ids
        }

    def add_day(self, listings: DataFrame, day: date) -> None:
        """Atomically write a new date partition in the daily layout, so streams never load a partial day."""
        with self.sales.staged(f"sale_date={day}") as staging:
            _write(_cast_to_string(listings, DAILY_COLUMNS), staging)

    def read_history(self) -> DataFrame:
        """Read listings as strings with Spark's CSV reader. Fails unless every file has the history layout."""
        reader = self.spark.read.schema(listing_schema()).options(
            **_CSV_OPTIONS, enforceSchema=False
        )
        self._expose_files()
        with self.small_file_settings():
            df = reader.csv(self.sales.create().path)
        flagged_df = df.withColumn(
            "is_escaped", F.col("_metadata.file_name").startswith(_ESCAPED_FILE_PREFIX)
        )
        return flagged_df.selectExpr(
            *[f"{_unescape_expr(name)} AS {name}" for name in LISTING_COLUMNS]
        )

    def read(self) -> DataFrame:
        """Read `file_path` and the listing columns of every data line as strings, regardless of column order."""
        return self.align(self._lines())

    def read_fields(self) -> DataFrame:
        """Return the `header` and `fields` of every line. `fields` is null for header lines."""
        lines = with_file_columns(
            self._lines(), "header array<string>, is_escaped boolean", self._describer()
        )
        return lines.selectExpr(
            "header",
            f"if(is_header, NULL, {split_fields(_unescape_expr('line'))}) AS fields",
        )

    def stream_lines(self) -> DataFrame:
        """Stream the lines of new files. Use `align` to parse each micro-batch into listings."""
        self._expose_files()
        reader = self.spark.readStream.options(**_TEXT_OPTIONS, **FILE_STREAM_OPTIONS)
        return with_split_metadata(reader.text(self.folder.create().path))

    def align(self, lines: DataFrame) -> DataFrame:
        """Map the fields of each line to columns using its file's header."""
        file_schema = "file_path string, sale_date string, is_escaped boolean, positions array<int>, added map<string,int>"
        parsed_df = (
            with_file_columns(lines, file_schema, self._describer())
            .filter("NOT is_header")
            .withColumn("line", F.expr(_unescape_expr("line")))
            .withColumn("fields", F.expr(split_fields("line")))
        )
        added_expr = (
            f"transform_values(added, (name, place) -> {field_at('fields', 'place')})"
        )
        extra_columns = (
            [f"map_filter({added_expr}, (name, text) -> text IS NOT NULL) AS added"]
            if self.keep_added
            else []
        )
        return with_listing_columns(parsed_df).selectExpr(
            "file_path", *LISTING_COLUMNS, *extra_columns
        )

    @contextmanager
    def small_file_settings(self) -> Iterator[None]:
        """Tune the session for many small files. By default Spark lists one per task and reads at most 32 per task."""
        cores = self.spark.sparkContext.defaultParallelism
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
        }
        with session_settings(self.spark, settings):
            yield

    def _describer(self) -> partial:
        return partial(_extract_file_metadata, self.folder.depth())

    def _lines(self) -> DataFrame:
        self._expose_files()
        with self.small_file_settings():
            return with_split_metadata(
                self.spark.read.options(**_TEXT_OPTIONS).text(self.folder.create().path)
            )

    def _expose_files(self) -> None:
        """Copy hidden CSV files to names Spark will list. Raises OSError with the file path if a copy fails."""
        self.finish_replacements()
        for path in self.sales.files_like("sale_date=*/[_.]*.csv"):
            day, name = path.split("/")
            if re.match(_HIDDEN_NAME_PATTERN, name) and not (self.sales / day).holds(
                _VISIBLE_COPY_PREFIX + name
            ):
                try:
                    (self.sales / day).copy(name, _VISIBLE_COPY_PREFIX + name)
                except Py4JJavaError as error:
                    raise OSError(
                        f"The landed file {self.sales.path}/{path} cannot be loaded"
                    ) from error


def _unescape_expr(expr: str) -> str:
    return f"if(is_escaped, {unescape_line_breaks(expr)}, {expr})"


def _cast_to_string(listings: DataFrame, columns: Iterable[str]) -> DataFrame:
    return listings.selectExpr(*[f"string({name}) AS {name}" for name in columns])


def _write(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    compressed: bool = False,
    in_place: bool = False,
) -> int:
    """Write string columns as CSV and return the row count. A second pass runs only for rows with line breaks."""

    def write_csv(output_df: DataFrame, target: Folder) -> None:
        options = _CSV_OPTIONS | (_GZIP_OPTIONS if compressed else {})
        with session_settings(output_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            output_df.write.partitionBy(*partition_by).options(**options).csv(
                target.path
            )

    line_break_expr = has_line_break(f"concat_ws('', {', '.join(df.columns)})")
    observation = Observation()
    flagged_df = (df if in_place else df.hint("rebalance", *partition_by)).withColumn(
        "_broken", F.expr(line_break_expr)
    )
    flagged_df = flagged_df.observe(
        observation,
        F.expr("count(*) AS nb_rows"),
        F.expr("count_if(_broken) AS nb_broken"),
    )
    write_csv(flagged_df.filter("NOT _broken").drop("_broken"), folder)
    if observation.get["nb_broken"]:
        escaped_df = df.filter(line_break_expr).selectExpr(
            *[f"{escape_line_breaks(name)} AS {name}" for name in df.columns]
        )
        write_csv(escaped_df.hint("rebalance", *partition_by), folder / "_escaped")
        for path in (folder / "_escaped").files_like(
            "*/" * len(partition_by) + "part-*"
        ):
            (folder / path.rpartition("/")[0]).create()
            folder.rename(
                f"_escaped/{path}", path.replace("part-", _ESCAPED_FILE_PREFIX, 1)
            )
    return observation.get["nb_rows"]


def _write_by_day(
    listings: DataFrame,
    folder: Folder,
    compressed: bool = False,
    in_place: bool = False,
) -> int:
    """Write one file per day, or several for large days and `in_place` writes, and return the row count."""
    df = _cast_to_string(listings, LISTING_COLUMNS).fillna({"sale_date": UNKNOWN_DATE})
    return _write(df, folder, ["sale_date"], compressed, in_place)


def _list_partition_dates(sales: Folder) -> list[date]:
    days = []
    for name in sales.suffixes("sale_date="):
        with suppress(ValueError):
            if (day := date.fromisoformat(name)).isoformat() == name:
                days.append(day)
    return days
