"""Header alignment, schema inference and auditing for the dealers' landing files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.domain import INTEGER_COLUMNS, LISTING_COLUMNS
from forecourt.functions.csv import field_at
from forecourt.functions.parsing import PARSERS
from forecourt.functions.sql_text import in_predicate, quote_literal
from forecourt.operators.aggregates import summarize
from forecourt.operators.keyed import first_per_key
from forecourt.plans.listings import with_sale_date
from forecourt.session import materialize
from forecourt.sources.archive import parse_file_lines, parse_file_listings
from forecourt.sources.landing import DAILY_COLUMNS, HISTORY_COLUMNS
from forecourt.sources.stored import create_scratch_table
from forecourt.sources.tables import read_table

TYPE_HINTS = dict.fromkeys(INTEGER_COLUMNS, "int")


def align_listings(files: DataFrame) -> DataFrame:
    """Align data lines to the listing columns as strings, keeping new columns as `name=value` in `extra_fields`."""
    extra = f"if({in_predicate('name', LISTING_COLUMNS)}, NULL, concat(name, '=', {field_at('fields', 'i')}))"
    extras = f"array_compact(transform(header, (name, i) -> {extra}))"
    return parse_file_listings(files).selectExpr(
        "file_path", "line_no", *LISTING_COLUMNS, f"{extras} AS extra_fields"
    )


def infer_schema(lines: DataFrame, hints: Mapping[str, str] = TYPE_HINTS) -> DataFrame:
    """Infer each column's narrowest type, apply `hints`, and count the values that do not parse as the final type.

    `lines` must contain each line's `header` and `fields`, plus one row per file with null `fields`.
    """
    if unknown_types := set(hints.values()) - PARSERS.keys():
        raise ValueError(
            f"Hints must be among {list(PARSERS)}, not {sorted(unknown_types)}"
        )
    cells = (
        lines.selectExpr(
            "header", "fields", "posexplode_outer(header) AS (position, column_name)"
        )
        .filter("position IS NOT NULL")
        .selectExpr(
            "column_name",
            "fields IS NULL AND array_position(header, column_name) = position + 1 AS is_heading",
            f"{field_at('fields', 'position')} AS text",
        )
        .withColumns({f"as_{dtype}": parse("text") for dtype, parse in PARSERS.items()})
    )
    count_exprs = {f"nb_{dtype}": f"count(as_{dtype})" for dtype in PARSERS}
    counts = summarize(
        cells, ["column_name"], nb_files="count_if(is_heading)", **count_exprs
    )

    type_cases = " ".join(f"WHEN nb_{dtype} THEN '{dtype}'" for dtype in PARSERS)
    hint_exprs = [
        f"if(column_name = {quote_literal(name)}, '{dtype}', NULL)"
        for name, dtype in hints.items()
    ]
    parsed_count_cases = " ".join(
        f"WHEN '{dtype}' THEN nb_{dtype}" for dtype in PARSERS
    )
    return counts.selectExpr(
        "column_name",
        "nb_files",
        "nb_string AS nb_values",
        f"CASE nb_string WHEN 0 THEN 'string' {type_cases} END AS inferred_type",
        f"coalesce({', '.join([*hint_exprs, 'inferred_type'])}) AS final_type",
        f"nb_string - CASE final_type {parsed_count_cases} END AS nb_unfit",
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's layout, total and ragged line counts, arrival delay, and any earlier file it duplicates."""

    def has_header(columns: tuple[str, ...]) -> str:
        return f"header = array({', '.join(map(quote_literal, columns))})"

    layout = f"""CASE WHEN header IS NULL THEN 'empty' WHEN {has_header(HISTORY_COLUMNS)} THEN 'history'
                      WHEN {has_header(DAILY_COLUMNS)} THEN 'daily' ELSE 'other' END"""
    lines = parse_file_lines(
        files.withColumn("digest", F.sha2("content", 256))
    ).withColumn("layout", F.expr(layout))
    file_stats = materialize(
        summarize(
            lines,
            ["file_path", "arrived_at", "digest", "sale_date", "layout"],
            nb_lines="count_if(line_no > 0)",
            nb_ragged="count_if(line_no > 0 AND size(fields) != size(header))",
        )
    )
    earliest = first_per_key(
        file_stats.filter("nb_lines > 0"), ["digest"], ["arrived_at", "file_path"]
    )
    originals = materialize(earliest.selectExpr("digest", "file_path AS original"))
    return (
        with_sale_date(file_stats)
        .join(originals, "digest", "left")
        .selectExpr(
            "file_path",
            "layout",
            "nb_lines",
            "nb_ragged",
            "sale_date",
            "datediff(date(arrived_at), sale_date) AS delay_days",
            "nullif(original, file_path) AS copy_of",
        )
    )


def csv_align_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all landing files into one table of raw strings, aligning columns by header name."""
    return align_listings(read_table(spark, data_dir, "landing_files"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single schema across all landing files and write it to a table for later loads."""
    table = create_scratch_table(spark, "landing_schema")
    table.replace(
        infer_schema(parse_file_lines(read_table(spark, data_dir, "landing_files")))
    )
    return table.read()


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all landing files, flagging duplicate deliveries that would cause double counting."""
    return audit_files(read_table(spark, data_dir, "landing_files"))
