"""Parse landed CSV files archived as table rows, each with its `file_path` and full `content`.

The parsing rules are the same as for files in a landing folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.csv import split_fields
from forecourt.sources.landing import (
    PARTITION_DATE_EXPR,
    header_positions_expr,
    with_listing_columns,
)

_LINES_PER_CHUNK = 1000
_BYTE_ORDER_MARK = "'\N{BYTE ORDER MARK}'"


def parse_file_lines(files_df: DataFrame) -> DataFrame:
    """Return each data line with its 1-based `line_no` and `fields`, plus a line 0 with null `fields` per file.

    Each row includes its file's other columns, the `header` (null for an empty file), the `positions`
    of the listing columns in the header and the folder's `sale_date` as a string. Files are chunked and
    repartitioned before fields are split, so that even a single large file is parsed in parallel.
    """
    passthrough_cols = [name for name in files_df.columns if name != "content"]
    content_expr = (
        f"if(startswith(content, {_BYTE_ORDER_MARK}), substring(content, 2), content)"
    )
    chunk_expr = f"slice(lines, start + 1, {_LINES_PER_CHUNK})"
    chunks_df = (
        files_df.selectExpr(
            *passthrough_cols,
            rf"array_remove(split(replace({content_expr}, '\r\n', '\n'), '\n'), '') AS lines",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(lines) - 1, 0), {_LINES_PER_CHUNK})) AS start",
        )
        .selectExpr(
            *passthrough_cols,
            "start",
            "get(lines, 0) AS header",
            f"{chunk_expr} AS lines",
        )
        .repartition("file_path", "start")
        .withColumns(
            {
                "header": F.expr(split_fields("header")),
                "sale_date": F.expr(PARTITION_DATE_EXPR),
            }
        )
        .withColumn("positions", F.expr(header_positions_expr()))
    )
    return (
        chunks_df.selectExpr("*", "posexplode_outer(lines) AS (index, line)")
        .withColumn("line_no", F.expr("start + coalesce(index, 0)"))
        .withColumn("fields", F.expr(f"if(line_no > 0, {split_fields('line')}, NULL)"))
        .drop("start", "lines", "index", "line")
    )


def parse_file_listings(files_df: DataFrame) -> DataFrame:
    """Return the data lines from `parse_file_lines` with the listing columns added as strings."""
    return with_listing_columns(parse_file_lines(files_df).filter("line_no > 0"))
