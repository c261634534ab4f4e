"""Attach each CSV file's header metadata to its lines, in a single scan and without a shuffle.

A task reads a split sequentially, so the first line of a file's first split is the header. For later
splits of a large file, the task reads the header from the start of the file using Arrow's file system API.
"""

from collections.abc import Callable, Iterator, Mapping
from io import BufferedReader
from itertools import pairwise
from typing import Any
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.functions.csv import parse_header
from forecourt.session import add_package_to_worker_path

# Takes a file's decoded URI and header names, and returns the values to attach to its lines, keyed by column.
FileMetadataExtractor = Callable[[str, list[str]], Mapping[str, Any]]


def _read_first_line(uri: str) -> tuple[int, bytes]:
    """Return the byte offset and content of a file's first non-empty line."""
    file_system, path = fs.FileSystem.from_uri(
        quote(uri, safe="/:@%").replace("s3a://", "s3://", 1)
    )
    offset = 0
    with file_system.open_input_stream(path) as stream:
        for raw_line in BufferedReader(stream):
            line = raw_line.removesuffix(b"\n").removesuffix(b"\r")
            if line := line if offset else line.removeprefix(b"\xef\xbb\xbf"):
                return offset, line
            offset += len(raw_line)
    raise OSError(f"{uri} was emptied while it was being read")


def _iter_split_ranges(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[str, int], int, int]]:
    """Yield each file split in the batch with the start and end indices of its rows."""
    change_masks = [
        pc.not_equal(batch[name][1:], batch[name][:-1])
        for name in ("uri", "split_start")
    ]
    for start, end in pairwise(
        [
            0,
            *(pc.indices_nonzero(pc.or_(*change_masks)).to_numpy() + 1).tolist(),
            len(batch),
        ]
    ):
        yield (
            batch["uri"][start].as_py(),
            batch["split_start"][start].as_py(),
        ), start, end


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan with their source file URI and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def with_file_columns(
    lines_df: DataFrame, columns_ddl: str, extract_metadata: FileMetadataExtractor
) -> DataFrame:
    """Return each non-empty `line` with an `is_header` flag and its file's metadata.

    `columns_ddl` declares the metadata columns, and `extract_metadata` computes their values for a file.
    """
    file_schema = to_arrow_schema(StructType.fromDDL(columns_ddl))

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split, metadata = None, {}
        for batch in batches:
            metadata_rows = []
            line_counts = []
            is_header = np.zeros(len(batch), bool)
            for split, start, end in _iter_split_ranges(batch):
                if split != current_split:
                    uri, split_start = current_split = split
                    offset, header = (
                        _read_first_line(uri)
                        if split_start
                        else (1, bytes(batch["line"][start].as_buffer()))
                    )
                    # A split contains the lines that begin after its first byte.
                    is_header[start] = offset > split_start
                    metadata = extract_metadata(
                        unquote(uri), parse_header(header.decode(errors="replace"))
                    )
                metadata_rows.append(metadata)
                line_counts.append(end - start)
            metadata_batch = pa.RecordBatch.from_pylist(
                metadata_rows, file_schema
            ).take(np.repeat(range(len(line_counts)), line_counts))
            yield metadata_batch.append_column("line", batch["line"]).append_column(
                "is_header", pa.array(is_header)
            )

    add_package_to_worker_path(lines_df.sparkSession)
    return lines_df.where("line != ''").mapInArrow(
        annotate_batches, f"{columns_ddl}, line string, is_header boolean"
    )
