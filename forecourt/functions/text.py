"""Text normalization for matching names regardless of case, accents and surrounding spaces."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: str) -> str:
    """Normalize a Python string the same way as `match_key`."""
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.category(char).startswith("M")
    )
    return "".join(base_chars).lower().strip(" ")


def match_key(text_col: str) -> Column:
    """Build a match key: apply NFD normalization, strip combining marks, lowercase and trim.

    Spark has no Unicode normalization, so that step runs in an Arrow UDF. Apply it to distinct values.
    """

    @F.arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return F.trim(F.lower(F.regexp_replace(decompose(text_col), r"\p{M}", "")))
