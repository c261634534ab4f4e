"""Strict parsers for exported string columns. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(name: str) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign and surrounding spaces.

    A plain cast would also accept leading or trailing tabs and control characters. Values that start and
    end with a digit have none, so nearly all rows skip the much slower regular expression.
    """
    return F.expr(
        f"""CASE WHEN ({name} BETWEEN '0' AND ':' AND substring({name}, -1) BETWEEN '0' AND '9')
                      OR {name} RLIKE r'{INTEGER_PATTERN}'
                 THEN try_cast({name} AS int) END"""
    )


def parse_date(name: str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{DATE_PATTERN}' THEN try_cast({name} AS date) END"
    )


def parse_number(name: str) -> Column:
    """Parse a number of any length, with an optional fractional part, as a double."""
    return F.expr(f"CASE WHEN {name} RLIKE r'{NUMBER_PATTERN}' THEN double({name}) END")


# Parsers keyed by output type, narrowest first.
PARSERS = {
    "int": parse_integer,
    "double": parse_number,
    "date": parse_date,
    "string": F.expr,
}
