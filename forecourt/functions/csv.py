"""Parse CSV lines whose schema is not known in advance.

Spark's CSV reader applies one schema to all files by position, so it silently swaps
`km` and `price` when a file orders them differently. These expressions split a line into an
array instead, to be matched against its own file's header. All except `parse_header` take and return SQL.
"""

import re

# Matches a comma followed by a field, either double-quoted (with inner quotes doubled) or unquoted.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_UNQUOTE_LAMBDA = """_field -> if(_field LIKE '"%"', replace(substring(_field, 2, length(_field) - 2), '""', '"'), _field)"""


def split_fields(line: str) -> str:
    """Split a line into unquoted fields. Most lines have no quotes and use a plain split as a fast path."""
    quoted_fields = f"transform(regexp_extract_all(concat(',', {line}), r'{_FIELD_PATTERN}'), {_UNQUOTE_LAMBDA})"
    return f"""if(contains({line}, '"'), {quoted_fields}, split({line}, ',', -1))"""


def field_at(fields: str, index: str) -> str:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return f"nullif(get({fields}, {index}), '')"


def parse_header(line: str) -> list[str]:
    """Parse a header line into column names. Python equivalent of `split_fields`."""
    fields = re.findall(_FIELD_PATTERN.replace(r"\z", r"\Z"), f",{line}")
    return [
        (
            name[1:-1].replace('""', '"')
            if len(name) > 1 and name[0] == name[-1] == '"'
            else name
        )
        for name in fields
    ]


def has_line_break(text: str) -> str:
    return rf"contains({text}, '\n') OR contains({text}, '\r')"


def escape_line_breaks(text: str) -> str:
    """Percent-encode line breaks and percent signs.

    Keeping multiline fields out of landed files lets Spark split a large file across tasks.
    """
    return rf"replace(replace(replace({text}, '%', '%25'), '\n', '%0A'), '\r', '%0D')"


def unescape_line_breaks(text: str) -> str:
    return rf"replace(replace(replace({text}, '%0D', '\r'), '%0A', '\n'), '%25', '%')"
