"""DuckDB SQL for parsing the landing files, inferring their schema and auditing them."""

from forecourt.plans.listings_sql import COLUMNS, parse_integer, parse_date_sql

_COLUMN_NAMES = COLUMNS.replace(",", " ").split()
_HISTORY_COLUMN_NAMES = [name for name in _COLUMN_NAMES if name != "sale_date"]

_FILES = r"""
    SELECT *, records[1] AS header, records[2:] AS data,
           regexp_extract_all(file_path, '(?:^|/)sale_date=([^/]*)/', 1)[1] AS sale_date
    FROM (SELECT *, [[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                      FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
                     FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS records
          FROM landing_files)"""

_FIELD_EXPRS = ", ".join(
    (
        name
        if name == "sale_date"
        else f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    )
    for name in _COLUMN_NAMES
)

LANDED_LINES = f"""
    SELECT file_path, arrived_at, line_no, {_FIELD_EXPRS},
           [header[i] || '=' || fields[i] FOR i IN generate_series(1, len(header))
            IF fields[i] <> '' AND NOT list_contains({_COLUMN_NAMES}, header[i])] AS extra_fields
    FROM (SELECT file_path, arrived_at, sale_date, header,
                 unnest(data) AS fields, generate_subscripts(data, 1)::INTEGER AS line_no
          FROM ({_FILES}))"""

CSV_ALIGN_HEADERS = f"SELECT * EXCLUDE (arrived_at) FROM ({LANDED_LINES})"

CSV_SCHEMA_INFERENCE = rf"""
    SELECT column_name, count(DISTINCT file_path) AS nb_files, count(text) AS nb_values,
           CASE WHEN nb_values = 0 THEN 'string'
                WHEN count({parse_integer("text")}) = nb_values THEN 'int'
                WHEN bool_and(regexp_full_match(text, ' *[+-]?\d+(\.\d+)? *')) THEN 'double'
                WHEN count({parse_date_sql("text")}) = nb_values THEN 'date'
                ELSE 'string' END AS inferred_type,
           if(column_name IN ('price', 'km', 'nb_photos', 'year_immat'), 'int', inferred_type) AS final_type,
           if(final_type = 'int', nb_values - count({parse_integer("text")}), 0) AS nb_unfit
    FROM (SELECT file_path, header[i] AS column_name, nullif(unnest([line[i] FOR line IN data] || ['']), '') AS text
          FROM (SELECT file_path, header, data, generate_subscripts(header, 1) AS i FROM ({_FILES})))
    GROUP BY column_name"""

LANDING_FILE_AUDIT = f"""
    SELECT file_path,
           CASE WHEN header IS NULL THEN 'empty' WHEN header = {_HISTORY_COLUMN_NAMES} THEN 'history'
                WHEN header = {sorted(_COLUMN_NAMES)} THEN 'daily' ELSE 'other' END AS layout,
           len(data) AS nb_lines, len([1 FOR line IN data IF len(line) <> len(header)]) AS nb_ragged,
           {parse_date_sql("sale_date")} AS sale_date,
           (arrived_at::DATE - {parse_date_sql("sale_date")})::INTEGER AS delay_days,
           if(len(data) > 0, first(file_path) OVER earlier, NULL) AS copy_of
    FROM ({_FILES})
    WINDOW earlier AS (PARTITION BY content ORDER BY arrived_at, file_path
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
