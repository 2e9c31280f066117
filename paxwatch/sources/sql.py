"""DuckDB SQL for parsing delivery records and validating their headers."""

from paxwatch.functions.delimited import MISSING_TOKENS
from paxwatch.schemas import RAW_HEADERS, REQUIRED_HEADERS

_REQUIRED = str(list(REQUIRED_HEADERS))
_CELL = r'(?:"(?:[^"]|"")*"|[^;\r\n]*)'

_PARSED = f"""
SELECT file_id, file_path, delivered_at, content, coalesce(lines[1], []) AS header, lines[2:] AS records
FROM (SELECT *, list_transform(
          list_filter(regexp_extract_all(regexp_replace(content, '^' || chr(65279), ''), '{_CELL}(?:;{_CELL})*'),
                      lambda line: line <> ''),
          lambda line: list_transform(
              regexp_extract_all(';' || line, ';({_CELL})', 1),
              lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END)
      ) AS lines FROM traffic_files)"""

_CELLS = ", ".join(
    f"CASE WHEN cells[list_position(header, '{header}')] NOT IN {MISSING_TOKENS} "
    f"THEN cells[list_position(header, '{header}')] END AS {name}"
    for name, header in RAW_HEADERS.items()
)

DELIVERED_RECORDS = f"""
SELECT file_id, file_path AS source_file, {_CELLS}
FROM (SELECT file_id, file_path, header, unnest(records) AS cells FROM ({_PARSED}))"""

ACCEPTED_DELIVERIES = f"""
SELECT file_id, file_path, delivered_at FROM ({_PARSED}) WHERE list_has_all(header, {_REQUIRED})"""

HEADER_DRIFT_REPORT = f"""
SELECT file_id, file_path,
       coalesce(array_to_string([name FOR name IN {_REQUIRED} IF name NOT IN header], ','), '') AS missing_required,
       coalesce(array_to_string([name FOR name IN header IF name NOT IN {_REQUIRED}], ','), '') AS extra_columns,
       places <> list_sort(places) AS reordered, starts_with(content, chr(65279)) AS has_bom,
       len(records) AS records, len(places) = {len(REQUIRED_HEADERS)} AS accepted
FROM (SELECT *, [list_position(header, name) FOR name IN {_REQUIRED} IF name IN header] AS places FROM ({_PARSED}))"""

RAW_AND_DELIVERED_RECORDS = (
    f"SELECT * FROM traffic_raw UNION ALL BY NAME {DELIVERED_RECORDS}"
)
