"""DuckDB SQL equivalents of this package's scans, used as test references and by other queries."""

from hopstrata.feed import FEED_FIELDS

FIELDS_OF_RECORD = ", ".join(f"record ->> '{name}' AS {name}" for name in FEED_FIELDS)

_ELEMENTS = """
    CASE WHEN json_valid({text}) THEN
        CASE WHEN json_type({text}) = 'ARRAY'
              AND list_has_all(['OBJECT'], json_type({text}, '$[*]'))
        THEN json_extract({text}, '$[*]') END
    END"""

CHECKED_RESPONSES = f"""(
    SELECT *, CASE WHEN http_status = 200 THEN {_ELEMENTS.format(text="body")} END AS elements,
           elements IS NOT NULL AS good
    FROM api_responses)"""

CHECKED_FILES = (
    f"(SELECT *, {_ELEMENTS.format(text='content')} AS elements FROM bronze_files)"
)

RESPONSE_RECORDS = f"""(
    SELECT response_id, ingestion_date, page,
           generate_subscripts(elements, 1)::INTEGER AS element_no, unnest(elements) AS record
    FROM {CHECKED_RESPONSES})"""

FILE_RECORDS = (
    f"(SELECT ingestion_date, unnest(elements) AS record FROM {CHECKED_FILES})"
)

PARSED_LINES = f"""(
    SELECT *, {FIELDS_OF_RECORD}
    FROM (SELECT DISTINCT * REPLACE (CASE WHEN json_valid(record) THEN record END AS record)
          FROM bronze_lines))"""

VALID_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE id IS NOT NULL)"

_FIELDS_BY_HEADER = ", ".join(
    f"nullif(cells[list_position(header, '{name}')], '') AS {name}"
    for name in FEED_FIELDS
)

CSV_ROWS = rf"""(
    WITH files AS (
        SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '("[^"]*"|[^"\r\n])+') AS lines
        FROM csv_files
    ), split AS (
        SELECT file_id, ingestion_date, [
            [replace(regexp_replace(cell, '(?s)^"(.*)"$', '\1'), '""', '"')
             FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)]
            FOR line IN lines] AS lines
        FROM files
    )
    SELECT file_id, ingestion_date, {_FIELDS_BY_HEADER}
    FROM (SELECT *, lines[1] AS header, unnest(lines[2:]) AS cells FROM split)
    WHERE len(cells) = len(header))"""

REST_PAGE_SCAN = (
    f"SELECT response_id, page, element_no, {FIELDS_OF_RECORD} FROM {RESPONSE_RECORDS}"
)
