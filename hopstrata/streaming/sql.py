"""DuckDB reference queries that the tests use to verify the output of the streaming jobs."""

from hopstrata.feed import FEED_FIELDS
from hopstrata.operators.sql import (
    COUNT_BY_CITY,
    DAY_TOTAL,
    EMPTY_LOCATION_TO_NULL,
    KEPT,
)
from hopstrata.sources.sql import CHECKED_FILES, PARSED_LINES, VALID_LINES

LINES_IN_SILVER = f"""
SELECT line_id, make_timestamp(epoch_us(landed_at))::DATE AS ingestion_date, fetched_at, {KEPT}
FROM (SELECT * {EMPTY_LOCATION_TO_NULL} FROM {PARSED_LINES})
WHERE list_has_any(json_keys(record), {list(FEED_FIELDS)})"""

LATEST_RECORDS = f"""
SELECT {KEPT}, line_id, fetched_at FROM {VALID_LINES}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, line_id DESC) = 1"""

NEW_LISTINGS = f"""
SELECT id, line_id, landed_at, name, brewery_type, country, state, city
FROM {VALID_LINES} ANTI JOIN brewery_snapshots USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, line_id) = 1"""

TYPE_CHANGES = f"""
SELECT line_id, id, fetched_at, lag(brewery_type) OVER w AS old_type, brewery_type AS new_type
FROM {VALID_LINES}
WINDOW w AS (PARTITION BY id ORDER BY fetched_at, line_id)
QUALIFY row_number() OVER w > 1 AND old_type IS DISTINCT FROM new_type"""

LIVE_REPORTS = f"""
WITH listed AS (
    SELECT id, country, state, city, brewery_type, fetched_at, NULL::BIGINT AS line_id
    FROM brewery_snapshots
    WHERE id IS NOT NULL AND ingestion_date = (SELECT max(ingestion_date) FROM brewery_snapshots)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
), newest AS (
    SELECT * {EMPTY_LOCATION_TO_NULL}
    FROM (SELECT * FROM listed UNION ALL
          SELECT id, country, state, city, brewery_type, fetched_at, line_id FROM {VALID_LINES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, line_id DESC) = 1
), counts AS (
    SELECT CASE grouping(state, city, brewery_type) WHEN 6 THEN 'by_type' WHEN 1 THEN 'by_city'
                WHEN 3 THEN 'by_state' ELSE 'by_state_type' END AS report,
           country, state, city, brewery_type, count(*) AS n
    FROM newest
    GROUP BY GROUPING SETS (
        (brewery_type), (country, state, city), (country, state), (country, state, brewery_type)))
SELECT *, if(report <> 'by_state_type', n / sum(n) OVER (PARTITION BY report) * 100, NULL) AS pct
FROM counts"""

CITY_REPORT = f"SELECT *, n / {DAY_TOTAL} * 100 AS pct FROM ({COUNT_BY_CITY})"

ERROR_WINDOWS = """
SELECT to_timestamp(opens) AS window_start, to_timestamp(opens + 600) AS window_end,
       count(*) AS requests, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       avg(elapsed_ms) AS mean_ms, failures * 5 >= requests AS alert
FROM (SELECT *, (floor(epoch(requested_at) / 300) - unnest([0, 1])) * 300 AS opens
      FROM api_responses)
GROUP BY opens"""

FILE_STATUS = f"""
SELECT ingestion_date, count(*) AS files, sum(strlen(content))::BIGINT AS total_bytes,
       count(*) - count(elements) AS broken_files,
       count(*) FILTER (len(elements) = 0) AS empty_files,
       coalesce(sum(len(elements)), 0)::BIGINT AS records,
       count(*) - count(DISTINCT content) AS repeated_files
FROM {CHECKED_FILES} GROUP BY ALL"""
