"""DuckDB SQL reference implementations of this package's queries, used by the tests."""

from hopstrata.feed import FEED_FIELDS
from hopstrata.operators.sql import (
    COUNT_BY_CITY,
    COUNT_BY_STATE,
    COUNT_BY_STATE_TYPE,
    COUNT_BY_TYPE,
    DAY_TOTAL,
    EMPTY_LOCATION_TO_NULL,
    KEPT,
    SILVER,
)
from hopstrata.sources.sql import (
    CHECKED_FILES,
    CHECKED_RESPONSES,
    CSV_ROWS,
    FIELDS_OF_RECORD,
    FILE_RECORDS,
)

_HAS_ALL_FIELDS = f"list_has_all(flatten(list(json_keys(record))), {list(FEED_FIELDS)})"

_WITH_BRONZE = f"""
WITH checked AS {CHECKED_RESPONSES},
feed_pages AS (
    SELECT ingestion_date, run_no, page, min(response_id) FILTER (good) AS response_id
    FROM checked GROUP BY ALL
), landed AS (
    SELECT ingestion_date, min(run_no) AS run_no
    FROM (SELECT ingestion_date, run_no FROM feed_pages GROUP BY ALL
          HAVING count(response_id) = count(*))
    GROUP BY ALL
), bronze AS (
    SELECT ingestion_date, unnest(elements) AS record FROM checked
    WHERE response_id IN (SELECT response_id FROM feed_pages NATURAL JOIN landed)
)"""

_SILVER_OF_BRONZE = f"""(
    SELECT * {EMPTY_LOCATION_TO_NULL} FROM (SELECT ingestion_date, {FIELDS_OF_RECORD} FROM bronze)
    WHERE ingestion_date IN (
        SELECT ingestion_date FROM bronze GROUP BY 1 HAVING {_HAS_ALL_FIELDS}))"""

_FOUR_REPORTS = """
SELECT ingestion_date, report, country, state, city, brewery_type, n,
       CASE WHEN report <> 'by_state_type'
            THEN n / sum(n) OVER (PARTITION BY ingestion_date, report) * 100 END AS pct
FROM (
    SELECT ingestion_date, country, state, city, brewery_type, count(*) AS n,
           CASE grouping(state, city, brewery_type) WHEN 6 THEN 'by_type' WHEN 1 THEN 'by_city'
                WHEN 3 THEN 'by_state' ELSE 'by_state_type' END AS report
    FROM {silver}
    GROUP BY ingestion_date, GROUPING SETS (
        (brewery_type), (country, state, city), (country, state),
        (country, state, brewery_type)))"""

_RANKED_SHARES = f"""
SELECT *, n / {DAY_TOTAL} * 100 AS pct,
       row_number() OVER (PARTITION BY ingestion_date ORDER BY n DESC, {{keys}}) AS row_no
FROM ({{counts}})"""

INGEST_BRONZE = f"""{_WITH_BRONZE}
SELECT ingestion_date, record ->> 'id' AS id, record ->> 'phone' AS phone,
       len(json_keys(record))::INTEGER AS field_count, record::VARCHAR AS record
FROM bronze"""

INGEST_CSV_FILES = f"SELECT * FROM {CSV_ROWS}"

BUILD_SILVER = f"""
WITH bronze AS (
    SELECT * FROM {FILE_RECORDS}
    WHERE ingestion_date NOT IN (SELECT ingestion_date FROM {CHECKED_FILES} WHERE elements IS NULL))
SELECT {KEPT}, ingestion_date FROM {_SILVER_OF_BRONZE}"""

SILVER_EXTRA_FIELDS = f"""
SELECT ingestion_date, record ->> 'id' AS id, field,
       CASE WHEN kind NOT IN ('ARRAY', 'OBJECT') THEN record ->> field END AS scalar_value,
       CASE WHEN kind IN ('ARRAY', 'OBJECT') THEN record ->> field END AS nested_json
FROM (SELECT *, json_type(record -> field) AS kind
      FROM (SELECT *, unnest(json_keys(record)) AS field FROM {FILE_RECORDS}))
WHERE field NOT IN {FEED_FIELDS} AND kind <> 'NULL'"""

REPORT_BY_TYPE = _RANKED_SHARES.format(counts=COUNT_BY_TYPE, keys="brewery_type")

REPORT_BY_CITY = _RANKED_SHARES.format(
    counts=COUNT_BY_CITY, keys="country, state, city"
)

REPORT_BY_STATE = _RANKED_SHARES.format(counts=COUNT_BY_STATE, keys="country, state")

REPORT_BY_POSTAL_CODE = _RANKED_SHARES.format(
    counts=f"SELECT ingestion_date, country, postal_code, count(*) AS n FROM {SILVER} GROUP BY ALL",
    keys="country, postal_code",
)

REPORT_BY_STATE_TYPE = f"""
SELECT *,
    row_number() OVER (PARTITION BY ingestion_date ORDER BY state, country, brewery_type) AS row_no
FROM ({COUNT_BY_STATE_TYPE})"""

BACKFILL_GOLD_REPORTS = _FOUR_REPORTS.format(silver=SILVER)

FULL_REFRESH = _WITH_BRONZE + _FOUR_REPORTS.format(silver=_SILVER_OF_BRONZE)

REPORTS_OF_DELIVERED_FILES = f"""
WITH bronze AS (
    SELECT * FROM (SELECT * FROM {FILE_RECORDS}
                   UNION ALL SELECT ingestion_date, to_json(csv_row) FROM {CSV_ROWS} csv_row)
    WHERE ingestion_date NOT IN (SELECT ingestion_date FROM {CHECKED_FILES} WHERE elements IS NULL))
{_FOUR_REPORTS.format(silver=_SILVER_OF_BRONZE)}"""

SAME_DAY_RERUN = f"""{_WITH_BRONZE},
stored AS (
    SELECT ingestion_date, run_no, count(record) AS records,
           coalesce({_HAS_ALL_FIELDS}, false) AS complete
    FROM landed LEFT JOIN bronze USING (ingestion_date) GROUP BY ALL)
SELECT r.ingestion_date, r.run_no,
       CASE WHEN s.run_no IS NULL THEN 'failed' WHEN s.run_no = r.run_no THEN 'written'
            ELSE 'skipped' END AS bronze,
       CASE WHEN s.run_no IS NULL THEN 'not_run' WHEN NOT complete THEN 'failed'
            WHEN s.run_no = r.run_no THEN 'written' ELSE 'skipped' END AS silver,
       CASE WHEN complete THEN 'written' ELSE 'not_run' END AS gold,
       records AS bronze_records,
       CASE WHEN complete THEN records END AS gold_total
FROM (SELECT DISTINCT ingestion_date, run_no FROM api_responses) r
LEFT JOIN stored s ON s.ingestion_date = r.ingestion_date AND s.run_no <= r.run_no"""

PUBLISHED_LAYER_COUNTS = f"""
SELECT unnest(['bronze', 'silver']) AS layer_table, ingestion_date, n AS row_count, n AS records
FROM (SELECT ingestion_date, count(*) AS n FROM brewery_snapshots GROUP BY ALL)
UNION ALL
SELECT report, ingestion_date, count(*), sum(n)::BIGINT
FROM ({BACKFILL_GOLD_REPORTS}) GROUP BY ALL"""
