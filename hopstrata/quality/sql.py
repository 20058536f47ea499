"""DuckDB SQL equivalents of this package's queries, used as references in tests."""

from hopstrata.feed import BREWERY_TYPES, FEED_FIELDS, RETAINED_FIELDS
from hopstrata.operators.sql import (
    COORDINATES,
    DAILY_TOTALS,
    DAY_TOTAL,
    KEPT,
    LATEST_LISTINGS,
    LOCATED_LISTINGS,
    SILVER,
    VALID_POSITION,
)
from hopstrata.sources.sql import CHECKED_RESPONSES, FILE_RECORDS, RESPONSE_RECORDS

_UNPIVOTED_FIELDS = f"""(
    SELECT row_id, ingestion_date,
           unnest({list(FEED_FIELDS)}) AS field, unnest([{", ".join(FEED_FIELDS)}]) AS text
    FROM (SELECT *, row_number() OVER (ORDER BY record_no) AS row_id FROM brewery_snapshots))"""

CHECK_REQUIRED_FIELDS = f"""
SELECT ingestion_date, field, count(record) AS records,
       count(*) FILTER (list_contains(json_keys(record), field)) AS present,
       count(record ->> field) AS filled, present = 0 AS missing
FROM (SELECT DISTINCT ingestion_date, unnest({list(FEED_FIELDS)}) AS field FROM bronze_files)
LEFT JOIN {FILE_RECORDS} USING (ingestion_date)
GROUP BY ingestion_date, field"""

FEED_SCHEMA_DRIFT = f"""
WITH shapes AS (
    SELECT ingestion_date, field, count(*) AS n,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type
    FROM (SELECT *, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
          FROM {RESPONSE_RECORDS})
    GROUP BY ALL
), days AS (
    SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
    FROM (SELECT DISTINCT ingestion_date FROM {RESPONSE_RECORDS})
), compared AS (
    SELECT d.ingestion_date, field, json_type,
           sum(if(s.ingestion_date = d.ingestion_date, n, 0))::BIGINT AS n,
           sum(n * (s.ingestion_date = previous_date)::INTEGER)::BIGINT AS previous_n
    FROM days d JOIN shapes s ON s.ingestion_date IN (d.ingestion_date, previous_date)
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_n IS NULL THEN 'first' WHEN previous_n = 0 THEN 'appeared'
               WHEN n = 0 THEN 'vanished' ELSE 'stable' END AS drift
FROM compared"""

FIELD_PROFILE = f"""
SELECT ingestion_date, field, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (text SIMILAR TO ' *') AS blank_count,
       count(DISTINCT text) AS distinct_count,
       count(*) FILTER (text SIMILAR TO '0[0-9]+') AS leading_zero_count,
       max(length(text))::INTEGER AS max_length
FROM {_UNPIVOTED_FIELDS} GROUP BY ALL"""

REDUNDANT_FIELD_PAIRS = f"""
WITH cells AS {_UNPIVOTED_FIELDS}, fields AS (SELECT unnest({list(FEED_FIELDS)}) AS field),
compared AS (
    SELECT a.field AS field_a, b.field AS field_b, a.text AS a, b.text AS b
    FROM cells a JOIN cells b USING (row_id)
    UNION ALL SELECT a.field, b.field, NULL, NULL FROM fields a JOIN fields b ON a.field < b.field)
SELECT field_a, field_b, count(a || b) AS both_filled, count(*) FILTER (a = b) AS equal_rows,
       count(a) - both_filled AS only_a, count(b) - both_filled AS only_b,
       equal_rows / nullif(both_filled, 0) * 100 AS equal_pct
FROM compared WHERE field_a < field_b GROUP BY field_a, field_b"""

PARTITION_LAYOUT_PROFILE = f"""
SELECT ingestion_date, depth, count(*) AS partition_count,
       count(*) FILTER (n < 100) AS small_partitions,
       list(n ORDER BY n)[(count(*) + 1) // 2] AS median_rows,
       max(n) AS max_rows, max(n) / sum(n) * 100 AS max_pct
FROM (SELECT ingestion_date, count(*) AS n,
             (3 - bit_count(grouping(country, state, city)))::INTEGER AS depth
      FROM {SILVER} GROUP BY ingestion_date, ROLLUP (country, state, city))
WHERE depth > 0 GROUP BY ALL"""

TYPED_SILVER = f"""
SELECT * EXCLUDE (lon, lat) REPLACE (lon AS longitude, lat AS latitude)
FROM (SELECT record_no, ingestion_date, {KEPT}, {COORDINATES},
             longitude IS NOT NULL AND lon IS NULL OR latitude IS NOT NULL AND lat IS NULL
                 AS cast_failed
      FROM brewery_snapshots)"""

_NORMALIZED_FIELDS = ", ".join(
    rf"nullif(trim(regexp_replace(nfc_normalize({f}), '[ \t\r\n\xA0]+', ' ', 'g'), ' '), '') AS {f}"
    for f in RETAINED_FIELDS
)
_WITHOUT_PLACEHOLDERS = ", ".join(
    f"CASE WHEN lower({f}) NOT IN ('none', 'nan', 'n/a') THEN {f} END AS {f}"
    for f in RETAINED_FIELDS
    if f not in ("name", "city", "state", "country")
)

CLEAN_SILVER = f"""
SELECT * REPLACE (lower(brewery_type) AS brewery_type,
                  nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone)
FROM (SELECT * REPLACE ({_WITHOUT_PLACEHOLDERS})
      FROM (SELECT record_no, ingestion_date, {_NORMALIZED_FIELDS} FROM brewery_snapshots))"""

DEDUPE_SNAPSHOTS = f"""
SELECT DISTINCT record_no, ingestion_date, {KEPT}, copies, variants
FROM brewery_snapshots JOIN (
    SELECT max(record_no) AS record_no, count(*) AS copies, count(DISTINCT [{KEPT}]) AS variants
    FROM brewery_snapshots s
    GROUP BY ingestion_date, id, CASE WHEN id IS NULL THEN s.record_no END) USING (record_no)"""

CITY_SPELLING_MAP = f"""
SELECT *, first_value(city) OVER (same ORDER BY n DESC, city) AS canonical_city,
       (sum(n) OVER same)::BIGINT AS city_n
FROM (SELECT country, state, city, count(*) AS n FROM {SILVER} WHERE city IS NOT NULL GROUP BY ALL)
WINDOW same AS (PARTITION BY country, state, trim(lower(strip_accents(city)), ' '))"""

CANONICAL_CITY_REPORT = f"""
SELECT *, n / {DAY_TOTAL} * 100 AS pct
FROM (SELECT ingestion_date, s.country, s.state, canonical_city AS city,
             count(DISTINCT s.city) AS spellings, count(*) AS n
      FROM {SILVER} s LEFT JOIN ({CITY_SPELLING_MAP}) m ON m.city = s.city
          AND m.country IS NOT DISTINCT FROM s.country AND m.state IS NOT DISTINCT FROM s.state
      GROUP BY ALL)"""

RULE_VIOLATIONS = f"""
SELECT DISTINCT * FROM (
    SELECT record_no, unnest([
        CASE WHEN coalesce(id, '') SIMILAR TO ' *' THEN 'missing_id' END,
        CASE WHEN coalesce(name, '') SIMILAR TO ' *' THEN 'missing_name' END,
        CASE WHEN coalesce(country, '') SIMILAR TO ' *' OR coalesce(state, '') SIMILAR TO ' *'
               OR coalesce(city, '') SIMILAR TO ' *' THEN 'missing_location' END,
        CASE WHEN coalesce(brewery_type, '') NOT IN {BREWERY_TYPES} THEN 'unknown_type' END,
        CASE WHEN state IS DISTINCT FROM state_province THEN 'state_mismatch' END,
        CASE WHEN address_3 NOT SIMILAR TO ' *' THEN 'address_3_filled' END,
        CASE WHEN coalesce(longitude, latitude) IS NOT NULL AND NOT {VALID_POSITION}
             THEN 'bad_position' END]) AS rule_name, ingestion_date, id
    FROM (SELECT *, {COORDINATES} FROM brewery_snapshots))
WHERE rule_name IS NOT NULL"""

_CITY_CENTRES = f"""(
    SELECT country, state, city,
           list(lon ORDER BY lon)[(count(*) + 1) // 2] AS centre_longitude,
           list(lat ORDER BY lat)[(count(*) + 1) // 2] AS centre_latitude
    FROM {LOCATED_LISTINGS} WHERE '' NOT IN (country, state, city)
    GROUP BY ALL HAVING count(*) >= 5)"""

_DISTANCE_TO_CENTRE = """2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(lat - centre_latitude) / 2), 2) + abs(cos(radians(lat)))
    * cos(radians(centre_latitude)) * pow(sin(radians(lon - centre_longitude) / 2), 2))))"""

COORDINATE_OUTLIERS = f"""
SELECT id, country, state, city, centre_longitude, centre_latitude,
       {_DISTANCE_TO_CENTRE} AS distance_km
FROM {LOCATED_LISTINGS} JOIN {_CITY_CENTRES} USING (country, state, city)
WHERE distance_km > 100"""

COORDINATE_REPAIRS = f"""
WITH pointed AS (
    SELECT id, country, state, city, contains(l.longitude || l.latitude, ',') AS has_comma,
           replace(longitude, ',', '.') AS longitude, replace(latitude, ',', '.') AS latitude
    FROM {LATEST_LISTINGS} l
), attempts AS (
    SELECT id, centre_longitude, centre_latitude, unnest([1, 2, 3, 4]) AS turn,
           unnest([if(has_comma, 'decimal_comma', NULL), 'swapped_axes', 'longitude_sign',
                   'latitude_sign']) AS repair,
           unnest([lon, lat, -lon, lon]) AS lon, unnest([lat, lon, lat, -lat]) AS lat
    FROM (SELECT *, {COORDINATES} FROM pointed) JOIN {_CITY_CENTRES} USING (country, state, city))
SELECT id, repair, lon AS longitude, lat AS latitude FROM attempts
WHERE {VALID_POSITION} AND {_DISTANCE_TO_CENTRE} <= 100
QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn) = 1 AND repair IS NOT NULL"""

SNAPSHOT_VOLUMES = f"""
WITH totals AS ({DAILY_TOTALS}), days AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE
           AS calendar_date
    FROM totals
), measured AS (
    SELECT calendar_date, max(if(ingestion_date = calendar_date, total, 0)) AS total,
           max(ingestion_date) AS served_date,
           (list(total ORDER BY ingestion_date DESC) FILTER (ingestion_date < calendar_date))[:3]
               AS recent
    FROM days JOIN totals ON ingestion_date <= calendar_date GROUP BY ALL)
SELECT calendar_date, total, served_date, list_sum(recent) / len(recent) AS baseline,
       CASE WHEN total = 0 THEN 'missing'
            WHEN total * len(recent) * 5 < list_sum(recent) * 4 THEN 'short'
            ELSE 'ok' END AS verdict
FROM measured"""

FETCH_RUN_HEALTH = f"""
SELECT ingestion_date, run_no, count(*) AS requests, count(DISTINCT page) AS pages,
       count(DISTINCT page) FILTER (NOT answered) AS lost_pages,
       count(DISTINCT page) FILTER (answered AND NOT at_once) AS recovered_pages,
       list(elapsed_ms ORDER BY elapsed_ms)[(count(elapsed_ms) * 50 + 99) // 100] AS p50_ms,
       list(elapsed_ms ORDER BY elapsed_ms)[(count(elapsed_ms) * 95 + 99) // 100] AS p95_ms,
       min(requested_at) AS first_request, max(requested_at) AS last_request
FROM (SELECT *, bool_or(good) OVER one_page AS answered,
             first_value(good) OVER (one_page ORDER BY attempt, response_id) AS at_once
      FROM {CHECKED_RESPONSES} WINDOW one_page AS (PARTITION BY ingestion_date, run_no, page))
GROUP BY ALL"""
