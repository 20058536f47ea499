"""DuckDB SQL equivalents of this package's queries, used as reference results in tests.

The first few constants are subqueries reused by the other packages' SQL.
"""

from hopstrata.feed import RETAINED_FIELDS

KEPT = ", ".join(RETAINED_FIELDS)
EMPTY_LOCATION_TO_NULL = """REPLACE (
    nullif(country, '') AS country, nullif(state, '') AS state, nullif(city, '') AS city)"""

SILVER = f"(SELECT * {EMPTY_LOCATION_TO_NULL} FROM brewery_snapshots)"

CALENDAR = """(
    SELECT ingestion_date, row_number() OVER w AS snapshot_no,
           lag(ingestion_date) OVER w AS previous_date, lead(ingestion_date) OVER w AS next_date
    FROM (SELECT DISTINCT ingestion_date FROM brewery_snapshots)
    WINDOW w AS (ORDER BY ingestion_date))"""

DAILY_LISTINGS = """(
    SELECT * FROM brewery_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, ingestion_date ORDER BY record_no DESC) = 1)"""

LATEST_LISTINGS = """(
    SELECT * FROM brewery_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_date DESC, record_no DESC) = 1)"""

COORDINATES = r"""
    CASE WHEN longitude SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN longitude::DOUBLE END AS lon,
    CASE WHEN latitude SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN latitude::DOUBLE END AS lat"""
VALID_POSITION = (
    "coalesce(abs(lon) <= 180 AND abs(lat) <= 90 AND (lon <> 0 OR lat <> 0), false)"
)

LOCATED_LISTINGS = (
    f"(SELECT *, {COORDINATES} FROM {LATEST_LISTINGS} WHERE {VALID_POSITION})"
)

DAY_TOTAL = "sum(n) OVER (PARTITION BY ingestion_date)"

ALL_SNAPSHOTS = "SELECT * FROM brewery_snapshots"

SNAPSHOTS_AS_TEXT = """
SELECT * REPLACE (record_no::VARCHAR AS record_no, ingestion_date::VARCHAR AS ingestion_date)
FROM brewery_snapshots"""

SNAPSHOTS_WITHOUT_DROPPED_FIELDS = """
SELECT * EXCLUDE (address_3, state_province) FROM brewery_snapshots"""

DATED_LINES = """
SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS ingestion_date FROM bronze_lines"""

COUNT_BY_TYPE = (
    f"SELECT ingestion_date, brewery_type, count(*) AS n FROM {SILVER} GROUP BY ALL"
)

COUNT_BY_CITY = f"""
SELECT ingestion_date, country, state, city, count(*) AS n FROM {SILVER} GROUP BY ALL"""

COUNT_BY_STATE = (
    f"SELECT ingestion_date, country, state, count(*) AS n FROM {SILVER} GROUP BY ALL"
)

COUNT_BY_STATE_TYPE = f"""
SELECT ingestion_date, country, state, brewery_type, count(*) AS n FROM {SILVER} GROUP BY ALL"""

DAILY_TOTALS = (
    "SELECT ingestion_date, count(*) AS total FROM brewery_snapshots GROUP BY ALL"
)

STATE_SHARES = f"SELECT *, n / {DAY_TOTAL} * 100 AS pct FROM ({COUNT_BY_STATE})"

LABELLED_STATE_COUNTS = f"""
SELECT ingestion_date AS day, country, state, n AS breweries FROM ({COUNT_BY_STATE})"""

CITIES_BY_COUNT = (
    f"{COUNT_BY_CITY} ORDER BY ingestion_date, n DESC, country, state, city"
)

STATE_TYPES_BY_STATE = f"""{COUNT_BY_STATE_TYPE}
ORDER BY ingestion_date, state, country, brewery_type"""

CITIES_ABOVE_MINIMUM = f"""
SELECT *, n / total * 100 AS pct
FROM ({COUNT_BY_CITY}) JOIN ({DAILY_TOTALS}) USING (ingestion_date)
WHERE n >= 5"""
