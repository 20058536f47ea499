"""DuckDB SQL reference implementations of this package's queries, used by the tests."""

from hopstrata.operators.listings import VALUE_FIELDS
from hopstrata.operators.sql import (
    CALENDAR,
    COUNT_BY_CITY,
    DAILY_LISTINGS,
    KEPT,
    LATEST_LISTINGS,
)
from hopstrata.sources.sql import VALID_LINES

_LAST_DATE = "(SELECT max(ingestion_date) FROM brewery_snapshots)"

_DIFFERENCES = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in VALUE_FIELDS
)
_CHANGED_FIELDS = f"list_sort(list_distinct([{_DIFFERENCES}]))"

# Full outer join of each snapshot's listings (b) with those of the previous snapshot (a).
_CONSECUTIVE_SNAPSHOTS = f"""
    (SELECT d.* REPLACE (next_date AS ingestion_date)
     FROM {DAILY_LISTINGS} d JOIN {CALENDAR} USING (ingestion_date) WHERE next_date IS NOT NULL) a
    FULL JOIN
    (SELECT * FROM {DAILY_LISTINGS} JOIN {CALENDAR} USING (ingestion_date) WHERE snapshot_no > 1) b
    USING (ingestion_date, id)"""

SNAPSHOT_CHANGES = f"""
SELECT ingestion_date, id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       CASE WHEN change_kind = 'changed' THEN {_CHANGED_FIELDS} ELSE [] END AS changed_fields
FROM {_CONSECUTIVE_SNAPSHOTS}
WHERE change_kind <> 'changed' OR len(changed_fields) > 0"""

STATE_TURNOVER = f"""
WITH moves AS (
    SELECT ingestion_date,
           CASE WHEN a.id IS NOT NULL THEN [concat(a.country), concat(a.state)] END AS was,
           CASE WHEN b.id IS NOT NULL THEN [concat(b.country), concat(b.state)] END AS now
    FROM {_CONSECUTIVE_SNAPSHOTS})
SELECT ingestion_date, nullif(place[1], '') AS country, nullif(place[2], '') AS state,
       count(*) FILTER (was = place) AS opening,
       count(*) FILTER (was IS NULL) AS added,
       count(*) FILTER (now IS NULL) AS removed,
       count(*) FILTER (was <> place) AS moved_in,
       count(*) FILTER (now <> place) AS moved_out,
       count(*) FILTER (now = place) AS closing,
       (closing - opening) / nullif(opening, 0) * 100 AS growth_pct
FROM (SELECT *, unnest(list_distinct([was, now])) AS place FROM moves)
GROUP BY ingestion_date, place"""

TYPE_TRANSITIONS = f"""
SELECT a.brewery_type AS from_type, b.brewery_type AS to_type, count(*) AS n,
       count(DISTINCT b.id) AS ids, n / sum(n) OVER (PARTITION BY a.brewery_type) * 100 AS pct
FROM {DAILY_LISTINGS} b
ASOF JOIN {DAILY_LISTINGS} a ON a.id = b.id AND b.ingestion_date > a.ingestion_date
WHERE a.brewery_type IS DISTINCT FROM b.brewery_type
GROUP BY a.brewery_type, b.brewery_type"""

LISTING_RETENTION = f"""
WITH lives AS (
    SELECT min(ingestion_date) AS cohort_date, min(snapshot_no) AS born, list(snapshot_no) AS seen
    FROM {DAILY_LISTINGS} JOIN {CALENDAR} USING (ingestion_date) GROUP BY id)
SELECT cohort_date, ingestion_date, count(*) AS cohort_size,
       count(*) FILTER (list_contains(seen, snapshot_no)) AS listed,
       count(*) FILTER (list_has_all(seen, generate_series(born, snapshot_no))) AS unbroken,
       listed / cohort_size * 100 AS listed_pct
FROM lives JOIN {CALENDAR} ON ingestion_date >= cohort_date
GROUP BY cohort_date, ingestion_date"""

CURRENT_DIRECTORY = f"""
SELECT {KEPT}, first_seen, ingestion_date AS last_seen, snapshots_seen,
       ingestion_date = {_LAST_DATE} AS listed
FROM {LATEST_LISTINGS} JOIN (
    SELECT id, min(ingestion_date) AS first_seen, count(*) AS snapshots_seen
    FROM {DAILY_LISTINGS} GROUP BY id) USING (id)"""

VERSION_HISTORY = f"""
SELECT {KEPT},
       (row_number() OVER (PARTITION BY id ORDER BY min(snapshot_no)))::INTEGER AS version_no,
       min(ingestion_date) AS valid_from, last(next_date ORDER BY snapshot_no) AS valid_to
FROM (SELECT *, snapshot_no - row_number() OVER (PARTITION BY {KEPT} ORDER BY snapshot_no) AS island
      FROM {DAILY_LISTINGS} JOIN {CALENDAR} USING (ingestion_date))
GROUP BY {KEPT}, island"""

RESTORED_DAILY_LISTINGS = f"SELECT ingestion_date, {KEPT} FROM {DAILY_LISTINGS}"

CITY_COUNT_CHANGES = f"""
SELECT *, CASE WHEN old_n = 0 THEN 'insert' WHEN new_n = 0 THEN 'delete' ELSE 'update' END
          AS operation
FROM (SELECT d.ingestion_date, country, state, city,
             max(if(c.ingestion_date = previous_date, n, 0)) AS old_n,
             max(if(c.ingestion_date = d.ingestion_date, n, 0)) AS new_n
      FROM {CALENDAR} d
      JOIN ({COUNT_BY_CITY}) c ON c.ingestion_date IN (d.ingestion_date, previous_date)
      GROUP BY ALL)
WHERE old_n <> new_n"""

UPSERTED_DIRECTORY = f"""
WITH base AS (SELECT * FROM {DAILY_LISTINGS} WHERE ingestion_date = {_LAST_DATE})
SELECT {KEPT}, fetched_at,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN id IN (SELECT id FROM base) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT * FROM base UNION ALL BY NAME SELECT * FROM {VALID_LINES})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, line_id DESC NULLS LAST) = 1"""

LINES_AS_OF_SNAPSHOT = f"""
SELECT line_id, b.id, record_no, a.fetched_at AS snapshot_fetched_at,
       CASE WHEN record_no IS NOT NULL THEN {_CHANGED_FIELDS} END AS changed_fields
FROM {VALID_LINES} b
LEFT JOIN brewery_snapshots a ON a.id = b.id AND a.fetched_at <= b.fetched_at
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY a.fetched_at DESC, record_no DESC) = 1"""
