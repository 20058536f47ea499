"""DuckDB reference SQL for this package's exact queries, used to verify results in tests."""

from hopstrata.feed import BREWERY_TYPES
from hopstrata.operators.sql import (
    COUNT_BY_CITY,
    COUNT_BY_STATE,
    COUNT_BY_STATE_TYPE,
    COUNT_BY_TYPE,
    DAY_TOTAL,
    LATEST_LISTINGS,
    LOCATED_LISTINGS,
    SILVER,
)

LOCATION_ROLLUP = f"""
SELECT *, n / sum(n) OVER (PARTITION BY ingestion_date, depth) * 100 AS pct_total,
       CASE WHEN depth > 0 THEN n / sum(n) OVER (
           PARTITION BY ingestion_date, depth, [country, state][:depth - 1]) * 100 END AS pct_parent
FROM (SELECT ingestion_date, (3 - bit_count(grouping(country, state, city)))::INTEGER AS depth,
             country, state, city, count(*) AS n
      FROM {SILVER} GROUP BY ingestion_date, ROLLUP (country, state, city))"""

TYPE_MIX_BY_STATE = f"""
SELECT s.ingestion_date, s.country, s.state, t.brewery_type, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / s.n * 100 AS pct_state, pct_overall, pct_state / pct_overall AS quotient
FROM ({COUNT_BY_STATE}) s
JOIN (SELECT *, n / {DAY_TOTAL} * 100 AS pct_overall FROM ({COUNT_BY_TYPE})) t
    USING (ingestion_date)
LEFT JOIN ({COUNT_BY_STATE_TYPE}) c ON c.ingestion_date = s.ingestion_date
    AND c.country IS NOT DISTINCT FROM s.country AND c.state IS NOT DISTINCT FROM s.state
    AND c.brewery_type IS NOT DISTINCT FROM t.brewery_type"""

_TYPE_COLUMNS = ", ".join(
    f"count(*) FILTER (brewery_type = '{t}') AS n_{t}" for t in BREWERY_TYPES
)

STATE_TYPE_PIVOT = f"""
SELECT ingestion_date, country, state, {_TYPE_COLUMNS},
       count(*) FILTER (brewery_type IS NULL) AS n_untyped,
       count(*) FILTER (brewery_type NOT IN {BREWERY_TYPES}) AS n_other, count(*) AS total
FROM {SILVER} GROUP BY ALL"""

TOP_CITIES_PER_STATE = f"""
SELECT * EXCLUDE (state_n), (rank() OVER by_size)::INTEGER AS city_rank,
       n / state_n * 100 AS pct_state, sum(n) OVER by_size / state_n * 100 AS cumulative_pct
FROM (SELECT *, sum(n) OVER (PARTITION BY ingestion_date, country, state) AS state_n
      FROM ({COUNT_BY_CITY}))
WHERE city IS NOT NULL
WINDOW by_size AS (PARTITION BY ingestion_date, country, state ORDER BY n DESC)
QUALIFY city_rank <= 3"""

_NAMED_ADDRESSES = f"""(
    SELECT lower(trim(name, ' ')) AS name_key, phone,
           list_aggregate([nullif(trim(part, ' '), '')
                           FOR part IN [address_1, address_2, city, state, postal_code, country]],
                          'string_agg', ', ') AS address
    FROM {LATEST_LISTINGS} WHERE name_key <> '')"""

NAME_ADDRESS_LINES = f"""
SELECT name_key, address, count(*) AS listings, count(nullif(phone, '')) AS with_phone
FROM {_NAMED_ADDRESSES} GROUP BY ALL"""

NAME_ADDRESS_BOOK = f"""
SELECT name_key, count(*) AS listings, list_sort(list_distinct(list(address))) AS addresses,
       count(nullif(phone, '')) AS with_phone
FROM {_NAMED_ADDRESSES} GROUP BY ALL"""

WEBSITE_CHAINS = rf"""
SELECT host, count(*) AS listings, count(DISTINCT nullif(country, '')) AS countries,
       count(DISTINCT [country, state, city]) FILTER ('' NOT IN (country, state, city)) AS cities,
       count(*) FILTER (brewery_type = 'closed') AS closed_listings
FROM (SELECT *, regexp_replace(lower(trim(website_url, ' ')), '^https?://', '') AS bare,
             regexp_replace(regexp_extract(bare, '^[^/?#:]*'), '^www\.', '') AS host
      FROM {LATEST_LISTINGS})
WHERE host SIMILAR TO '[a-z0-9.-]+' AND contains(host, '.')
GROUP BY host HAVING count(*) >= 2"""

DENSITY_GRID = f"""
SELECT cells_per_degree, cell_x, cell_y, sum(ids)::BIGINT AS n,
       n / sum(n) OVER (PARTITION BY cells_per_degree) * 100 AS pct,
       first(brewery_type ORDER BY brewery_type IS NULL, ids DESC, brewery_type) AS top_type
FROM (SELECT cells_per_degree, floor(lon * cells_per_degree)::INTEGER AS cell_x,
             floor(lat * cells_per_degree)::INTEGER AS cell_y, brewery_type, count(*) AS ids
      FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM {LOCATED_LISTINGS}) GROUP BY ALL)
GROUP BY cells_per_degree, cell_x, cell_y"""

BREWERY_DISTRICTS = f"""
WITH RECURSIVE dense AS (
    SELECT floor(lon * 32)::INTEGER AS cell_x, floor(lat * 32)::INTEGER AS cell_y, count(*) AS n
    FROM {LOCATED_LISTINGS} GROUP BY ALL HAVING n >= 3
), reached AS (
    SELECT *, cell_x AS x, cell_y AS y, n AS ids FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, r.n, d.cell_x, d.cell_y, d.n FROM reached r
    JOIN dense d ON d.cell_x BETWEEN x - 1 AND x + 1 AND d.cell_y BETWEEN y - 1 AND y + 1)
SELECT cell_x, cell_y, n, min(x) AS district_x, first(y ORDER BY x, y) AS district_y,
       count(*) AS district_cells, sum(ids)::BIGINT AS district_n
FROM reached GROUP BY ALL"""
