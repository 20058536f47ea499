"""Brute-force DuckDB SQL versions of this package's exact queries, used as test references."""

from hopstrata.operators.sql import LATEST_LISTINGS
from hopstrata.sources.sql import CSV_ROWS

_MATCH_KEYS = """
    nullif(lower(trim(name, ' ')), '') AS name_key,
    nullif(lower(trim(address_1, ' ')), '') AS address_key,
    nullif(lower(trim(city, ' ')), '') AS city_key,
    regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
    CASE WHEN length(digits) >= 7 AND digits NOT SIMILAR TO '0*' THEN digits END AS phone_key"""

DUPLICATE_LISTING_CLUSTERS = f"""
WITH RECURSIVE listings AS (SELECT id, {_MATCH_KEYS} FROM {LATEST_LISTINGS}),
links AS (
    SELECT a.id AS source, b.id AS target FROM listings a JOIN listings b USING (phone_key)
    UNION SELECT a.id, b.id FROM listings a JOIN listings b USING (name_key, address_key, city_key)
), reached AS (
    SELECT id, id AS other FROM listings
    UNION SELECT id, target FROM reached JOIN links ON source = other)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id"""

CSV_LISTING_MATCHES = f"""
WITH listings AS (SELECT id, postal_code, {_MATCH_KEYS} FROM {LATEST_LISTINGS}),
found AS (
    SELECT file_id, name,
           (SELECT list(id) FROM listings l WHERE l.id = c.id) AS by_id,
           (SELECT list(id) FROM listings l WHERE l.phone_key = c.phone_key) AS by_phone,
           (SELECT list(id) FROM listings l
            WHERE l.name_key = c.name_key AND l.postal_code = c.postal_code) AS by_name
    FROM (SELECT *, {_MATCH_KEYS} FROM {CSV_ROWS}) c)
SELECT file_id, name,
       CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_phone IS NOT NULL THEN 'phone'
            WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by,
       list_min(coalesce(by_id, by_phone, by_name)) AS matched_id,
       len(coalesce(by_id, by_phone, by_name, [])) AS candidates
FROM found"""
