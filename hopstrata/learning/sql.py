"""DuckDB SQL reference implementation of the query in this package that tests compare exactly."""

from hopstrata.operators.sql import COUNT_BY_STATE

STATE_COUNT_FORECAST = f"""
WITH counts AS ({COUNT_BY_STATE}), series AS (
    SELECT country, state, sum(n)::BIGINT AS n,
           ingestion_date - (SELECT max(ingestion_date) FROM counts) AS day
    FROM (SELECT * FROM counts
          UNION ALL
          SELECT unnest((SELECT list(DISTINCT ingestion_date) FROM counts)), country, state, 0
          FROM (SELECT DISTINCT country, state FROM counts))
    GROUP BY country, state, ingestion_date
), lines AS (
    SELECT country, state, arg_max(n, day) AS latest_n, avg(n) AS level, avg(day) AS middle,
           if(count(*) > 1, regr_slope(n, day), 0) AS slope
    FROM series GROUP BY ALL)
SELECT country, state, latest_n, level - slope * middle AS fitted_n,
       level + slope * (7 - middle) AS forecast_n
FROM lines"""
