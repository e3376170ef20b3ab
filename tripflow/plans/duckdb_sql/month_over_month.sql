WITH yv AS (SELECT tpep_pickup_datetime AS s, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS d FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200 AND passenger_count BETWEEN 1 AND 6),
gv AS (SELECT lpep_pickup_datetime AS s, (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) AS d FROM green_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200 AND passenger_count BETWEEN 1 AND 6),
fv AS (SELECT pickup_datetime AS s, (epoch(date_trunc('second', dropOff_datetime))::BIGINT - epoch(date_trunc('second', pickup_datetime))::BIGINT) AS d FROM fhv_trips
  WHERE PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
),
bv AS (SELECT s_ts AS s, (epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) AS d FROM parsed
  WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL AND start_lat IS NOT NULL
    AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL),
c AS (
  SELECT 'yellow' AS dataset, date_trunc('month', s) AS m, count(*) AS n FROM yv WHERE d BETWEEN 60 AND 10800 GROUP BY 1, 2
  UNION ALL SELECT 'green', date_trunc('month', s), count(*) FROM gv WHERE d BETWEEN 60 AND 10800 GROUP BY 1, 2
  UNION ALL SELECT 'fhv', date_trunc('month', s), count(*) FROM fv WHERE d BETWEEN 60 AND 18000 GROUP BY 1, 2
  UNION ALL SELECT 'citibike', date_trunc('month', s), count(*) FROM bv WHERE d BETWEEN 60 AND 10800 GROUP BY 1, 2)
SELECT c.dataset, strftime(c.m, '%Y-%m') AS month, c.n::BIGINT AS trips, p.n::BIGINT AS prev_trips,
  CASE WHEN p.n > 0 THEN (sign((c.n - p.n)) * ((2 * abs((c.n - p.n)) * 100 * 10 + p.n) // (2 * p.n)))::DOUBLE / 10 END AS pct_change
FROM c LEFT JOIN c p ON p.dataset = c.dataset AND p.m = c.m - INTERVAL 1 MONTH ORDER BY 1, 2
