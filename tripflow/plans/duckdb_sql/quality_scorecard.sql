WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), f AS (
SELECT 'yellow' AS dataset, CAST(tpep_pickup_datetime AS DATE) AS d, coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND fare_amount IS NOT NULL AND trip_distance IS NOT NULL AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false) AS complete, (coalesce(NOT ((epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) BETWEEN 60 AND 10800), false) OR coalesce(NOT (fare_amount BETWEEN 0.01 AND 500), false) OR coalesce(NOT (trip_distance BETWEEN 0.01 AND 200), false) OR coalesce(NOT (passenger_count BETWEEN 1 AND 6), false)) AS outlier, coalesce(PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false) AS loc, coalesce(tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00' AND (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) BETWEEN 60 AND 10800, false) AS time_ok, coalesce(fare_amount BETWEEN 0.01 AND 500, false) AS fare_ok FROM yellow_trips
UNION ALL
SELECT 'green' AS dataset, CAST(lpep_pickup_datetime AS DATE) AS d, coalesce(lpep_pickup_datetime IS NOT NULL AND lpep_dropoff_datetime IS NOT NULL AND fare_amount IS NOT NULL AND trip_distance IS NOT NULL AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false) AS complete, (coalesce(NOT ((epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) BETWEEN 60 AND 10800), false) OR coalesce(NOT (fare_amount BETWEEN 0.01 AND 500), false) OR coalesce(NOT (trip_distance BETWEEN 0.01 AND 200), false) OR coalesce(NOT (passenger_count BETWEEN 1 AND 6), false)) AS outlier, coalesce(PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false) AS loc, coalesce(lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00' AND (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) BETWEEN 60 AND 10800, false) AS time_ok, coalesce(fare_amount BETWEEN 0.01 AND 500, false) AS fare_ok FROM green_trips
UNION ALL
SELECT 'fhv' AS dataset, CAST(pickup_datetime AS DATE) AS d, coalesce(pickup_datetime IS NOT NULL AND dropOff_datetime IS NOT NULL AND PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL, false) AS complete, (coalesce(NOT ((epoch(date_trunc('second', dropOff_datetime))::BIGINT - epoch(date_trunc('second', pickup_datetime))::BIGINT) BETWEEN 60 AND 18000), false)) AS outlier, coalesce(PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL, false) AS loc, coalesce(pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-02-01 00:00:00' AND (epoch(date_trunc('second', dropOff_datetime))::BIGINT - epoch(date_trunc('second', pickup_datetime))::BIGINT) BETWEEN 60 AND 18000, false) AS time_ok, NULL AS fare_ok FROM fhv_trips
UNION ALL
SELECT 'citibike' AS dataset, CAST(s_ts AS DATE) AS d, coalesce(s_ts IS NOT NULL AND e_ts IS NOT NULL AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL, false) AS complete, (coalesce(NOT ((epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) BETWEEN 60 AND 10800), false)) AS outlier, coalesce(start_station_name IS NOT NULL AND end_station_name IS NOT NULL, false) AS loc, coalesce(s_ts >= TIMESTAMP '2025-01-01 00:00:00' AND s_ts < TIMESTAMP '2025-02-01 00:00:00' AND (epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) BETWEEN 60 AND 10800, false) AS time_ok, NULL AS fare_ok FROM parsed),
g AS (
  SELECT CASE WHEN grouping(dataset) = 1 THEN 'all' ELSE dataset END AS dataset, grouping(dataset) AS overall,
    count(*) AS n, count(DISTINCT d) AS days, count(*) FILTER (WHERE complete) AS c, count(*) FILTER (WHERE outlier) AS o,
    count(*) FILTER (WHERE loc) AS l, count(*) FILTER (WHERE time_ok) AS t, count(fare_ok) AS fn,
    count(*) FILTER (WHERE fare_ok) AS fv
  FROM f GROUP BY ROLLUP (dataset))
SELECT dataset, n::BIGINT AS records, days::BIGINT AS days_covered, CASE WHEN n > 0 THEN (sign(c) * ((2 * abs(c) * 100 * 100 + n) // (2 * n)))::DOUBLE / 100 END AS complete_pct,
  CASE WHEN n > 0 THEN (sign(o) * ((2 * abs(o) * 100 * 100 + n) // (2 * n)))::DOUBLE / 100 END AS outlier_pct, CASE WHEN n > 0 THEN (sign(l) * ((2 * abs(l) * 100 * 100 + n) // (2 * n)))::DOUBLE / 100 END AS location_pct, CASE WHEN n > 0 THEN (sign(t) * ((2 * abs(t) * 100 * 100 + n) // (2 * n)))::DOUBLE / 100 END AS time_valid_pct,
  CASE WHEN fn > 0 THEN (sign(fv) * ((2 * abs(fv) * 100 * 100 + fn) // (2 * fn)))::DOUBLE / 100 END AS fare_valid_pct
FROM g ORDER BY overall, dataset
