WITH yv AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), yt AS (SELECT * FROM yv WHERE dur_s BETWEEN 60 AND 10800),
gv AS (
  SELECT *, (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) AS dur_s
  FROM green_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), gt AS (SELECT * FROM gv WHERE dur_s BETWEEN 60 AND 10800),
fv AS (
  SELECT f.*, (epoch(date_trunc('second', dropOff_datetime))::BIGINT - epoch(date_trunc('second', pickup_datetime))::BIGINT) AS dur_s,
         coalesce(b.company, 'Other TNC') AS company,
         coalesce(z.zone_name, 'Zone ' || CAST(CAST(f.PUlocationID AS INTEGER) AS VARCHAR)) AS pickup_zone
  FROM fhv_trips f
  LEFT JOIN fhv_bases b ON f.dispatching_base_num = b.dispatching_base_num
  LEFT JOIN zones z ON z.zone_id = CAST(f.PUlocationID AS INTEGER)
  WHERE f.pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND f.pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
    AND f.PUlocationID IS NOT NULL AND f.DOlocationID IS NOT NULL
), ft AS (SELECT * FROM fv WHERE dur_s BETWEEN 60 AND 18000),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), bv AS (
  SELECT *, (epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) AS dur_s FROM parsed
  WHERE s_ts >= TIMESTAMP '2025-01-01 00:00:00' AND s_ts < TIMESTAMP '2025-02-01 00:00:00'
    AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
), bt AS (SELECT * FROM bv WHERE dur_s BETWEEN 60 AND 10800),
trips AS (
  SELECT 'yellow' AS dataset, 0 AS o, hour(tpep_pickup_datetime) AS h, (isodow(tpep_pickup_datetime) - 1) AS d, dur_s FROM yt
  UNION ALL SELECT 'green', 1, hour(lpep_pickup_datetime), (isodow(lpep_pickup_datetime) - 1), dur_s FROM gt
  UNION ALL SELECT 'fhv', 2, hour(pickup_datetime), (isodow(pickup_datetime) - 1), dur_s FROM ft
  UNION ALL SELECT 'citibike', 3, hour(s_ts), (isodow(s_ts) - 1), dur_s FROM bt),
modes AS (SELECT * FROM (VALUES ('yellow', 0), ('green', 1), ('fhv', 2), ('citibike', 3)) m(dataset, o)), c AS (
  SELECT 'yellow' AS mode, 0 AS o, (SELECT count(*) FROM yellow_trips) AS b, (SELECT count(*) FROM yt) AS a
  UNION ALL SELECT 'green', 1, (SELECT count(*) FROM green_trips), (SELECT count(*) FROM gt)
  UNION ALL SELECT 'fhv', 2, (SELECT count(*) FROM fhv_trips), (SELECT count(*) FROM ft)
  UNION ALL SELECT 'citibike', 3, (SELECT count(*) FROM bike_trips), (SELECT count(*) FROM bt))
SELECT mode, b::BIGINT AS rows_before, a::BIGINT AS rows_after, (b - a)::BIGINT AS rows_dropped,
  CASE WHEN b > 0 THEN (sign(a) * ((2 * abs(a) * 100 * 100 + b) // (2 * b)))::DOUBLE / 100 END AS kept_pct FROM c ORDER BY o
