SELECT 'yellow' AS dataset, day_of_month, trips, avg_fare, '2025-01' AS data_month, TIMESTAMP '2025-02-01 00:00:00' AS recorded_at FROM (
WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800)
SELECT day(tpep_pickup_datetime)::INTEGER AS day_of_month, count(*)::BIGINT AS trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare
FROM t GROUP BY 1 ORDER BY 1)
UNION ALL
SELECT 'green' AS dataset, day_of_month, trips, avg_fare, '2025-01' AS data_month, TIMESTAMP '2025-02-01 00:00:00' AS recorded_at FROM (
WITH valid AS (
  SELECT *, (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) AS dur_s
  FROM green_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800)
SELECT day(lpep_pickup_datetime)::INTEGER AS day_of_month, count(*)::BIGINT AS trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare
FROM t GROUP BY 1 ORDER BY 1)
UNION ALL
SELECT 'fhv' AS dataset, day_of_month, trips, CAST(NULL AS DOUBLE) AS avg_fare, '2025-01' AS data_month, TIMESTAMP '2025-02-01 00:00:00' AS recorded_at FROM (
WITH valid AS (
  SELECT f.*, (epoch(date_trunc('second', dropOff_datetime))::BIGINT - epoch(date_trunc('second', pickup_datetime))::BIGINT) AS dur_s,
         coalesce(b.company, 'Other TNC') AS company,
         coalesce(z.zone_name, 'Zone ' || CAST(CAST(f.PUlocationID AS INTEGER) AS VARCHAR)) AS pickup_zone
  FROM fhv_trips f
  LEFT JOIN fhv_bases b ON f.dispatching_base_num = b.dispatching_base_num
  LEFT JOIN zones z ON z.zone_id = CAST(f.PUlocationID AS INTEGER)
  WHERE f.pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND f.pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
    AND f.PUlocationID IS NOT NULL AND f.DOlocationID IS NOT NULL
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 18000)
SELECT day(pickup_datetime)::INTEGER AS day_of_month, count(*)::BIGINT AS trips, (sign(sum(dur_s)) * ((2 * abs(sum(dur_s)) * 100 + count(dur_s) * 60) // (2 * count(dur_s) * 60)))::DOUBLE / 100 AS avg_duration FROM t GROUP BY 1 ORDER BY 1)
UNION ALL
SELECT 'citibike' AS dataset, day_of_month, trips, CAST(NULL AS DOUBLE) AS avg_fare, '2025-01' AS data_month, TIMESTAMP '2025-02-01 00:00:00' AS recorded_at FROM (
WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), valid AS (
  SELECT *, (epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) AS dur_s FROM parsed
  WHERE s_ts >= TIMESTAMP '2025-01-01 00:00:00' AND s_ts < TIMESTAMP '2025-02-01 00:00:00'
    AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800)
SELECT day(s_ts)::INTEGER AS day_of_month, count(*)::BIGINT AS trips FROM t GROUP BY 1 ORDER BY 1)
