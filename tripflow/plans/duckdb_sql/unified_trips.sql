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
), bt AS (SELECT * FROM bv WHERE dur_s BETWEEN 60 AND 10800)
SELECT 'yellow' AS dataset, '2025-01' AS data_month, tpep_pickup_datetime AS started_at, tpep_dropoff_datetime AS ended_at, dur_s / 60.0::DOUBLE AS duration_min,
  trip_distance * 1.609344::DOUBLE AS distance_km, coalesce(p.zone_name, 'Zone ' || PULocationID::INT::VARCHAR) AS origin, coalesce(q.zone_name, 'Zone ' || DOLocationID::INT::VARCHAR) AS destination, fare_amount, total_amount
FROM yt LEFT JOIN zones p ON p.zone_id = PULocationID LEFT JOIN zones q ON q.zone_id = DOLocationID
UNION ALL SELECT 'green' AS dataset, '2025-01' AS data_month, lpep_pickup_datetime AS started_at, lpep_dropoff_datetime AS ended_at, dur_s / 60.0::DOUBLE AS duration_min,
  trip_distance * 1.609344::DOUBLE AS distance_km, coalesce(p.zone_name, 'Zone ' || PULocationID::INT::VARCHAR), coalesce(q.zone_name, 'Zone ' || DOLocationID::INT::VARCHAR), fare_amount, total_amount
FROM gt LEFT JOIN zones p ON p.zone_id = PULocationID LEFT JOIN zones q ON q.zone_id = DOLocationID
UNION ALL SELECT 'fhv' AS dataset, '2025-01' AS data_month, pickup_datetime AS started_at, dropOff_datetime AS ended_at, dur_s / 60.0::DOUBLE AS duration_min,
  NULL::DOUBLE AS distance_km, coalesce(p.zone_name, 'Zone ' || PUlocationID::INT::VARCHAR), coalesce(q.zone_name, 'Zone ' || DOlocationID::INT::VARCHAR), NULL::DOUBLE, NULL::DOUBLE
FROM ft LEFT JOIN zones p ON p.zone_id = PUlocationID LEFT JOIN zones q ON q.zone_id = DOlocationID
UNION ALL SELECT 'citibike', '2025-01', s_ts, e_ts, dur_s / 60.0::DOUBLE,
  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(end_lat - start_lat) / 2), 2)
    + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2)))),
  start_station_name, end_station_name, NULL, NULL
FROM bt
