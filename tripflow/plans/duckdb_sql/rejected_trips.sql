WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), judged AS (
  SELECT 'yellow' AS dataset, tpep_pickup_datetime AS started_at, tpep_dropoff_datetime AS ended_at,
    list_filter([CASE WHEN NOT coalesce(fare_amount BETWEEN 0.01 AND 500, false) THEN 'fare' END, CASE WHEN NOT coalesce(trip_distance BETWEEN 0.01 AND 200, false) THEN 'distance' END, CASE WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, false) THEN 'passengers' END, CASE WHEN NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01', false) THEN 'period' END, CASE WHEN NOT coalesce((epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) BETWEEN 60 AND 10800, false) THEN 'duration' END], lambda x: x IS NOT NULL) AS reasons
  FROM yellow_trips
  UNION ALL SELECT 'green' AS dataset, lpep_pickup_datetime AS started_at, lpep_dropoff_datetime AS ended_at,
    list_filter([CASE WHEN NOT coalesce(fare_amount BETWEEN 0.01 AND 500, false) THEN 'fare' END, CASE WHEN NOT coalesce(trip_distance BETWEEN 0.01 AND 200, false) THEN 'distance' END, CASE WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, false) THEN 'passengers' END, CASE WHEN NOT coalesce(lpep_pickup_datetime >= TIMESTAMP '2025-01-01' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01', false) THEN 'period' END, CASE WHEN NOT coalesce((epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) BETWEEN 60 AND 10800, false) THEN 'duration' END], lambda x: x IS NOT NULL) AS reasons
  FROM green_trips
  UNION ALL SELECT 'fhv' AS dataset, pickup_datetime AS started_at, dropOff_datetime AS ended_at,
    list_filter([CASE WHEN NOT coalesce(PUlocationID IS NOT NULL AND DOlocationID IS NOT NULL, false) THEN 'location' END, CASE WHEN NOT coalesce(pickup_datetime >= TIMESTAMP '2025-01-01' AND pickup_datetime < TIMESTAMP '2025-02-01', false) THEN 'period' END, CASE WHEN NOT coalesce((epoch(date_trunc('second', dropOff_datetime))::BIGINT - epoch(date_trunc('second', pickup_datetime))::BIGINT) BETWEEN 60 AND 18000, false) THEN 'duration' END], lambda x: x IS NOT NULL) AS reasons
  FROM fhv_trips
  UNION ALL SELECT 'citibike' AS dataset, s_ts AS started_at, e_ts AS ended_at,
    list_filter([CASE WHEN NOT coalesce(start_station_name IS NOT NULL AND end_station_name IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL, false) THEN 'location' END, CASE WHEN NOT coalesce(s_ts >= TIMESTAMP '2025-01-01' AND s_ts < TIMESTAMP '2025-02-01', false) THEN 'period' END, CASE WHEN NOT coalesce((epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) BETWEEN 60 AND 10800, false) THEN 'duration' END], lambda x: x IS NOT NULL) AS reasons
  FROM parsed)
SELECT * FROM judged WHERE len(reasons) > 0
