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
points AS (SELECT start_lat AS lat, start_lng AS lng FROM bt UNION SELECT end_lat, end_lng FROM bt),
near AS (
  SELECT lat, lng, zone_id FROM points, zones WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY
    pow(sin(radians(latitude - lat) / 2), 2) + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lng) / 2), 2),
    zone_id) = 1),
taxi AS (SELECT PULocationID AS o, DOLocationID AS d, count(*) AS n, sum(dur_s) AS s FROM yt GROUP BY 1, 2),
bike AS (
  SELECT a.zone_id AS o, b.zone_id AS d, count(*) AS n, sum(dur_s) AS s FROM bt
  JOIN near a ON a.lat = start_lat AND a.lng = start_lng JOIN near b ON b.lat = end_lat AND b.lng = end_lng GROUP BY 1, 2),
pairs AS (SELECT taxi.o, taxi.d, taxi.n AS tn, taxi.s AS ts, bike.n AS bn, bike.s AS bs FROM taxi JOIN bike ON taxi.o = bike.o AND taxi.d = bike.d)
SELECT o AS origin_zone, d AS destination_zone, tn AS taxi_trips, bn AS bike_trips,
  ((2 * ts * 100 + tn * 60) // (2 * tn * 60))::DOUBLE / 100 AS taxi_avg_duration,
  ((2 * bs * 100 + bn * 60) // (2 * bn * 60))::DOUBLE / 100 AS bike_avg_duration,
  (sign(ts * bn - bs * tn) * ((2 * abs(ts * bn - bs * tn) * 100 + tn * bn * 60) // (2 * tn * bn * 60)))::DOUBLE / 100 AS minutes_saved
FROM pairs
