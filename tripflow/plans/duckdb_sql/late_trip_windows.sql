WITH yv AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), yt AS (SELECT * FROM yv WHERE dur_s BETWEEN 60 AND 10800),
windows AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - k * INTERVAL 15 MINUTE AS window_start, tpep_dropoff_datetime AS reported
  FROM yt, range(4) r(k))
SELECT window_start, count(*) FILTER (reported <= window_start + INTERVAL 90 MINUTE) AS trips,
  count(*) FILTER (reported > window_start + INTERVAL 90 MINUTE) AS late_trips
FROM windows GROUP BY window_start
