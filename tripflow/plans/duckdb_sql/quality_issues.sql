SELECT 'negative_fare' AS issue, count(*) FILTER (WHERE fare_amount < 0)::BIGINT AS records,
  CASE WHEN count(*) > 0 THEN (sign(count(*) FILTER (WHERE fare_amount < 0)) * ((2 * abs(count(*) FILTER (WHERE fare_amount < 0)) * 100 * 100 + count(*)) // (2 * count(*))))::DOUBLE / 100 END AS pct FROM yellow_trips
UNION ALL
SELECT 'zero_distance' AS issue, count(*) FILTER (WHERE trip_distance = 0)::BIGINT AS records,
  CASE WHEN count(*) > 0 THEN (sign(count(*) FILTER (WHERE trip_distance = 0)) * ((2 * abs(count(*) FILTER (WHERE trip_distance = 0)) * 100 * 100 + count(*)) // (2 * count(*))))::DOUBLE / 100 END AS pct FROM yellow_trips
UNION ALL
SELECT 'missing_passenger_count' AS issue, count(*) FILTER (WHERE passenger_count IS NULL)::BIGINT AS records,
  CASE WHEN count(*) > 0 THEN (sign(count(*) FILTER (WHERE passenger_count IS NULL)) * ((2 * abs(count(*) FILTER (WHERE passenger_count IS NULL)) * 100 * 100 + count(*)) // (2 * count(*))))::DOUBLE / 100 END AS pct FROM yellow_trips
UNION ALL
SELECT 'future_pickup' AS issue, count(*) FILTER (WHERE tpep_pickup_datetime > TIMESTAMP '2025-02-01 00:00:00')::BIGINT AS records,
  CASE WHEN count(*) > 0 THEN (sign(count(*) FILTER (WHERE tpep_pickup_datetime > TIMESTAMP '2025-02-01 00:00:00')) * ((2 * abs(count(*) FILTER (WHERE tpep_pickup_datetime > TIMESTAMP '2025-02-01 00:00:00')) * 100 * 100 + count(*)) // (2 * count(*))))::DOUBLE / 100 END AS pct FROM yellow_trips
UNION ALL
SELECT 'over_3_hours' AS issue, count(*) FILTER (WHERE (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) > 10800)::BIGINT AS records,
  CASE WHEN count(*) > 0 THEN (sign(count(*) FILTER (WHERE (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) > 10800)) * ((2 * abs(count(*) FILTER (WHERE (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) > 10800)) * 100 * 100 + count(*)) // (2 * count(*))))::DOUBLE / 100 END AS pct FROM yellow_trips
UNION ALL
SELECT 'missing_location' AS issue, count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL)::BIGINT AS records,
  CASE WHEN count(*) > 0 THEN (sign(count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL)) * ((2 * abs(count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL)) * 100 * 100 + count(*)) // (2 * count(*))))::DOUBLE / 100 END AS pct FROM yellow_trips
