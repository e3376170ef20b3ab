SELECT 'tpep_pickup_datetime' AS column_name, count(*)::BIGINT AS total, count(tpep_pickup_datetime)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(tpep_pickup_datetime)) * ((2 * abs(count(tpep_pickup_datetime)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(tpep_pickup_datetime) * 100 >= 99 * count(*) THEN 'good' WHEN count(tpep_pickup_datetime) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, count(*)::BIGINT AS total, count(tpep_dropoff_datetime)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(tpep_dropoff_datetime)) * ((2 * abs(count(tpep_dropoff_datetime)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(tpep_dropoff_datetime) * 100 >= 99 * count(*) THEN 'good' WHEN count(tpep_dropoff_datetime) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
UNION ALL
SELECT 'passenger_count' AS column_name, count(*)::BIGINT AS total, count(passenger_count)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(passenger_count)) * ((2 * abs(count(passenger_count)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(passenger_count) * 100 >= 99 * count(*) THEN 'good' WHEN count(passenger_count) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
UNION ALL
SELECT 'trip_distance' AS column_name, count(*)::BIGINT AS total, count(trip_distance)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(trip_distance)) * ((2 * abs(count(trip_distance)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(trip_distance) * 100 >= 99 * count(*) THEN 'good' WHEN count(trip_distance) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
UNION ALL
SELECT 'fare_amount' AS column_name, count(*)::BIGINT AS total, count(fare_amount)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(fare_amount)) * ((2 * abs(count(fare_amount)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(fare_amount) * 100 >= 99 * count(*) THEN 'good' WHEN count(fare_amount) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
UNION ALL
SELECT 'tip_amount' AS column_name, count(*)::BIGINT AS total, count(tip_amount)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(tip_amount)) * ((2 * abs(count(tip_amount)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(tip_amount) * 100 >= 99 * count(*) THEN 'good' WHEN count(tip_amount) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
UNION ALL
SELECT 'payment_type' AS column_name, count(*)::BIGINT AS total, count(payment_type)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(payment_type)) * ((2 * abs(count(payment_type)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(payment_type) * 100 >= 99 * count(*) THEN 'good' WHEN count(payment_type) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
UNION ALL
SELECT 'PULocationID' AS column_name, count(*)::BIGINT AS total, count(PULocationID)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(PULocationID)) * ((2 * abs(count(PULocationID)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(PULocationID) * 100 >= 99 * count(*) THEN 'good' WHEN count(PULocationID) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
UNION ALL
SELECT 'DOLocationID' AS column_name, count(*)::BIGINT AS total, count(DOLocationID)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(DOLocationID)) * ((2 * abs(count(DOLocationID)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(DOLocationID) * 100 >= 99 * count(*) THEN 'good' WHEN count(DOLocationID) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
UNION ALL
SELECT 'total_amount' AS column_name, count(*)::BIGINT AS total, count(total_amount)::BIGINT AS non_null,
  CASE WHEN count(*) > 0 THEN (sign(count(total_amount)) * ((2 * abs(count(total_amount)) * 100 * 10 + count(*)) // (2 * count(*))))::DOUBLE / 10 END AS complete_pct,
  CASE WHEN count(total_amount) * 100 >= 99 * count(*) THEN 'good' WHEN count(total_amount) * 100 >= 97 * count(*) THEN 'fair' ELSE 'poor' END AS band
FROM yellow_trips
