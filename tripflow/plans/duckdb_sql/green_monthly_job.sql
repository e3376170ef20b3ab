WITH valid AS (
  SELECT *, (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) AS dur_s
  FROM green_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800)
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, dur_s::DOUBLE / 60.0 AS duration_min, hour(lpep_pickup_datetime)::INTEGER AS hour_of_day, day(lpep_pickup_datetime)::INTEGER AS day_of_month, (isodow(lpep_pickup_datetime) - 1)::INTEGER AS day_of_week_num, weekofyear(lpep_pickup_datetime)::INTEGER AS week_of_year, CASE WHEN isodow(lpep_pickup_datetime) >= 6 THEN 1 ELSE 0 END AS is_weekend, CASE WHEN hour(lpep_pickup_datetime) BETWEEN 7 AND 9 OR hour(lpep_pickup_datetime) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
  CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' END AS payment_label,
  CASE trip_type WHEN 1 THEN 'Street Hail' WHEN 2 THEN 'Dispatch' END AS trip_type_label,
  CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_rate,
  'green' AS dataset, '2025-01' AS data_month, 'Green taxi trip records 2025-01' AS data_source
FROM t
