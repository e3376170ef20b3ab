WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, dur_s::DOUBLE / 60.0 AS duration_min, hour(tpep_pickup_datetime)::INTEGER AS hour_of_day, day(tpep_pickup_datetime)::INTEGER AS day_of_month, (isodow(tpep_pickup_datetime) - 1)::INTEGER AS day_of_week_num, weekofyear(tpep_pickup_datetime)::INTEGER AS week_of_year, CASE WHEN isodow(tpep_pickup_datetime) >= 6 THEN 1 ELSE 0 END AS is_weekend, CASE WHEN hour(tpep_pickup_datetime) BETWEEN 7 AND 9 OR hour(tpep_pickup_datetime) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
  CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided' END AS payment_label, CASE VendorID WHEN 1 THEN 'Creative Mobile Tech' WHEN 2 THEN 'VeriFone Inc' END AS vendor_label,
  CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS revenue_per_mile,
  CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END AS tip_rate,
  'yellow' AS dataset, '2025-01' AS data_month, 'Yellow taxi trip records 2025-01' AS data_source
FROM t
