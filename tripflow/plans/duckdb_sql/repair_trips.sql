SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, coalesce(passenger_count, 1) AS passenger_count,
  trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
  CASE WHEN tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    THEN least((epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT)::DOUBLE / 60.0, 180.0) END AS duration_min
FROM yellow_trips
WHERE fare_amount > 0 AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
  AND tpep_pickup_datetime <= TIMESTAMP '2025-02-01 00:00:00'
