WITH t AS (
  SELECT *, (floor(epoch(tpep_dropoff_datetime) / 60)::BIGINT - floor(epoch(tpep_pickup_datetime) / 60)::BIGINT) AS dur_m FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00')
SELECT hour(tpep_pickup_datetime)::INTEGER AS hour_of_day, count(*)::BIGINT AS trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare,
  (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) * 100 + count(tip_amount) * 1000000) // (2 * count(tip_amount) * 1000000)))::DOUBLE / 100 AS avg_tip, (sign(sum(dur_m)) * ((2 * abs(sum(dur_m)) * 100 + count(dur_m) * 1) // (2 * count(dur_m) * 1)))::DOUBLE / 100 AS avg_duration
FROM t GROUP BY 1 ORDER BY 1
