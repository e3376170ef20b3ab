WITH r AS (
  SELECT *, (floor(epoch(tpep_dropoff_datetime) / 60)::BIGINT - floor(epoch(tpep_pickup_datetime) / 60)::BIGINT) AS dur_m FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200 AND passenger_count BETWEEN 1 AND 6 AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'),
t AS (SELECT * FROM r WHERE dur_m BETWEEN 1 AND 180)
SELECT count(*)::BIGINT AS total_trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(trip_distance * 1000000)::HUGEINT)) * ((2 * abs(sum(round(trip_distance * 1000000)::HUGEINT)) * 100 + count(trip_distance) * 1000000) // (2 * count(trip_distance) * 1000000)))::DOUBLE / 100 AS avg_distance,
  (sign(sum(dur_m)) * ((2 * abs(sum(dur_m)) * 100 + count(dur_m) * 1) // (2 * count(dur_m) * 1)))::DOUBLE / 100 AS avg_duration_min, (sign(sum(round(passenger_count * 1000000)::HUGEINT)) * ((2 * abs(sum(round(passenger_count * 1000000)::HUGEINT)) * 100 + count(passenger_count) * 1000000) // (2 * count(passenger_count) * 1000000)))::DOUBLE / 100 AS avg_passengers,
  (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) * 100 + count(tip_amount) * 1000000) // (2 * count(tip_amount) * 1000000)))::DOUBLE / 100 AS avg_tip, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_base_fare, (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_tips,
  (sign(sum(round(tolls_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tolls_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_tolls, (sign(sum(round(mta_tax * 1000000)::HUGEINT)) * ((2 * abs(sum(round(mta_tax * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_mta_tax,
  (sign(sum(round(congestion_surcharge * 1000000)::HUGEINT)) * ((2 * abs(sum(round(congestion_surcharge * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_congestion, (sign(sum(round(improvement_surcharge * 1000000)::HUGEINT)) * ((2 * abs(sum(round(improvement_surcharge * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_improvement,
  (sign(sum(round(total_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(total_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_revenue
FROM t
