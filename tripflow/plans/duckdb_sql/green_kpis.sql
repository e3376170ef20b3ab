WITH valid AS (
  SELECT *, (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) AS dur_s
  FROM green_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800)
SELECT count(*)::BIGINT AS total_trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(trip_distance * 1000000)::HUGEINT)) * ((2 * abs(sum(round(trip_distance * 1000000)::HUGEINT)) * 100 + count(trip_distance) * 1000000) // (2 * count(trip_distance) * 1000000)))::DOUBLE / 100 AS avg_distance,
  (sign(sum(dur_s)) * ((2 * abs(sum(dur_s)) * 100 + count(dur_s) * 60) // (2 * count(dur_s) * 60)))::DOUBLE / 100 AS avg_duration, (sign(sum(round(passenger_count * 1000000)::HUGEINT)) * ((2 * abs(sum(round(passenger_count * 1000000)::HUGEINT)) * 100 + count(passenger_count) * 1000000) // (2 * count(passenger_count) * 1000000)))::DOUBLE / 100 AS avg_passengers, (sign(sum(round(total_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(total_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_revenue,
  (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_fare, (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_tips
FROM t
