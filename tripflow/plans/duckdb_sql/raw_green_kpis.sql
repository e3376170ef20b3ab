SELECT count(*)::BIGINT AS total_trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(trip_distance * 1000000)::HUGEINT)) * ((2 * abs(sum(round(trip_distance * 1000000)::HUGEINT)) * 100 + count(trip_distance) * 1000000) // (2 * count(trip_distance) * 1000000)))::DOUBLE / 100 AS avg_distance,
  (sign(sum(round(total_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(total_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_revenue
FROM green_trips WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200 AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
