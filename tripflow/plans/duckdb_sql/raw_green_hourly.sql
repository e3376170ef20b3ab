SELECT hour(lpep_pickup_datetime)::INTEGER AS hour_of_day, count(*)::BIGINT AS trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1 ORDER BY 1
