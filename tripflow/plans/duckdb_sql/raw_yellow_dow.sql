SELECT dayofweek(tpep_pickup_datetime)::INTEGER AS dow_num, ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][isodow(tpep_pickup_datetime)] AS day_name,
  count(*)::BIGINT AS trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) * 100 + count(tip_amount) * 1000000) // (2 * count(tip_amount) * 1000000)))::DOUBLE / 100 AS avg_tip
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00' GROUP BY 1, 2 ORDER BY 1
