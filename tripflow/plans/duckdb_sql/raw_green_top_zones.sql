WITH g AS (
  SELECT PULocationID AS zone_id, count(*)::BIGINT AS trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1 ORDER BY trips DESC, zone_id ASC NULLS LAST LIMIT 15)
SELECT zone_id, trips, avg_fare, CASE WHEN g.zone_id IS NULL THEN NULL ELSE coalesce((SELECT zn.zone_name FROM zones zn WHERE zn.zone_id = g.zone_id), 'Zone ' || CAST(g.zone_id AS VARCHAR)) END AS zone_name FROM g ORDER BY trips DESC, zone_id ASC NULLS LAST
