SELECT PULocationID AS zone_id, zone_name, trips, avg_fare, avg_dist, 'yellow' AS dataset, '2025-01' AS data_month, TIMESTAMP '2025-02-01 00:00:00' AS recorded_at FROM (
WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), g AS (
  SELECT PULocationID, count(*)::BIGINT AS trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(trip_distance * 1000000)::HUGEINT)) * ((2 * abs(sum(round(trip_distance * 1000000)::HUGEINT)) * 100 + count(trip_distance) * 1000000) // (2 * count(trip_distance) * 1000000)))::DOUBLE / 100 AS avg_dist
  FROM t GROUP BY 1 ORDER BY trips DESC, PULocationID ASC NULLS LAST LIMIT 15)
SELECT PULocationID, trips, avg_fare, avg_dist, CASE WHEN g.PULocationID IS NULL THEN NULL ELSE coalesce((SELECT zn.zone_name FROM zones zn WHERE zn.zone_id = g.PULocationID), 'Zone ' || CAST(g.PULocationID AS VARCHAR)) END AS zone_name
FROM g ORDER BY trips DESC, PULocationID ASC NULLS LAST)
UNION ALL
SELECT PULocationID AS zone_id, zone_name, trips, avg_fare, avg_dist, 'green' AS dataset, '2025-01' AS data_month, TIMESTAMP '2025-02-01 00:00:00' AS recorded_at FROM (
WITH valid AS (
  SELECT *, (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) AS dur_s
  FROM green_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), g AS (
  SELECT PULocationID, count(*)::BIGINT AS trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(trip_distance * 1000000)::HUGEINT)) * ((2 * abs(sum(round(trip_distance * 1000000)::HUGEINT)) * 100 + count(trip_distance) * 1000000) // (2 * count(trip_distance) * 1000000)))::DOUBLE / 100 AS avg_dist
  FROM t GROUP BY 1 ORDER BY trips DESC, PULocationID ASC NULLS LAST LIMIT 15)
SELECT PULocationID, trips, avg_fare, avg_dist, CASE WHEN g.PULocationID IS NULL THEN NULL ELSE coalesce((SELECT zn.zone_name FROM zones zn WHERE zn.zone_id = g.PULocationID), 'Zone ' || CAST(g.PULocationID AS VARCHAR)) END AS zone_name
FROM g ORDER BY trips DESC, PULocationID ASC NULLS LAST)
