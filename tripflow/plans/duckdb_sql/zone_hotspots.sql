WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), g AS (
  SELECT PULocationID, count(*)::BIGINT AS trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare FROM t GROUP BY 1)
SELECT g.PULocationID, g.trips, g.avg_fare,
  CASE WHEN g.PULocationID IS NULL THEN NULL ELSE coalesce(z.zone_name, 'Zone ' || CAST(g.PULocationID AS VARCHAR)) END AS zone_name,
  z.latitude, z.longitude, z.zone_type
FROM g LEFT JOIN zones z ON z.zone_id = g.PULocationID ORDER BY trips DESC, PULocationID ASC NULLS LAST
