WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), g AS (
  SELECT PULocationID, DOLocationID, count(*)::BIGINT AS trips FROM t GROUP BY 1, 2)
SELECT PULocationID, DOLocationID, trips, CASE WHEN g.PULocationID IS NULL THEN NULL ELSE coalesce((SELECT zn.zone_name FROM zones zn WHERE zn.zone_id = g.PULocationID), 'Zone ' || CAST(g.PULocationID AS VARCHAR)) END AS pickup_zone, CASE WHEN g.DOLocationID IS NULL THEN NULL ELSE coalesce((SELECT zn.zone_name FROM zones zn WHERE zn.zone_id = g.DOLocationID), 'Zone ' || CAST(g.DOLocationID AS VARCHAR)) END AS dropoff_zone
FROM g
