WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), z AS (
  SELECT PULocationID, count(*) AS n, sum(round(fare_amount * 1000000)::HUGEINT) AS s, count(fare_amount) AS k FROM t GROUP BY 1),
a AS (SELECT count(*) AS n, sum(round(fare_amount * 1000000)::HUGEINT) AS s, count(fare_amount) AS k FROM t)
SELECT zn.zone_id, zn.zone_name, coalesce(z.n, 0)::BIGINT AS trips,
  CASE WHEN z.k > 0 THEN (sign(z.s) * ((2 * abs(z.s) * 100 + z.k * 1000000) // (2 * z.k * 1000000)))::DOUBLE / 100 END AS avg_fare,
  CASE WHEN z.k > 0 AND a.s <> 0 THEN
    (sign(z.s * a.k) * sign(z.k * a.s) * ((2 * abs(z.s * a.k) * 100 + abs(z.k * a.s)) // (2 * abs(z.k * a.s))))::DOUBLE / 100 END AS fare_multiple,
  CASE WHEN a.n > 0 THEN (sign(coalesce(z.n, 0)) * ((2 * abs(coalesce(z.n, 0)) * 100 * 100 + a.n) // (2 * a.n)))::DOUBLE / 100 END AS trip_share_pct
FROM zones zn CROSS JOIN a LEFT JOIN z ON z.PULocationID = zn.zone_id
WHERE zn.zone_type = 'airport' ORDER BY zn.zone_id
