WITH valid AS (
  SELECT *, (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) AS dur_s
  FROM green_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800)
SELECT CASE trip_type WHEN 1 THEN 'Street Hail' WHEN 2 THEN 'Dispatch' END AS trip_type_label, count(*)::BIGINT AS trips
FROM t GROUP BY 1 ORDER BY trips DESC, trip_type_label ASC NULLS LAST
