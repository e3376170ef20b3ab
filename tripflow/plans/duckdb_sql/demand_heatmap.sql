WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), c AS (
  SELECT (isodow(tpep_pickup_datetime) - 1) AS d, hour(tpep_pickup_datetime) AS h, count(*) AS n FROM t GROUP BY 1, 2),
grid AS (SELECT d, h FROM range(7) r1(d), range(24) r2(h)),
days AS (SELECT (isodow(x) - 1) AS d, count(*) AS days FROM range(DATE '2025-01-01', DATE '2025-02-01', INTERVAL 1 DAY) r(x) GROUP BY 1)
SELECT grid.d::INTEGER AS day_of_week_num, grid.h::INTEGER AS hour_of_day, coalesce(c.n, 0)::BIGINT AS trips,
  days.days::INTEGER AS days,
  (((2 * coalesce(c.n, 0) * 100 + days.days) // (2 * days.days)))::DOUBLE / 100 AS trips_per_day
FROM grid LEFT JOIN c ON c.d = grid.d AND c.h = grid.h JOIN days ON days.d = grid.d
ORDER BY 1, 2
