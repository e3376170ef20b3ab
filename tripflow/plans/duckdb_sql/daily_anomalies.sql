WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), c AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS d, count(*) AS n FROM t GROUP BY 1),
dates AS (SELECT CAST(x AS DATE) AS d FROM range(DATE '2025-01-01', DATE '2025-02-01', INTERVAL 1 DAY) r(x)),
daily AS (SELECT dates.d AS trip_date, coalesce(c.n, 0)::BIGINT AS trips FROM dates LEFT JOIN c ON c.d = dates.d),
w AS (SELECT *, sum(trips) OVER () AS total, lag(trips) OVER (ORDER BY trip_date) AS prev, min(trips) OVER () AS lo FROM daily)
SELECT trip_date, trips,
  CASE WHEN total > 0 THEN (sign((trips * 31 - total)) * ((2 * abs((trips * 31 - total)) * 100 * 10 + total) // (2 * total)))::DOUBLE / 10 END AS deviation_pct,
  CASE WHEN prev > 0 THEN (sign((trips - prev)) * ((2 * abs((trips - prev)) * 100 * 10 + prev) // (2 * prev)))::DOUBLE / 10 END AS change_pct,
  CASE WHEN trips = lo THEN 1 ELSE 0 END AS is_lowest,
  CASE WHEN total > 0 AND abs(trips * 31 - total) * 100 > 20 * total THEN 1 ELSE 0 END AS is_anomaly
FROM w ORDER BY trip_date
