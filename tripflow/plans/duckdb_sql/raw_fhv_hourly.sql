WITH t AS (
  SELECT *, (floor(epoch(dropOff_datetime) / 60)::BIGINT - floor(epoch(pickup_datetime) / 60)::BIGINT) AS dur_m FROM fhv_trips WHERE pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-02-01 00:00:00')
SELECT hour(pickup_datetime)::INTEGER AS hour_of_day, count(*)::BIGINT AS trips, (sign(sum(dur_m)) * ((2 * abs(sum(dur_m)) * 100 + count(dur_m) * 1) // (2 * count(dur_m) * 1)))::DOUBLE / 100 AS avg_duration
FROM t GROUP BY 1 ORDER BY 1
