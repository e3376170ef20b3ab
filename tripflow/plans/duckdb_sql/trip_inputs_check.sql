WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
)
SELECT 'yellow' AS mode, true AS present, count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00')::BIGINT AS period_rows FROM yellow_trips
UNION ALL SELECT 'green', true, count(*), count(*) FILTER (WHERE lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00') FROM green_trips
UNION ALL SELECT 'fhv', true, count(*), count(*) FILTER (WHERE pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-02-01 00:00:00') FROM fhv_trips
UNION ALL SELECT 'citibike', true, count(*), count(*) FILTER (WHERE s_ts >= TIMESTAMP '2025-01-01 00:00:00' AND s_ts < TIMESTAMP '2025-02-01 00:00:00') FROM parsed
