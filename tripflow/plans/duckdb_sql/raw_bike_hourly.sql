WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), t AS (SELECT *, (floor(epoch(e_ts) / 60)::BIGINT - floor(epoch(s_ts) / 60)::BIGINT) AS dur_m FROM parsed)
SELECT hour(s_ts)::INTEGER AS hour_of_day, count(*)::BIGINT AS trips, (sign(sum(dur_m)) * ((2 * abs(sum(dur_m)) * 100 + count(dur_m) * 1) // (2 * count(dur_m) * 1)))::DOUBLE / 100 AS avg_duration
FROM t WHERE dur_m BETWEEN 1 AND 180 GROUP BY 1 ORDER BY 1
