WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), bv AS (
  SELECT *, (epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) AS dur_s FROM parsed
  WHERE s_ts >= TIMESTAMP '2025-01-01 00:00:00' AND s_ts < TIMESTAMP '2025-02-01 00:00:00'
    AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
), bt AS (SELECT * FROM bv WHERE dur_s BETWEEN 60 AND 10800),
stamps AS (SELECT start_station_name, s_ts, count(*) AS rides FROM bt GROUP BY ALL),
gaps AS (
  SELECT *, coalesce(s_ts - lag(s_ts) OVER (PARTITION BY start_station_name ORDER BY s_ts) >= INTERVAL 5 MINUTE, true)::INT AS opens
  FROM stamps),
spells AS (SELECT *, sum(opens) OVER (PARTITION BY start_station_name ORDER BY s_ts) AS spell FROM gaps)
SELECT start_station_name, min(s_ts) AS spell_start, max(s_ts) AS spell_end, sum(rides)::BIGINT AS trips
FROM spells GROUP BY start_station_name, spell
