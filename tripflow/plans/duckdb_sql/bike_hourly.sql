WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), valid AS (
  SELECT *, (epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) AS dur_s FROM parsed
  WHERE s_ts >= TIMESTAMP '2025-01-01 00:00:00' AND s_ts < TIMESTAMP '2025-02-01 00:00:00'
    AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), tk AS (SELECT *, (12742.0 * asin(CASE WHEN sqrt((pow(sin(radians(end_lat - start_lat) / 2.0), 2) + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2.0), 2))) > 1.0 THEN 1.0 ELSE sqrt((pow(sin(radians(end_lat - start_lat) / 2.0), 2) + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2.0), 2))) END)) AS km FROM t)
SELECT hour(s_ts)::INTEGER AS hour_of_day, count(*)::BIGINT AS trips, (sign(sum(dur_s)) * ((2 * abs(sum(dur_s)) * 100 + count(dur_s) * 60) // (2 * count(dur_s) * 60)))::DOUBLE / 100 AS avg_duration, (sign(sum(round(km * 1000000)::HUGEINT)) * ((2 * abs(sum(round(km * 1000000)::HUGEINT)) * 1000 + count(km) * 1000000) // (2 * count(km) * 1000000)))::DOUBLE / 1000 AS avg_distance_km FROM tk GROUP BY 1 ORDER BY 1
