WITH yv AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), yt AS (SELECT * FROM yv WHERE dur_s BETWEEN 60 AND 10800),
gv AS (
  SELECT *, (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) AS dur_s
  FROM green_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), gt AS (SELECT * FROM gv WHERE dur_s BETWEEN 60 AND 10800),
fv AS (
  SELECT f.*, (epoch(date_trunc('second', dropOff_datetime))::BIGINT - epoch(date_trunc('second', pickup_datetime))::BIGINT) AS dur_s,
         coalesce(b.company, 'Other TNC') AS company,
         coalesce(z.zone_name, 'Zone ' || CAST(CAST(f.PUlocationID AS INTEGER) AS VARCHAR)) AS pickup_zone
  FROM fhv_trips f
  LEFT JOIN fhv_bases b ON f.dispatching_base_num = b.dispatching_base_num
  LEFT JOIN zones z ON z.zone_id = CAST(f.PUlocationID AS INTEGER)
  WHERE f.pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND f.pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
    AND f.PUlocationID IS NOT NULL AND f.DOlocationID IS NOT NULL
), ft AS (SELECT * FROM fv WHERE dur_s BETWEEN 60 AND 18000),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), bv AS (
  SELECT *, (epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) AS dur_s FROM parsed
  WHERE s_ts >= TIMESTAMP '2025-01-01 00:00:00' AND s_ts < TIMESTAMP '2025-02-01 00:00:00'
    AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
), bt AS (SELECT * FROM bv WHERE dur_s BETWEEN 60 AND 10800),
trips AS (
  SELECT 'yellow' AS dataset, 0 AS o, hour(tpep_pickup_datetime) AS h, (isodow(tpep_pickup_datetime) - 1) AS d, dur_s, fare_amount AS fare, trip_distance AS dist FROM yt
  UNION ALL SELECT 'green', 1, hour(lpep_pickup_datetime), (isodow(lpep_pickup_datetime) - 1), dur_s, fare_amount, trip_distance FROM gt
  UNION ALL SELECT 'fhv', 2, hour(pickup_datetime), (isodow(pickup_datetime) - 1), dur_s, NULL, NULL FROM ft
  UNION ALL SELECT 'citibike', 3, hour(s_ts), (isodow(s_ts) - 1), dur_s, NULL, NULL FROM bt),
modes AS (SELECT * FROM (VALUES ('yellow', 0), ('green', 1), ('fhv', 2), ('citibike', 3)) m(dataset, o)), agg AS (
  SELECT m.dataset, count(t.dataset) AS n, sum(round(t.fare * 1000000)::HUGEINT) AS fs, count(t.fare) AS fc,
    sum(round(t.dist * 1000000)::HUGEINT) AS ds, count(t.dist) AS dc, sum(t.dur_s) AS ss, count(t.dur_s) AS sc
  FROM modes m LEFT JOIN trips t ON t.dataset = m.dataset GROUP BY 1),
fig AS (
  SELECT dataset, 'trips' AS metric, n::DOUBLE AS value FROM agg
  UNION ALL SELECT dataset, 'avg_fare', CASE WHEN fc > 0 THEN (sign(fs) * ((2 * abs(fs) * 100 + fc * 1000000) // (2 * fc * 1000000)))::DOUBLE / 100 END FROM agg WHERE dataset IN ('yellow', 'green')
  UNION ALL SELECT dataset, 'avg_distance', CASE WHEN dc > 0 THEN (sign(ds) * ((2 * abs(ds) * 100 + dc * 1000000) // (2 * dc * 1000000)))::DOUBLE / 100 END FROM agg WHERE dataset IN ('yellow', 'green')
  UNION ALL SELECT dataset, 'avg_duration', CASE WHEN sc > 0 THEN (sign(ss) * ((2 * abs(ss) * 100 + sc * 60) // (2 * sc * 60)))::DOUBLE / 100 END FROM agg),
j AS (SELECT f.*, b.value AS baseline_value, round(f.value * 1000000)::HUGEINT AS v, round(b.value * 1000000)::HUGEINT AS bv
      FROM fig f LEFT JOIN fig b ON b.metric = f.metric AND b.dataset = 'yellow')
SELECT dataset, metric, value, baseline_value,
  CASE WHEN bv IS NOT NULL AND bv <> 0 THEN (sign(v) * sign(bv) * ((2 * abs(v) * 100 + abs(bv)) // (2 * abs(bv))))::DOUBLE / 100 END AS ratio,
  CASE WHEN bv IS NOT NULL AND bv <> 0 THEN (sign(v - bv) * sign(bv) * ((2 * abs(v - bv) * 1000 + abs(bv)) // (2 * abs(bv))))::DOUBLE / 10 END AS pct_diff
FROM j ORDER BY dataset, metric
