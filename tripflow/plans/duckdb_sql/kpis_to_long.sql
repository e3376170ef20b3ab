WITH k_yellow AS (SELECT * FROM (WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800)
SELECT count(*)::BIGINT AS total_trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(trip_distance * 1000000)::HUGEINT)) * ((2 * abs(sum(round(trip_distance * 1000000)::HUGEINT)) * 100 + count(trip_distance) * 1000000) // (2 * count(trip_distance) * 1000000)))::DOUBLE / 100 AS avg_distance,
  (sign(sum(dur_s)) * ((2 * abs(sum(dur_s)) * 100 + count(dur_s) * 60) // (2 * count(dur_s) * 60)))::DOUBLE / 100 AS avg_duration, (sign(sum(round(passenger_count * 1000000)::HUGEINT)) * ((2 * abs(sum(round(passenger_count * 1000000)::HUGEINT)) * 100 + count(passenger_count) * 1000000) // (2 * count(passenger_count) * 1000000)))::DOUBLE / 100 AS avg_passengers, (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) * 100 + count(tip_amount) * 1000000) // (2 * count(tip_amount) * 1000000)))::DOUBLE / 100 AS avg_tip,
  (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_fare, (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_tips, (sign(sum(round(tolls_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tolls_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_tolls,
  (sign(sum(round(mta_tax * 1000000)::HUGEINT)) * ((2 * abs(sum(round(mta_tax * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_mta_tax, (sign(sum(round(congestion_surcharge * 1000000)::HUGEINT)) * ((2 * abs(sum(round(congestion_surcharge * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_congestion,
  (sign(sum(round(improvement_surcharge * 1000000)::HUGEINT)) * ((2 * abs(sum(round(improvement_surcharge * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_improvement, (sign(sum(round(total_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(total_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_revenue
FROM t)),
k_green AS (SELECT * FROM (WITH valid AS (
  SELECT *, (epoch(date_trunc('second', lpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', lpep_pickup_datetime))::BIGINT) AS dur_s
  FROM green_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800)
SELECT count(*)::BIGINT AS total_trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(trip_distance * 1000000)::HUGEINT)) * ((2 * abs(sum(round(trip_distance * 1000000)::HUGEINT)) * 100 + count(trip_distance) * 1000000) // (2 * count(trip_distance) * 1000000)))::DOUBLE / 100 AS avg_distance,
  (sign(sum(dur_s)) * ((2 * abs(sum(dur_s)) * 100 + count(dur_s) * 60) // (2 * count(dur_s) * 60)))::DOUBLE / 100 AS avg_duration, (sign(sum(round(passenger_count * 1000000)::HUGEINT)) * ((2 * abs(sum(round(passenger_count * 1000000)::HUGEINT)) * 100 + count(passenger_count) * 1000000) // (2 * count(passenger_count) * 1000000)))::DOUBLE / 100 AS avg_passengers, (sign(sum(round(total_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(total_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_revenue,
  (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_fare, (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_tips
FROM t)),
k_fhv AS (SELECT * FROM (WITH valid AS (
  SELECT f.*, (epoch(date_trunc('second', dropOff_datetime))::BIGINT - epoch(date_trunc('second', pickup_datetime))::BIGINT) AS dur_s,
         coalesce(b.company, 'Other TNC') AS company,
         coalesce(z.zone_name, 'Zone ' || CAST(CAST(f.PUlocationID AS INTEGER) AS VARCHAR)) AS pickup_zone
  FROM fhv_trips f
  LEFT JOIN fhv_bases b ON f.dispatching_base_num = b.dispatching_base_num
  LEFT JOIN zones z ON z.zone_id = CAST(f.PUlocationID AS INTEGER)
  WHERE f.pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND f.pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
    AND f.PUlocationID IS NOT NULL AND f.DOlocationID IS NOT NULL
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 18000)
SELECT count(*)::BIGINT AS total_trips, (sign(sum(dur_s)) * ((2 * abs(sum(dur_s)) * 100 + count(dur_s) * 60) // (2 * count(dur_s) * 60)))::DOUBLE / 100 AS avg_duration, count(DISTINCT dispatching_base_num)::BIGINT AS unique_bases FROM t)),
k_citibike AS (SELECT * FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), valid AS (
  SELECT *, (epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) AS dur_s FROM parsed
  WHERE s_ts >= TIMESTAMP '2025-01-01 00:00:00' AND s_ts < TIMESTAMP '2025-02-01 00:00:00'
    AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), tk AS (SELECT *, (12742.0 * asin(CASE WHEN sqrt((pow(sin(radians(end_lat - start_lat) / 2.0), 2) + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2.0), 2))) > 1.0 THEN 1.0 ELSE sqrt((pow(sin(radians(end_lat - start_lat) / 2.0), 2) + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2.0), 2))) END)) AS km FROM t)
SELECT count(*)::BIGINT AS total_trips, (sign(sum(dur_s)) * ((2 * abs(sum(dur_s)) * 100 + count(dur_s) * 60) // (2 * count(dur_s) * 60)))::DOUBLE / 100 AS avg_duration, (sign(sum(round(km * 1000000)::HUGEINT)) * ((2 * abs(sum(round(km * 1000000)::HUGEINT)) * 1000 + count(km) * 1000000) // (2 * count(km) * 1000000)))::DOUBLE / 1000 AS avg_distance_km,
  count(*) FILTER (WHERE member_casual = 'member')::BIGINT AS member_trips,
  count(*) FILTER (WHERE member_casual IS DISTINCT FROM 'member')::BIGINT AS casual_trips,
  count(*) FILTER (WHERE rideable_type = 'electric_bike')::BIGINT AS electric_trips,
  count(*) FILTER (WHERE rideable_type IS DISTINCT FROM 'electric_bike')::BIGINT AS classic_trips
FROM tk)),
l AS (SELECT 'yellow' AS dataset, 'total_trips' AS metric_name, CAST(total_trips AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'avg_fare' AS metric_name, CAST(avg_fare AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'avg_distance' AS metric_name, CAST(avg_distance AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'avg_duration' AS metric_name, CAST(avg_duration AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'avg_passengers' AS metric_name, CAST(avg_passengers AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'avg_tip' AS metric_name, CAST(avg_tip AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'total_base_fare' AS metric_name, CAST(total_fare AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'total_tips' AS metric_name, CAST(total_tips AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'total_tolls' AS metric_name, CAST(total_tolls AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'total_mta_tax' AS metric_name, CAST(total_mta_tax AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'total_congestion' AS metric_name, CAST(total_congestion AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'total_improvement' AS metric_name, CAST(total_improvement AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'yellow' AS dataset, 'total_revenue' AS metric_name, CAST(total_revenue AS DOUBLE) AS metric_value FROM k_yellow
  UNION ALL SELECT 'green' AS dataset, 'total_trips' AS metric_name, CAST(total_trips AS DOUBLE) AS metric_value FROM k_green
  UNION ALL SELECT 'green' AS dataset, 'avg_fare' AS metric_name, CAST(avg_fare AS DOUBLE) AS metric_value FROM k_green
  UNION ALL SELECT 'green' AS dataset, 'avg_distance' AS metric_name, CAST(avg_distance AS DOUBLE) AS metric_value FROM k_green
  UNION ALL SELECT 'green' AS dataset, 'avg_duration' AS metric_name, CAST(avg_duration AS DOUBLE) AS metric_value FROM k_green
  UNION ALL SELECT 'green' AS dataset, 'avg_passengers' AS metric_name, CAST(avg_passengers AS DOUBLE) AS metric_value FROM k_green
  UNION ALL SELECT 'green' AS dataset, 'total_revenue' AS metric_name, CAST(total_revenue AS DOUBLE) AS metric_value FROM k_green
  UNION ALL SELECT 'green' AS dataset, 'total_base_fare' AS metric_name, CAST(total_fare AS DOUBLE) AS metric_value FROM k_green
  UNION ALL SELECT 'green' AS dataset, 'total_tips' AS metric_name, CAST(total_tips AS DOUBLE) AS metric_value FROM k_green
  UNION ALL SELECT 'fhv' AS dataset, 'total_trips' AS metric_name, CAST(total_trips AS DOUBLE) AS metric_value FROM k_fhv
  UNION ALL SELECT 'fhv' AS dataset, 'avg_duration' AS metric_name, CAST(avg_duration AS DOUBLE) AS metric_value FROM k_fhv
  UNION ALL SELECT 'fhv' AS dataset, 'unique_bases' AS metric_name, CAST(unique_bases AS DOUBLE) AS metric_value FROM k_fhv
  UNION ALL SELECT 'citibike' AS dataset, 'total_trips' AS metric_name, CAST(total_trips AS DOUBLE) AS metric_value FROM k_citibike
  UNION ALL SELECT 'citibike' AS dataset, 'avg_duration' AS metric_name, CAST(avg_duration AS DOUBLE) AS metric_value FROM k_citibike
  UNION ALL SELECT 'citibike' AS dataset, 'avg_distance_km' AS metric_name, CAST(avg_distance_km AS DOUBLE) AS metric_value FROM k_citibike
  UNION ALL SELECT 'citibike' AS dataset, 'member_trips' AS metric_name, CAST(member_trips AS DOUBLE) AS metric_value FROM k_citibike
  UNION ALL SELECT 'citibike' AS dataset, 'casual_trips' AS metric_name, CAST(casual_trips AS DOUBLE) AS metric_value FROM k_citibike
  UNION ALL SELECT 'citibike' AS dataset, 'electric_trips' AS metric_name, CAST(electric_trips AS DOUBLE) AS metric_value FROM k_citibike
  UNION ALL SELECT 'citibike' AS dataset, 'classic_trips' AS metric_name, CAST(classic_trips AS DOUBLE) AS metric_value FROM k_citibike)
SELECT dataset, metric_name, metric_value, '2025-01' AS data_month, TIMESTAMP '2025-02-01 00:00:00' AS recorded_at FROM l WHERE metric_value IS NOT NULL
