SELECT (yellow_taxi.total_trips + green_taxi.total_trips + fhv.total_trips + citibike.total_trips)::BIGINT AS total_all_trips, yellow_taxi.total_trips AS yellow_taxi_total_trips, yellow_taxi.avg_fare AS yellow_taxi_avg_fare, yellow_taxi.avg_distance AS yellow_taxi_avg_distance, yellow_taxi.avg_duration_min AS yellow_taxi_avg_duration_min, yellow_taxi.avg_passengers AS yellow_taxi_avg_passengers, yellow_taxi.avg_tip AS yellow_taxi_avg_tip, yellow_taxi.total_base_fare AS yellow_taxi_total_base_fare, yellow_taxi.total_tips AS yellow_taxi_total_tips, yellow_taxi.total_tolls AS yellow_taxi_total_tolls, yellow_taxi.total_mta_tax AS yellow_taxi_total_mta_tax, yellow_taxi.total_congestion AS yellow_taxi_total_congestion, yellow_taxi.total_improvement AS yellow_taxi_total_improvement, yellow_taxi.total_revenue AS yellow_taxi_total_revenue, green_taxi.total_trips AS green_taxi_total_trips, green_taxi.avg_fare AS green_taxi_avg_fare, green_taxi.avg_distance AS green_taxi_avg_distance, green_taxi.total_revenue AS green_taxi_total_revenue, fhv.total_trips AS fhv_total_trips, fhv.avg_duration_min AS fhv_avg_duration_min, fhv.unique_bases AS fhv_unique_bases, citibike.total_trips AS citibike_total_trips, citibike.avg_duration_min AS citibike_avg_duration_min, citibike.member_trips AS citibike_member_trips, citibike.casual_trips AS citibike_casual_trips, citibike.electric_trips AS citibike_electric_trips, citibike.classic_trips AS citibike_classic_trips FROM (WITH r AS (
  SELECT *, (floor(epoch(tpep_dropoff_datetime) / 60)::BIGINT - floor(epoch(tpep_pickup_datetime) / 60)::BIGINT) AS dur_m FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200 AND passenger_count BETWEEN 1 AND 6 AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'),
t AS (SELECT * FROM r WHERE dur_m BETWEEN 1 AND 180)
SELECT count(*)::BIGINT AS total_trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(trip_distance * 1000000)::HUGEINT)) * ((2 * abs(sum(round(trip_distance * 1000000)::HUGEINT)) * 100 + count(trip_distance) * 1000000) // (2 * count(trip_distance) * 1000000)))::DOUBLE / 100 AS avg_distance,
  (sign(sum(dur_m)) * ((2 * abs(sum(dur_m)) * 100 + count(dur_m) * 1) // (2 * count(dur_m) * 1)))::DOUBLE / 100 AS avg_duration_min, (sign(sum(round(passenger_count * 1000000)::HUGEINT)) * ((2 * abs(sum(round(passenger_count * 1000000)::HUGEINT)) * 100 + count(passenger_count) * 1000000) // (2 * count(passenger_count) * 1000000)))::DOUBLE / 100 AS avg_passengers,
  (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) * 100 + count(tip_amount) * 1000000) // (2 * count(tip_amount) * 1000000)))::DOUBLE / 100 AS avg_tip, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_base_fare, (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_tips,
  (sign(sum(round(tolls_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tolls_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_tolls, (sign(sum(round(mta_tax * 1000000)::HUGEINT)) * ((2 * abs(sum(round(mta_tax * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_mta_tax,
  (sign(sum(round(congestion_surcharge * 1000000)::HUGEINT)) * ((2 * abs(sum(round(congestion_surcharge * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_congestion, (sign(sum(round(improvement_surcharge * 1000000)::HUGEINT)) * ((2 * abs(sum(round(improvement_surcharge * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_improvement,
  (sign(sum(round(total_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(total_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_revenue
FROM t) yellow_taxi, (SELECT count(*)::BIGINT AS total_trips, (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) * 100 + count(fare_amount) * 1000000) // (2 * count(fare_amount) * 1000000)))::DOUBLE / 100 AS avg_fare, (sign(sum(round(trip_distance * 1000000)::HUGEINT)) * ((2 * abs(sum(round(trip_distance * 1000000)::HUGEINT)) * 100 + count(trip_distance) * 1000000) // (2 * count(trip_distance) * 1000000)))::DOUBLE / 100 AS avg_distance,
  (sign(sum(round(total_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(total_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_revenue
FROM green_trips WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200 AND lpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00') green_taxi, (WITH t AS (
  SELECT *, (floor(epoch(dropOff_datetime) / 60)::BIGINT - floor(epoch(pickup_datetime) / 60)::BIGINT) AS dur_m FROM fhv_trips WHERE pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2025-02-01 00:00:00')
SELECT count(*)::BIGINT AS total_trips, (sign(sum(dur_m)) * ((2 * abs(sum(dur_m)) * 100 + count(dur_m) * 1) // (2 * count(dur_m) * 1)))::DOUBLE / 100 AS avg_duration_min,
  count(DISTINCT dispatching_base_num)::BIGINT AS unique_bases
FROM t WHERE dur_m BETWEEN 1 AND 300) fhv, (WITH parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), t AS (SELECT *, (floor(epoch(e_ts) / 60)::BIGINT - floor(epoch(s_ts) / 60)::BIGINT) AS dur_m FROM parsed)
SELECT count(*)::BIGINT AS total_trips, (sign(sum(dur_m)) * ((2 * abs(sum(dur_m)) * 100 + count(dur_m) * 1) // (2 * count(dur_m) * 1)))::DOUBLE / 100 AS avg_duration_min,
  count(*) FILTER (WHERE member_casual = 'member')::BIGINT AS member_trips,
  count(*) FILTER (WHERE member_casual = 'casual')::BIGINT AS casual_trips,
  count(*) FILTER (WHERE rideable_type = 'electric_bike')::BIGINT AS electric_trips,
  count(*) FILTER (WHERE rideable_type = 'classic_bike')::BIGINT AS classic_trips
FROM t WHERE dur_m BETWEEN 1 AND 180) citibike
