WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), yl AS (SELECT CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided' END AS payment_label,
  CASE VendorID WHEN 1 THEN 'Creative Mobile Tech' WHEN 2 THEN 'VeriFone Inc' END AS vendor_label FROM t), parsed AS (
  SELECT *, CASE WHEN regexp_matches(started_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts, CASE WHEN regexp_matches(ended_at, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$') THEN TRY_CAST(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts FROM bike_trips
), bv AS (
  SELECT *, (epoch(date_trunc('second', e_ts))::BIGINT - epoch(date_trunc('second', s_ts))::BIGINT) AS dur_s FROM parsed
  WHERE s_ts >= TIMESTAMP '2025-01-01 00:00:00' AND s_ts < TIMESTAMP '2025-02-01 00:00:00'
    AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
), bt AS (SELECT * FROM bv WHERE dur_s BETWEEN 60 AND 10800),
c AS (
  SELECT 'yellow' AS dataset, 'payment_label' AS category, payment_label AS value, count(*) AS trips FROM yl GROUP BY 3
  UNION ALL SELECT 'yellow', 'vendor_label', vendor_label, count(*) FROM yl GROUP BY 3
  UNION ALL SELECT 'citibike', 'member_casual', member_casual, count(*) FROM bt GROUP BY 3
  UNION ALL SELECT 'citibike', 'rideable_type', rideable_type, count(*) FROM bt GROUP BY 3),
w AS (SELECT *, sum(trips) OVER (PARTITION BY dataset, category) AS total FROM c)
SELECT dataset, category, value, trips::BIGINT AS trips, CASE WHEN total > 0 THEN (sign(trips) * ((2 * abs(trips) * 100 * 10 + total) // (2 * total)))::DOUBLE / 10 END AS pct
FROM w ORDER BY dataset, category, trips DESC, value NULLS LAST
