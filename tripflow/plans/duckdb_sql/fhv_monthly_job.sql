WITH valid AS (
  SELECT f.*, (epoch(date_trunc('second', dropOff_datetime))::BIGINT - epoch(date_trunc('second', pickup_datetime))::BIGINT) AS dur_s,
         coalesce(b.company, 'Other TNC') AS company,
         coalesce(z.zone_name, 'Zone ' || CAST(CAST(f.PUlocationID AS INTEGER) AS VARCHAR)) AS pickup_zone
  FROM fhv_trips f
  LEFT JOIN fhv_bases b ON f.dispatching_base_num = b.dispatching_base_num
  LEFT JOIN zones z ON z.zone_id = CAST(f.PUlocationID AS INTEGER)
  WHERE f.pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND f.pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
    AND f.PUlocationID IS NOT NULL AND f.DOlocationID IS NOT NULL
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 18000)
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, CAST(PUlocationID AS INTEGER) AS PUlocationID,
  CAST(DOlocationID AS INTEGER) AS DOlocationID, SR_Flag, Affiliated_base_number, company, pickup_zone,
  coalesce((SELECT zd.zone_name FROM zones zd WHERE zd.zone_id = CAST(t.DOlocationID AS INTEGER)),
           'Zone ' || CAST(CAST(t.DOlocationID AS INTEGER) AS VARCHAR)) AS dropoff_zone,
  CASE WHEN SR_Flag = 1 THEN 'Shared' ELSE 'Solo' END AS shared_ride,
  dur_s::DOUBLE / 60.0 AS duration_min, hour(pickup_datetime)::INTEGER AS hour_of_day, day(pickup_datetime)::INTEGER AS day_of_month, (isodow(pickup_datetime) - 1)::INTEGER AS day_of_week_num, weekofyear(pickup_datetime)::INTEGER AS week_of_year, CASE WHEN isodow(pickup_datetime) >= 6 THEN 1 ELSE 0 END AS is_weekend, CASE WHEN hour(pickup_datetime) BETWEEN 7 AND 9 OR hour(pickup_datetime) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_rush_hour,
  'fhv' AS dataset, '2025-01' AS data_month, 'For-hire vehicle trip records 2025-01' AS data_source
FROM t
