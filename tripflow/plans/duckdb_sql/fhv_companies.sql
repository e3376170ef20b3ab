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
SELECT company, count(*)::BIGINT AS trips, (sign(sum(dur_s)) * ((2 * abs(sum(dur_s)) * 100 + count(dur_s) * 60) // (2 * count(dur_s) * 60)))::DOUBLE / 100 AS avg_duration FROM t GROUP BY 1 ORDER BY trips DESC, company ASC NULLS LAST
