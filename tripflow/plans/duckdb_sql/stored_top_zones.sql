WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, data_month, zone_id ORDER BY recorded_at DESC NULLS LAST, load_id DESC) AS rn
  FROM zone_loads)
SELECT dataset, data_month, zone_id, load_id, zone_name, trips, avg_fare, avg_dist, recorded_at FROM latest WHERE rn = 1
ORDER BY trips DESC NULLS LAST, dataset NULLS LAST, data_month NULLS LAST, zone_id NULLS LAST LIMIT 5
