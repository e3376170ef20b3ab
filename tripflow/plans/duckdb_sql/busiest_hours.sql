WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, hour_of_day, data_month
                               ORDER BY recorded_at ASC NULLS LAST, load_id ASC) AS rn
  FROM hourly_loads
  WHERE dataset IS NOT NULL AND hour_of_day IS NOT NULL AND hour_of_day BETWEEN 0 AND 23),
ht AS (SELECT load_id, dataset, hour_of_day, data_month, trips, avg_fare, avg_tip, avg_duration, recorded_at FROM ranked WHERE rn = 1)
SELECT hour_of_day, trips FROM ht WHERE dataset = 'yellow' AND data_month = '2025-01'
ORDER BY trips DESC NULLS LAST, hour_of_day LIMIT 5
