WITH rec AS (
  SELECT *, CAST(recorded_at AS DATE) AS load_date FROM kpi_loads WHERE metric_value IS NOT NULL),
store AS (
  SELECT dataset, metric_name, data_month, load_date,
         arg_max(metric_value, (recorded_at, load_id)) AS metric_value,
         min(recorded_at) AS recorded_at,
         CASE WHEN max(recorded_at) <> min(recorded_at) THEN max(recorded_at) END AS updated_at
  FROM rec GROUP BY dataset, metric_name, data_month, load_date)
SELECT dataset, data_month,
  max(metric_value) FILTER (WHERE metric_name = 'total_trips') AS total_trips,
  max(metric_value) FILTER (WHERE metric_name = 'avg_fare') AS avg_fare,
  max(metric_value) FILTER (WHERE metric_name = 'total_revenue') AS total_revenue,
  max(metric_value) FILTER (WHERE metric_name = 'avg_duration') AS avg_duration,
  max(metric_value) FILTER (WHERE metric_name = 'avg_distance') AS avg_distance
FROM store GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
