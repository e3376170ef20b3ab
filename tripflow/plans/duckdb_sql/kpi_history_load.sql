WITH rec AS (
  SELECT *, CAST(recorded_at AS DATE) AS load_date FROM kpi_loads WHERE metric_value IS NOT NULL),
store AS (
  SELECT dataset, metric_name, data_month, load_date,
         arg_max(metric_value, (recorded_at, load_id)) AS metric_value,
         min(recorded_at) AS recorded_at,
         CASE WHEN max(recorded_at) <> min(recorded_at) THEN max(recorded_at) END AS updated_at
  FROM rec GROUP BY dataset, metric_name, data_month, load_date)
SELECT * FROM store ORDER BY dataset, metric_name, data_month NULLS LAST, load_date NULLS LAST
