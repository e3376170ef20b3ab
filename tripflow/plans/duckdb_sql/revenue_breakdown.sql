WITH rec AS (
  SELECT *, CAST(recorded_at AS DATE) AS load_date FROM kpi_loads WHERE metric_value IS NOT NULL),
store AS (
  SELECT dataset, metric_name, data_month, load_date,
         arg_max(metric_value, (recorded_at, load_id)) AS metric_value,
         min(recorded_at) AS recorded_at,
         CASE WHEN max(recorded_at) <> min(recorded_at) THEN max(recorded_at) END AS updated_at
  FROM rec GROUP BY dataset, metric_name, data_month, load_date), latest AS (
  SELECT data_month, metric_name, arg_max(metric_value, (load_date, recorded_at)) AS v
  FROM store WHERE dataset = 'yellow' GROUP BY 1, 2)
SELECT p.data_month, p.metric_name AS component, p.v AS amount_usd,
  CASE WHEN tot.v IS NOT NULL AND tot.v <> 0 THEN
    (sign(round(p.v * 1000000)::HUGEINT * round(tot.v * 1000000)::HUGEINT) * ((2 * abs(round(p.v * 1000000)::HUGEINT) * 1000 + abs(round(tot.v * 1000000)::HUGEINT)) // (2 * abs(round(tot.v * 1000000)::HUGEINT))))::DOUBLE / 10
  END AS pct_of_total
FROM latest p LEFT JOIN latest tot ON tot.data_month IS NOT DISTINCT FROM p.data_month AND tot.metric_name = 'total_revenue'
WHERE p.metric_name IN ('total_base_fare', 'total_tips', 'total_congestion')
ORDER BY p.data_month NULLS LAST, amount_usd DESC, component
