SELECT hour(tpep_pickup_datetime)::INTEGER AS hour_of_day, sum(total_amount::DECIMAL(30,6))::DOUBLE AS revenue
FROM yellow_trips GROUP BY 1 ORDER BY 1 NULLS LAST
