SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, count(*)::BIGINT AS trips
FROM yellow_trips GROUP BY 1 ORDER BY 1 NULLS LAST
