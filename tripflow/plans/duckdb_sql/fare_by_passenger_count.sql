SELECT passenger_count, count(*)::BIGINT AS trips,
  CASE WHEN count(fare_amount) > 0 THEN sum(fare_amount::DECIMAL(30,6))::DOUBLE / count(fare_amount) END AS avg_fare
FROM yellow_trips GROUP BY 1 ORDER BY 1 NULLS LAST
