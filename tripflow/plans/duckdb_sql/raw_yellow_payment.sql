SELECT payment_type AS payment_code,
  CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' ELSE 'Unknown' END AS payment_label,
  count(*)::BIGINT AS trips
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00' GROUP BY 1 ORDER BY trips DESC, payment_code ASC NULLS LAST
