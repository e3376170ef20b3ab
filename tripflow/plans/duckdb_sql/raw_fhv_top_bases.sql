SELECT dispatching_base_num AS base, count(*)::BIGINT AS trips FROM fhv_trips WHERE pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY 1 ORDER BY trips DESC, base ASC NULLS LAST LIMIT 10
