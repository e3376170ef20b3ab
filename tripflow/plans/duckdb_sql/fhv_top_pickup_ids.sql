SELECT PUlocationID, count(*)::BIGINT AS trips FROM fhv_trips GROUP BY 1
ORDER BY trips DESC, PUlocationID ASC NULLS LAST LIMIT 5
