SELECT (sign(sum(round(fare_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(fare_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS base_fare, (sign(sum(round(tip_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tip_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS tips, (sign(sum(round(tolls_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(tolls_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS tolls,
  (sign(sum(round(mta_tax * 1000000)::HUGEINT)) * ((2 * abs(sum(round(mta_tax * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS mta_tax, (sign(sum(round(congestion_surcharge * 1000000)::HUGEINT)) * ((2 * abs(sum(round(congestion_surcharge * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS congestion_surcharge,
  (sign(sum(round(improvement_surcharge * 1000000)::HUGEINT)) * ((2 * abs(sum(round(improvement_surcharge * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS improvement_surcharge, (sign(sum(round(total_amount * 1000000)::HUGEINT)) * ((2 * abs(sum(round(total_amount * 1000000)::HUGEINT)) + 1000000) // 2000000))::DOUBLE AS total_revenue
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
