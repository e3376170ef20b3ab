WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), rev AS (
  SELECT sum(round(fare_amount * 1000000)::HUGEINT) AS base_fare, sum(round(tip_amount * 1000000)::HUGEINT) AS tips, sum(round(tolls_amount * 1000000)::HUGEINT) AS tolls,
    sum(round(mta_tax * 1000000)::HUGEINT) AS mta_tax, sum(round(congestion_surcharge * 1000000)::HUGEINT) AS congestion_surcharge,
    sum(round(improvement_surcharge * 1000000)::HUGEINT) AS improvement_surcharge, sum(round(total_amount * 1000000)::HUGEINT) AS total FROM t),
whole AS (SELECT (sign(base_fare) * ((2 * abs(base_fare) + 1000000) // 2000000))::DOUBLE AS base_fare, (sign(tips) * ((2 * abs(tips) + 1000000) // 2000000))::DOUBLE AS tips, (sign(tolls) * ((2 * abs(tolls) + 1000000) // 2000000))::DOUBLE AS tolls, (sign(mta_tax) * ((2 * abs(mta_tax) + 1000000) // 2000000))::DOUBLE AS mta_tax,
  (sign(congestion_surcharge) * ((2 * abs(congestion_surcharge) + 1000000) // 2000000))::DOUBLE AS congestion_surcharge, (sign(improvement_surcharge) * ((2 * abs(improvement_surcharge) + 1000000) // 2000000))::DOUBLE AS improvement_surcharge,
  (sign(total) * ((2 * abs(total) + 1000000) // 2000000))::DOUBLE AS total_revenue FROM rev),
long AS (UNPIVOT whole ON base_fare, tips, tolls, mta_tax, congestion_surcharge, improvement_surcharge INTO NAME component VALUE amount)
SELECT component, amount,
  CASE WHEN total_revenue <> 0 THEN (sign(amount::HUGEINT * total_revenue::HUGEINT) * ((2 * abs(amount::HUGEINT) * 1000 + abs(total_revenue::HUGEINT)) // (2 * abs(total_revenue::HUGEINT))))::DOUBLE / 10 END AS pct_of_revenue
FROM long
