WITH valid AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT) AS dur_s
  FROM yellow_trips
  WHERE fare_amount BETWEEN 0.01 AND 500 AND trip_distance BETWEEN 0.01 AND 200
    AND passenger_count BETWEEN 1 AND 6
    AND tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-02-01 00:00:00'
), t AS (SELECT * FROM valid WHERE dur_s BETWEEN 60 AND 10800), s AS (
  SELECT count(*) FILTER (WHERE isodow(tpep_pickup_datetime) >= 6)::HUGEINT * 1000000 AS we,
         count(*) FILTER (WHERE isodow(tpep_pickup_datetime) < 6)::HUGEINT * 1000000 AS wd,
         8000000::HUGEINT AS we_days, 23000000::HUGEINT AS wd_days,
         sum(dur_s) FILTER (WHERE hour(tpep_pickup_datetime) BETWEEN 7 AND 9 OR hour(tpep_pickup_datetime) BETWEEN 16 AND 19)::HUGEINT * 1000000 AS rs,
         (count(dur_s) FILTER (WHERE hour(tpep_pickup_datetime) BETWEEN 7 AND 9 OR hour(tpep_pickup_datetime) BETWEEN 16 AND 19) * 60)::HUGEINT * 1000000 AS rn,
         sum(dur_s) FILTER (WHERE NOT (hour(tpep_pickup_datetime) BETWEEN 7 AND 9 OR hour(tpep_pickup_datetime) BETWEEN 16 AND 19))::HUGEINT * 1000000 AS os,
         (count(dur_s) FILTER (WHERE NOT (hour(tpep_pickup_datetime) BETWEEN 7 AND 9 OR hour(tpep_pickup_datetime) BETWEEN 16 AND 19)) * 60)::HUGEINT * 1000000 AS on_,
         sum(round(tip_amount * 1000000)::HUGEINT) FILTER (WHERE coalesce(payment_type = 1, false)) AS cs,
         count(tip_amount) FILTER (WHERE coalesce(payment_type = 1, false))::HUGEINT * 1000000 AS cn,
         sum(round(tip_amount * 1000000)::HUGEINT) FILTER (WHERE NOT coalesce(payment_type = 1, false)) AS xs,
         count(tip_amount) FILTER (WHERE NOT coalesce(payment_type = 1, false))::HUGEINT * 1000000 AS xn
  FROM t),
r AS (
SELECT 'weekend_daily_trips' AS contrast,
  CASE WHEN (we_days) <> 0 THEN (sign(we) * sign(we_days) * ((2 * abs(we) * 100 + abs(we_days)) // (2 * abs(we_days)))) END AS a100,
  CASE WHEN (wd_days) <> 0 THEN (sign(wd) * sign(wd_days) * ((2 * abs(wd) * 100 + abs(wd_days)) // (2 * abs(wd_days)))) END AS b100,
  CASE WHEN (we_days) > 0 AND (wd_days) > 0 THEN (sign(((we) * (wd_days) - (wd) * (we_days))) * ((2 * abs(((we) * (wd_days) - (wd) * (we_days))) * 100 + (we_days) * (wd_days)) // (2 * (we_days) * (wd_days)))) END AS d100,
  CASE WHEN (we_days) > 0 AND (wd_days) > 0 AND (wd) <> 0 THEN (sign(((we) * (wd_days) - (wd) * (we_days))) * sign(wd) * ((2 * abs(((we) * (wd_days) - (wd) * (we_days))) * 1000 + abs((we_days) * (wd))) // (2 * abs((we_days) * (wd))))) END AS p10
FROM s
UNION ALL
SELECT 'rush_duration' AS contrast,
  CASE WHEN (rn) <> 0 THEN (sign(rs) * sign(rn) * ((2 * abs(rs) * 100 + abs(rn)) // (2 * abs(rn)))) END AS a100,
  CASE WHEN (on_) <> 0 THEN (sign(os) * sign(on_) * ((2 * abs(os) * 100 + abs(on_)) // (2 * abs(on_)))) END AS b100,
  CASE WHEN (rn) > 0 AND (on_) > 0 THEN (sign(((rs) * (on_) - (os) * (rn))) * ((2 * abs(((rs) * (on_) - (os) * (rn))) * 100 + (rn) * (on_)) // (2 * (rn) * (on_)))) END AS d100,
  CASE WHEN (rn) > 0 AND (on_) > 0 AND (os) <> 0 THEN (sign(((rs) * (on_) - (os) * (rn))) * sign(os) * ((2 * abs(((rs) * (on_) - (os) * (rn))) * 1000 + abs((rn) * (os))) // (2 * abs((rn) * (os))))) END AS p10
FROM s
UNION ALL
SELECT 'card_tip' AS contrast,
  CASE WHEN (cn) <> 0 THEN (sign(cs) * sign(cn) * ((2 * abs(cs) * 100 + abs(cn)) // (2 * abs(cn)))) END AS a100,
  CASE WHEN (xn) <> 0 THEN (sign(xs) * sign(xn) * ((2 * abs(xs) * 100 + abs(xn)) // (2 * abs(xn)))) END AS b100,
  CASE WHEN (cn) > 0 AND (xn) > 0 THEN (sign(((cs) * (xn) - (xs) * (cn))) * ((2 * abs(((cs) * (xn) - (xs) * (cn))) * 100 + (cn) * (xn)) // (2 * (cn) * (xn)))) END AS d100,
  CASE WHEN (cn) > 0 AND (xn) > 0 AND (xs) <> 0 THEN (sign(((cs) * (xn) - (xs) * (cn))) * sign(xs) * ((2 * abs(((cs) * (xn) - (xs) * (cn))) * 1000 + abs((cn) * (xs))) // (2 * abs((cn) * (xs))))) END AS p10
FROM s)
SELECT contrast, a100::DOUBLE / 100 AS segment_a, b100::DOUBLE / 100 AS segment_b,
  d100::DOUBLE / 100 AS difference, p10::DOUBLE / 10 AS pct_difference FROM r
