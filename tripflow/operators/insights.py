"""Cross-mode and single-mode analyses built from processed trips.

The heavy step of every analysis is a grouped count or sum over trips, done
once per mode with partial aggregation; what follows (shares, ranks, lags,
ratios, dense calendars) works on those few aggregated rows.  Dense grids
(24 hours, 7 x 24 cells, the dates of a month) are generated with
``spark.range`` rather than by pairing rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tripflow.functions import rounding as r
from tripflow.functions.geo import grid_cell
from tripflow.operators.curated import sorted_small, trips
from tripflow.operators.features import DURATION_SECONDS_SQL, duration_seconds
from tripflow.operators.lookups import with_zone_details
from tripflow.period import Period
from tripflow.sources.schemas import MODE_ORDER

AIRPORT_MARKERS = ("JFK", "LaGuardia", "Newark")
FARE_TIERS = ((30.0, "high"), (15.0, "mid"))
DEFAULT_DEMAND_THRESHOLDS = {
    "yellow": (("high", 190000), ("medium", 140000)),
    "fhv": (("high", 120000),),
    "citibike": (("high", 130000),),
}


def _mode_frame(spark: SparkSession, rows: Sequence[str] = MODE_ORDER) -> DataFrame:
    return spark.createDataFrame([(m, i) for i, m in enumerate(rows)], "dataset string, _ord int")


def stack_modes(by_mode: Mapping[str, DataFrame], fn) -> DataFrame:
    """Apply ``fn`` to each mode's trips and stack the results with a ``dataset`` column."""
    frames = [fn(df).withColumn("dataset", F.lit(mode)) for mode, df in by_mode.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- single-mode analyses ------------------------------------------------------------

def revenue_shares(revenue: DataFrame) -> DataFrame:
    """Each component of a one-row revenue report as a share of billed revenue."""
    parts = ["base_fare", "tips", "tolls", "mta_tax", "congestion_surcharge", "improvement_surcharge"]
    long = revenue.unpivot(["total_revenue"], parts, "component", "amount")
    pct = F.when(F.col("total_revenue") != 0,
                 r.round_div(r.as_decimal(F.col("amount")) * 100, r.as_decimal(F.col("total_revenue")), 1))
    return long.select("component", F.col("amount").cast("double").alias("amount"), pct.alias("pct_of_revenue"))


def zone_fare_ranking(top_zones: DataFrame) -> DataFrame:
    """Top zones re-ranked by mean fare, with a fare tier and an airport flag (k rows at most)."""
    w = Window.orderBy(F.col("avg_fare").desc_nulls_last(), F.col("PULocationID").asc_nulls_last())
    tier = F.when(F.col("avg_fare") > FARE_TIERS[0][0], FARE_TIERS[0][1]) \
        .when(F.col("avg_fare") > FARE_TIERS[1][0], FARE_TIERS[1][1]).otherwise("low")
    airport = None
    for marker in AIRPORT_MARKERS:
        part = F.col("zone_name").contains(marker)
        airport = part if airport is None else airport | part
    return (top_zones.coalesce(1).withColumn("fare_rank", F.row_number().over(w))
            .select("PULocationID", "zone_name", "trips", "avg_fare", "avg_dist", "fare_rank",
                    tier.alias("fare_tier"), F.when(airport, 1).otherwise(0).alias("is_airport"))
            .orderBy("fare_rank"))


def zone_hotspots(t: DataFrame, zones: DataFrame, k: int | None = None) -> DataFrame:
    agg = t.groupBy("PULocationID").agg(trips(), r.mean_of(r.col("fare_amount"), 2).alias("avg_fare"))
    placed = with_zone_details(agg, zones, "PULocationID")
    ordered = placed.select("PULocationID", "trips", "avg_fare", "zone_name", "latitude", "longitude",
                            "zone_type").orderBy(F.col("trips").desc(), F.col("PULocationID").asc_nulls_last())
    return ordered.limit(k) if k is not None else ordered


def demand_heatmap(t: DataFrame, period: "Period | str") -> DataFrame:
    """Mean trips per date for each weekday and hour of the month, as a dense 7 x 24 grid."""
    p = Period.parse(period)
    spark = t.sparkSession
    counts = t.groupBy("day_of_week_num", "hour_of_day").agg(trips())
    grid = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("day_of_week_num"),
                                      (F.col("id") % 24).cast("int").alias("hour_of_day"))
    days = None
    for dow, n in p.weekday_counts().items():
        days = F.when(F.col("day_of_week_num") == dow, F.lit(n)) if days is None else days.when(
            F.col("day_of_week_num") == dow, F.lit(n))
    joined = grid.join(counts, ["day_of_week_num", "hour_of_day"], "left")
    filled = joined.select("day_of_week_num", "hour_of_day",
                           F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
                           days.cast("int").alias("days"))
    return sorted_small(filled.withColumn("trips_per_day", r.round_div(F.col("trips"), F.col("days"), 2)),
                        "day_of_week_num", "hour_of_day")


def airport_premium(t: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fare of each airport zone against all kept trips.

    The trips are aggregated once, per pickup zone.  Airport zones without trips
    are added to that aggregate with zero counts, and the totals over all trips
    are window sums over the aggregated zone rows, so the trips are scanned once.
    """
    money = DecimalType(38, 6)
    per_zone = t.groupBy("PULocationID").agg(trips(), r.exact_sum(r.col("fare_amount")).alias("_fs"),
                                              F.count("fare_amount").alias("_fn"))
    airports = zones.filter(F.col("zone_type") == "airport").select("zone_id", "zone_name")
    padded = per_zone.unionByName(airports.select(
        F.col("zone_id").alias("PULocationID"), F.lit(0).cast("long").alias("trips"),
        F.lit(None).cast(money).alias("_fs"), F.lit(0).cast("long").alias("_fn")))
    every = Window.partitionBy()
    zone_rows = (padded.groupBy("PULocationID")
                 .agg(F.sum("trips").alias("trips"), F.sum("_fs").alias("_fs"), F.sum("_fn").alias("_fn"))
                 .select("*", F.sum("trips").over(every).alias("_all"), F.sum("_fs").over(every).alias("_all_fs"),
                         F.sum("_fn").over(every).alias("_all_fn")))
    joined = airports.join(zone_rows, F.col("PULocationID") == F.col("zone_id"), "inner")
    multiple = r.round_div(r.mean_value(F.col("_fs"), F.col("_fn")), r.mean_value(F.col("_all_fs"), F.col("_all_fn")),
                           2, scale=12)
    n = F.col("trips").cast("long")
    return sorted_small(joined.select(
        F.col("zone_id"), F.col("zone_name"), n.alias("trips"),
        r.round_div(F.col("_fs"), F.col("_fn"), 2).alias("avg_fare"),
        F.when(F.col("_fn") > 0, multiple).alias("fare_multiple"),
        F.when(F.col("_all") > 0, r.pct(n, F.col("_all"), 2)).alias("trip_share_pct")), "zone_id")


def daily_anomalies(t: DataFrame, period: "Period | str", start_col: str, threshold: float = 20.0) -> DataFrame:
    """Per date: trips against the month's daily mean and the day before."""
    p = Period.parse(period)
    spark = t.sparkSession
    counts = t.groupBy(F.to_date(F.col(start_col)).alias("trip_date")).agg(trips())
    dates = spark.range(p.n_days).select(F.date_add(F.lit(p.start.date()), F.col("id").cast("int")).alias("trip_date"))
    n_dates = p.n_days
    daily = dates.join(counts, "trip_date", "left").select(
        "trip_date", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")).coalesce(1)
    whole = Window.partitionBy()
    ordered = Window.orderBy("trip_date")
    total = F.sum("trips").over(whole)
    prev = F.lag("trips").over(ordered)
    excess = F.col("trips") * n_dates - total  # n * (trips - mean)
    out = daily.select(
        "trip_date", "trips",
        F.when(total > 0, r.round_div(excess * 100, total, 1)).alias("deviation_pct"),
        F.when(prev > 0, r.round_div((F.col("trips") - prev) * 100, prev, 1)).alias("change_pct"),
        F.when(F.col("trips") == F.min("trips").over(whole), 1).otherwise(0).alias("is_lowest"),
        F.when((total > 0) & (F.abs(excess) * 100 > F.lit(threshold) * total), 1).otherwise(0).alias("is_anomaly"))
    return out.sortWithinPartitions("trip_date")


def _contrast(name: str, sa: Column, na: Column, sb: Column, nb: Column) -> Column:
    """segment_a = sa/na, segment_b = sb/nb, their difference and percentage difference, exactly rounded."""
    a, b = r.mean_value(sa, na), r.mean_value(sb, nb)
    return F.struct(
        F.lit(name).alias("contrast"),
        r.round_div(sa, na, 2).alias("segment_a"),
        r.round_div(sb, nb, 2).alias("segment_b"),
        r.round_value(a - b, 2).alias("difference"),
        r.round_div((a - b) * 100, b, 1, scale=12).alias("pct_difference"))


def segment_contrast(t: DataFrame, period: "Period | str") -> DataFrame:
    """Weekend against weekday daily trips, rush against other durations, card against other tips."""
    p = Period.parse(period)
    weekend_dates = sum(n for d, n in p.weekday_counts().items() if d >= 5)
    weekday_dates = p.n_days - weekend_dates
    secs = duration_seconds()
    rush = F.col("is_rush_hour") == 1
    card = F.coalesce(F.col("payment_type") == 1, F.lit(False))
    sums = t.agg(
        F.count_if(F.col("is_weekend") == 1).alias("we"), F.count_if(F.col("is_weekend") != 1).alias("wd"),
        F.sum(F.when(rush, secs)).alias("rs"), F.count(F.when(rush, secs)).alias("rn"),
        F.sum(F.when(~rush, secs)).alias("os"), F.count(F.when(~rush, secs)).alias("on"),
        r.exact_sum(CARD_TIP_SQL).alias("cs"), F.count(F.when(card, F.col("tip_amount"))).alias("cn"),
        r.exact_sum(OTHER_TIP_SQL).alias("xs"),
        F.count(F.when(~card, F.col("tip_amount"))).alias("xn"))
    rows = F.array(
        _contrast("weekend_daily_trips", F.col("we"), F.lit(weekend_dates), F.col("wd"), F.lit(weekday_dates)),
        _contrast("rush_duration", F.col("rs"), F.col("rn") * 60, F.col("os"), F.col("on") * 60),
        _contrast("card_tip", F.col("cs"), F.col("cn"), F.col("xs"), F.col("xn")))
    return sums.select(F.inline(rows))


CARD_TIP_SQL = "CASE WHEN coalesce(`payment_type` = 1, false) THEN `tip_amount` END"
OTHER_TIP_SQL = "CASE WHEN NOT coalesce(`payment_type` = 1, false) THEN `tip_amount` END"

CORRELATION_PAIRS = (("trip_distance", "fare_amount"), ("hour_of_day", "duration_min"), ("trip_distance", "tip_amount"))


def trip_correlations(t: DataFrame, pairs: Sequence[tuple[str, str]] = CORRELATION_PAIRS) -> DataFrame:
    """Pearson r and least-squares slope per pair, over rows where both values are present."""
    aggs, rows = [], []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv, yv = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.covar_samp(xv, yv).alias(f"c{i}"),
                 F.var_samp(xv).alias(f"vx{i}"), F.var_samp(yv).alias(f"vy{i}")]
        r_val = F.when((F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0),
                       F.col(f"c{i}") / F.sqrt(F.col(f"vx{i}") * F.col(f"vy{i}")))
        slope = F.when(F.col(f"vx{i}") > 0, F.col(f"c{i}") / F.col(f"vx{i}"))
        rows.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").cast("long").alias("n"),
                             F.when(F.col(f"n{i}") >= 2, r_val).alias("pearson_r"),
                             F.when(F.col(f"n{i}") >= 2, slope).alias("slope")))
    return t.agg(*aggs).select(F.inline(F.array(*rows)))


def pickup_density(t: DataFrame, cell_m: float = 150.0, ref_lat: float = 40.73) -> DataFrame:
    cx, cy = grid_cell(F.col("start_lat"), F.col("start_lng"), cell_m, ref_lat)
    return t.groupBy(cx.cast("long").alias("cell_x"), cy.cast("long").alias("cell_y")).agg(trips())


def per_column_counts(t: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trips per value of each column in one pass: grouping sets, one set per column.

    Returns ``category`` (the column name), ``value`` (as text; NULL is a value
    of its own) and ``trips``; ``grouping_id`` tells a NULL value from a
    column that is not grouped in that row.
    """
    cols = list(columns)
    n = len(cols)
    gid = F.grouping_id(*cols)
    agg = t.groupingSets([[c] for c in cols], *cols).agg(trips(), gid.alias("_gid"))
    category, value = None, None
    for i, c in enumerate(cols):
        mine = F.col("_gid") == ((1 << n) - 1 - (1 << (n - 1 - i)))
        category = F.when(mine, F.lit(c)) if category is None else category.when(mine, F.lit(c))
        value = F.when(mine, F.col(c).cast("string")) if value is None else value.when(mine, F.col(c).cast("string"))
    return agg.select(category.alias("category"), value.alias("value"), "trips")


def category_shares(by_dataset: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Trips and share per value of each category column, within each dataset (one pass per dataset)."""
    frames = [per_column_counts(t, columns).select(F.lit(dataset).alias("dataset"), "category", "value", "trips")
              for dataset, (t, columns) in by_dataset.items()]
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    w = Window.partitionBy("dataset", "category")
    return (stacked.withColumn("pct", r.pct(F.col("trips"), F.sum("trips").over(w), 1))
            .orderBy("dataset", "category", F.col("trips").desc(), F.col("value").asc_nulls_last()))


# ---- cross-mode analyses -------------------------------------------------------------

def hourly_counts(by_mode: Mapping[str, DataFrame]) -> DataFrame:
    """Trips per dataset and hour of day (hours with trips only)."""
    return stack_modes(by_mode, lambda t: t.groupBy("hour_of_day").agg(trips()))


def hourly_by_mode(by_mode: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(by_mode.values())).sparkSession
    modes = list(by_mode)
    wide = hourly_counts(by_mode).groupBy("hour_of_day").pivot("dataset", modes).agg(F.first("trips"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    return sorted_small(hours.join(wide, "hour_of_day", "left").select(
        "hour_of_day", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in modes]), "hour_of_day")


def hourly_demand_tiers(by_mode: Mapping[str, DataFrame],
                        thresholds: Mapping[str, Sequence[tuple[str, int]]] | None = None) -> DataFrame:
    thresholds = DEFAULT_DEMAND_THRESHOLDS if thresholds is None else thresholds
    counts = hourly_counts(by_mode)
    tier = F.lit(None).cast("string")
    for dataset, bands in thresholds.items():
        band = None
        for name, floor in sorted(bands, key=lambda b: -b[1]):
            band = F.when(F.col("trips") >= floor, name) if band is None else band.when(F.col("trips") >= floor, name)
        band = band.otherwise("low")
        tier = F.when(F.col("dataset") == dataset, band).otherwise(tier)
    return counts.select("dataset", "hour_of_day", "trips", tier.alias("tier")) \
                 .orderBy("dataset", "hour_of_day")


def mode_share(by_mode: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(by_mode.values())).sparkSession
    per = stack_modes(by_mode, lambda t: t.agg(trips(), F.sum(duration_seconds()).alias("_s"),
                                               F.count(duration_seconds()).alias("_n")))
    modes = _mode_frame(spark, list(by_mode))
    joined = modes.join(per, "dataset", "left").coalesce(1)
    n = F.coalesce(F.col("trips"), F.lit(0)).cast("long")
    total = F.sum(n).over(Window.partitionBy())
    return (joined.select("dataset", "_ord", n.alias("trips"),
                          F.when(total > 0, r.pct(n, total, 1)).alias("share_pct"),
                          r.round_div(F.col("_s"), F.col("_n") * 60, 2).alias("avg_duration"))
            .sortWithinPartitions("_ord").drop("_ord"))


def mode_figures(t: DataFrame, taxi: bool) -> DataFrame:
    measures = [F.count(F.lit(1)).cast("double").alias("trips")]
    if taxi:
        measures += [r.mean_of(r.col("fare_amount"), 2).alias("avg_fare"),
                     r.mean_of(r.col("trip_distance"), 2).alias("avg_distance")]
    measures.append(r.mean_minutes(DURATION_SECONDS_SQL, 2).alias("avg_duration"))
    wide = t.agg(*measures)
    return wide.unpivot([], wide.columns, "metric", "value")


def mode_comparison(by_mode: Mapping[str, DataFrame], baseline: str = "yellow") -> DataFrame:
    """Each mode's figures against the baseline mode's; the baseline comes from a window over the figures."""
    figures = stack_modes(by_mode, lambda t: mode_figures(t, "fare_amount" in t.columns))
    bv = F.max(F.when(F.col("dataset") == baseline, F.col("value"))).over(Window.partitionBy("metric"))
    with_base = figures.withColumn("baseline_value", bv)
    base = F.col("baseline_value")
    ok = base.isNotNull() & (base != 0)
    ratio = F.when(ok, r.round_div(r.as_decimal(F.col("value")), r.as_decimal(base), 2))
    diff = F.when(ok, r.round_div((r.as_decimal(F.col("value")) - r.as_decimal(base)) * 100, r.as_decimal(base), 1))
    return with_base.select("dataset", "metric", "value", "baseline_value", ratio.alias("ratio"),
                           diff.alias("pct_diff")).orderBy("dataset", "metric")


def peak_periods(by_mode: Mapping[str, DataFrame]) -> DataFrame:
    """Busiest hour and weekday per mode; one pass per mode counts both."""
    counts = stack_modes(by_mode, lambda t: per_column_counts(t, ["hour_of_day", "day_of_week_num"]))
    slot = F.col("value").cast("int")
    peaks = counts.groupBy("dataset").agg(
        F.max_by(F.when(F.col("category") == "hour_of_day", slot),
                 F.when(F.col("category") == "hour_of_day", F.struct(F.col("trips"), -slot))).alias("peak_hour"),
        F.max(F.when(F.col("category") == "hour_of_day", F.col("trips"))).alias("peak_hour_trips"),
        F.max_by(F.when(F.col("category") == "day_of_week_num", slot),
                 F.when(F.col("category") == "day_of_week_num", F.struct(F.col("trips"), -slot))).alias("peak_dow"),
        F.max(F.when(F.col("category") == "day_of_week_num", F.col("trips"))).alias("peak_dow_trips"))
    return peaks.select("dataset", "peak_hour", "peak_hour_trips", "peak_dow", "peak_dow_trips").orderBy("dataset")


def mode_hour_grid(spark: SparkSession, modes: Sequence[str]) -> DataFrame:
    """Dense (dataset, hour_of_day) grid generated from a range, 24 rows per mode."""
    names = F.array(*[F.lit(m) for m in modes])
    idx = (F.col("id") / 24).cast("int")
    return spark.range(len(modes) * 24).select(F.element_at(names, idx + 1).alias("dataset"), idx.alias("_ord"),
                                               (F.col("id") % 24).cast("int").alias("hour_of_day"))


def hourly_growth(by_mode: Mapping[str, DataFrame], hours: int = 2) -> DataFrame:
    spark = next(iter(by_mode.values())).sparkSession
    counts = hourly_counts(by_mode)
    dense = (mode_hour_grid(spark, list(by_mode))
             .join(counts, ["dataset", "hour_of_day"], "left")
             .select("dataset", "_ord", "hour_of_day", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")))
    w = Window.partitionBy("dataset").orderBy("hour_of_day")
    prev = F.lag("trips", hours).over(w)
    return (dense.select("dataset", "_ord", "hour_of_day", "trips", prev.alias("prev_trips"))
            .withColumn("pct_change", F.when(F.col("prev_trips") > 0,
                                             r.round_div((F.col("trips") - F.col("prev_trips")) * 100,
                                                         F.col("prev_trips"), 1)))
            .orderBy("_ord", "hour_of_day").drop("_ord"))


def time_band_modes(by_mode: Mapping[str, DataFrame], start: int = 6, end: int = 8) -> DataFrame:
    spark = next(iter(by_mode.values())).sparkSession
    per = stack_modes(by_mode, lambda t: t.agg(
        F.count_if((F.col("hour_of_day") >= start) & (F.col("hour_of_day") < end)).alias("trips")))
    joined = _mode_frame(spark, list(by_mode)).join(per, "dataset", "left").coalesce(1)
    n = F.coalesce(F.col("trips"), F.lit(0)).cast("long")
    ranked = joined.select("dataset", "_ord", n.alias("trips"))
    return (ranked.withColumn("rank", F.rank().over(Window.orderBy(F.col("trips").desc())).cast("int"))
            .sortWithinPartitions("rank", "_ord").drop("_ord"))


def month_over_month(valid_by_mode: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Trips per dataset and start month, with the change from the calendar month before.

    The previous month's count comes from a window over each dataset's monthly
    rows, used only when that row is exactly one calendar month earlier.
    """
    frames = []
    for mode, (df, start_col) in valid_by_mode.items():
        frames.append(df.groupBy(F.trunc(F.col(start_col), "month").alias("_m")).agg(trips())
                      .withColumn("dataset", F.lit(mode)))
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    w = Window.partitionBy("dataset").orderBy("_m")
    adjacent = F.lag("_m").over(w) == F.add_months(F.col("_m"), -1)
    prev = F.when(adjacent, F.lag("trips").over(w))
    with_prev = counts.select("dataset", "_m", "trips", prev.alias("prev_trips"))
    return (with_prev.select("dataset", F.date_format(F.col("_m"), "yyyy-MM").alias("month"), "trips", "prev_trips",
                             F.when(F.col("prev_trips") > 0,
                                    r.round_div((F.col("trips") - F.col("prev_trips")) * 100, F.col("prev_trips"), 1))
                             .alias("pct_change"))
            .orderBy("dataset", "month"))


def weekly_kpis(by_mode: Mapping[str, DataFrame]) -> DataFrame:
    """Per mode and ISO week of the month's valid trips: trips, mean duration, share of the month."""
    per = stack_modes(by_mode, lambda t: t.groupBy("week_of_year").agg(
        trips(), F.sum(duration_seconds()).alias("_s"), F.count(duration_seconds()).alias("_n")))
    month = Window.partitionBy("dataset")
    return (per.select("dataset", "week_of_year", "trips",
                       r.round_div(F.col("_s"), F.col("_n") * 60, 2).alias("avg_duration"),
                       r.pct(F.col("trips"), F.sum("trips").over(month), 1).alias("share_pct"))
            .orderBy("dataset", "week_of_year"))


def station_balance(t: DataFrame) -> DataFrame:
    """Per bike station name: rides leaving, rides arriving and the net flow (arrivals minus departures).

    Departures and arrivals are counted in one grouping-sets pass over the
    rides, then folded into one row per station name.
    """
    counts = per_column_counts(t, ["start_station_name", "end_station_name"])
    out = F.when(F.col("category") == "start_station_name", F.col("trips")).otherwise(0)
    inn = F.when(F.col("category") == "end_station_name", F.col("trips")).otherwise(0)
    both = counts.groupBy(F.col("value").alias("station")).agg(F.sum(out).alias("departures"),
                                                               F.sum(inn).alias("arrivals"))
    return (both.select("station", F.col("departures").cast("long").alias("departures"),
                        F.col("arrivals").cast("long").alias("arrivals"),
                        (F.col("arrivals") - F.col("departures")).cast("long").alias("net_flow"))
            .orderBy(F.col("net_flow").asc(), F.col("station").asc_nulls_last()))