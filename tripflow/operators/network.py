"""The network of bike stations: how much the flow of rides leads to each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripflow.sources.sinks import sink_report

DAMPING = 0.85
#: Largest error of a rank, as a share of the least rank that a station can have.
TOLERANCE = 2e-5


def station_ranks(pairs: DataFrame, out_dir: str) -> DataFrame:
    """The PageRank of every station, with the trips of ``station_pairs`` as weights.

    Each round passes the ranks on along all pairs and is written to ``out_dir``, so a
    plan holds one round only.  Stations where no ride starts pass theirs to all.
    """
    spark = pairs.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(sink_report(df, out_dir, name))

    pairs = kept(pairs.select("start_station_name", "end_station_name", "trips"), "pairs")
    leaving = pairs.groupBy("start_station_name").agg(F.sum("trips").alias("leaving"))
    shares = kept(pairs.join(leaving, "start_station_name").select(
        F.col("start_station_name").alias("origin"), F.col("end_station_name").alias("station_name"),
        (F.col("trips") / F.col("leaving")).alias("share")), "shares")
    names = shares.select(F.explode(F.array("origin", "station_name")).alias("station_name")).distinct()
    state = kept(names.withColumn("received", F.lit(0.0)), "round-0")
    number = state.count()
    total, done = 0.0, 0
    while number:
        rank = (1 - DAMPING) / number + DAMPING * (F.col("received") + (1 - total) / number)
        ranks = state.select(F.col("station_name").alias("origin"), rank.alias("rank"))
        flow = shares.join(ranks, "origin").groupBy("station_name").agg(F.sum(F.col("rank") * F.col("share")).alias("now"))
        after = state.join(flow, "station_name", "left").select(
            "station_name", F.coalesce("now", F.lit(0.0)).alias("received"), F.col("received").alias("before"))
        sums = Observation()
        done += 1
        state = kept(after.observe(sums, F.sum("received").alias("total"), F.sum(F.abs(F.col("received") - F.col("before"))).alias("moved")),
                     f"round-{done}")
        total = sums.get["total"]
        # Later rounds move the ranks by this much at most, all stations together.
        if 2 * DAMPING * sums.get["moved"] / (1 - DAMPING) <= TOLERANCE * (1 - DAMPING) / number:
            break
    rank = (1 - DAMPING) / max(1, number) + DAMPING * (F.col("received") + (1 - total) / max(1, number))
    return state.select("station_name", rank.alias("rank"))
