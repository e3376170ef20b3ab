"""Incremental yellow hourly report over trip files that keep arriving.

The stream reads new Parquet files from a folder, applies the monthly job's
row rules, and keeps per-hour running totals in Spark's state store: trip
count and exact sums and counts of fare, tip and duration.  The totals are
mergeable, so the arrival order of rows and files does not matter and a row
counts however late it comes; the state holds at most 24 keys, so no
watermark is needed to bound it.

Each micro-batch writes the complete 24-row state to the result table as
its own ``batch_id`` partition, with dynamic partition overwrite, so a batch
replayed after a restart replaces its own output.  Offsets and state live in
the checkpoint folder: a restarted query resumes after the last committed
batch, neither losing nor double counting a row.  Readers take the latest
batch and round the totals with the same exact rules as the batch report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripflow.functions import rounding as r
from tripflow.functions import timecols as tc
from tripflow.operators.cleaning import clean
from tripflow.period import Period
from tripflow.sources.readers import conform, try_read
from tripflow.sources.schemas import YELLOW


def hourly_state(trips: DataFrame, period: "Period | str") -> DataFrame:
    """Per-hour mergeable totals of the month's valid yellow trips (batch or stream)."""
    kept = clean(conform(trips, YELLOW.schema), YELLOW, period)
    seconds = tc.elapsed_seconds(F.col(YELLOW.start), F.col(YELLOW.end))
    return (kept.groupBy(F.hour(F.col(YELLOW.start)).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 r.exact_sum(r.col("fare_amount")).alias("fare_sum"), F.count("fare_amount").alias("fare_n"),
                 r.exact_sum(r.col("tip_amount")).alias("tip_sum"), F.count("tip_amount").alias("tip_n"),
                 F.sum(seconds).alias("sec_sum"), F.count(seconds).alias("sec_n")))


def finalize_hourly(state: DataFrame) -> DataFrame:
    """The hourly report from per-hour totals."""
    return (state.select("hour_of_day", F.col("trips").cast("long").alias("trips"),
                         r.round_div(F.col("fare_sum"), F.col("fare_n"), 2).alias("avg_fare"),
                         r.round_div(F.col("tip_sum"), F.col("tip_n"), 2).alias("avg_tip"),
                         r.round_div(F.col("sec_sum"), F.col("sec_n") * 60, 2).alias("avg_duration"))
            .coalesce(1).sortWithinPartitions("hour_of_day"))


def start_hourly_stream(spark: SparkSession, source: str, period: "Period | str", checkpoint: str, result: str,
                        schema: StructType | None = None,
                        files_per_batch: int | None = None, available_now: bool = True,
                        totals: Callable[[DataFrame, "Period | str"], DataFrame] = hourly_state) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops.

    ``totals`` makes the running totals that are kept; their keys must be few.

    ``source`` is a folder or a pattern of files and folders.  ``schema`` is the
    files' schema (read from the files when omitted; the declared yellow schema
    while there are none).
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if schema is None:
        try:
            schema = spark.read.parquet(source).schema
        except AnalysisException:
            schema = YELLOW.schema
    stream = reader.schema(schema).parquet(source)
    state = totals(stream, period)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A shuffle to one file: coalesce would load every partition of the state in a single task.
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(result))

    writer = (state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_totals(spark: SparkSession, result: str) -> DataFrame:
    """The running totals of the latest committed batch."""
    table = spark.read.parquet(result)
    latest = table.agg(F.max("batch_id")).scalar()
    return table.filter(F.col("batch_id") == latest).drop("batch_id")


def read_hourly_result(spark: SparkSession, result: str) -> DataFrame:
    """The hourly report from the latest committed batch of the result table."""
    return finalize_hourly(latest_totals(spark, result))


def run_stream(spark: SparkSession, source: str, period: "Period | str", checkpoint: str, result: str,
               files_per_batch: int | None = None,
               totals: Callable[[DataFrame, "Period | str"], DataFrame] = hourly_state) -> DataFrame:
    """Process every file available now, then return the running totals, none before the first file."""
    query = start_hourly_stream(spark, source, period, checkpoint, result, files_per_batch=files_per_batch, totals=totals)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if try_read(spark, result) is None:
        return totals(spark.createDataFrame([], YELLOW.schema), period)
    return latest_totals(spark, result)


def run_hourly_stream(spark: SparkSession, source: str, period: "Period | str", checkpoint: str, result: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Process every file available now, then return the current hourly report, empty before the first file."""
    return finalize_hourly(run_stream(spark, source, period, checkpoint, result, files_per_batch))
