"""The streaming hourly report equals the batch report whatever the file order, across restarts."""

from __future__ import annotations

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from tripflow.plans import queries as q
from tripflow.streaming.hourly import hourly_state, read_hourly_result, run_stream, start_hourly_stream


def test_stream_matches_batch_across_restarts(spark, small, scratch):
    table = pq.read_table(Path(small) / "yellow_trips.parquet")
    hours = pc.hour(table["tpep_pickup_datetime"])
    # late rows: the afternoon arrives first, the morning after it, repeats in a third file
    parts = [table.filter(pc.fill_null(pc.greater_equal(hours, 12), True)),
             table.filter(pc.fill_null(pc.less(hours, 12), False)),
             table.slice(0, 200)]
    source, checkpoint, result = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out"
    Path(source).mkdir()
    for i, part in enumerate(parts):
        pq.write_table(part, f"{source}/part-{i}.parquet")
        query = start_hourly_stream(spark, source, "2025-01", checkpoint, result, schema=None)
        query.awaitTermination()
        assert query.exception() is None
    # a restart with no new file changes nothing
    start_hourly_stream(spark, source, "2025-01", checkpoint, result).awaitTermination()
    streamed = [tuple(r) for r in read_hourly_result(spark, result).collect()]

    batch_dir = Path(scratch, "batch")
    batch_dir.mkdir()
    pq.write_table(parts[0], batch_dir / "a.parquet")
    pq.write_table(parts[1], batch_dir / "b.parquet")
    pq.write_table(parts[2], batch_dir / "c.parquet")
    stacked = spark.read.parquet(str(batch_dir))
    from tripflow.operators import curated
    from tripflow.plans.monthly import processed_plan
    from tripflow.sources.readers import conform
    from tripflow.sources.schemas import YELLOW
    expected = [tuple(r) for r in curated.yellow_hourly(processed_plan(conform(stacked, YELLOW.schema), "yellow",
                                                                      "2025-01")).collect()]
    assert streamed == expected
    single = [tuple(r) for r in q.yellow_hourly(spark, small).collect()]
    assert sum(r[1] for r in streamed) > sum(r[1] for r in single)


def test_stream_can_start_before_any_file_arrives(spark, small, scratch):
    source = Path(scratch, "empty")
    source.mkdir()
    query = start_hourly_stream(spark, str(source), "2025-01", f"{scratch}/ck", f"{scratch}/out")
    query.awaitTermination()
    assert query.exception() is None
    table = pq.read_table(Path(small) / "yellow_trips.parquet")
    pq.write_table(table, source / "first.parquet")
    start_hourly_stream(spark, str(source), "2025-01", f"{scratch}/ck", f"{scratch}/out").awaitTermination()
    got = [tuple(r) for r in read_hourly_result(spark, f"{scratch}/out").collect()]
    assert got == [tuple(r) for r in q.yellow_hourly(spark, small).collect()]


def test_partitions_of_the_state_are_kept_by_tasks_of_their_own(spark, small, scratch):
    task = F.udf(lambda hour: TaskContext.get().taskAttemptId(), "long")
    totals = run_stream(spark, f"{small}/yellow_trips*.parquet", "2025-01", f"{scratch}/ck", f"{scratch}/out",
                        totals=lambda trips, period: hourly_state(trips, period).withColumn("task", task("hour_of_day")))
    assert totals.select("task").distinct().count() > 1
    assert len(totals.inputFiles()) == 1
