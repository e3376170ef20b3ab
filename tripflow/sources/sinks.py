"""Writers for processed trips, reports, KPI records and text snapshots.

Processed trips are stored partitioned by ``data_month``.  A monthly run
replaces exactly its own month: it overwrites the ``data_month=<period>``
folder and no other, so a rerun after a stop neither doubles nor leaves a
partial month, and other months keep their files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PARTITION_COLUMN = "data_month"


def partition_path(root: str, month: str) -> str:
    return f"{root.rstrip('/')}/{PARTITION_COLUMN}={month}"


def sink_processed(df: DataFrame, root: str, month: str) -> str:
    """Replace one month of the processed store with ``df``'s rows.

    The month's folder is overwritten as a whole; the partition column is
    carried by the folder name, as in any Hive-style partitioned table.
    """
    path = partition_path(root, month)
    df.drop(PARTITION_COLUMN).write.mode("overwrite").parquet(path)
    return path


def read_processed(spark: SparkSession, root: str, month: str | None = None,
                   schema: StructType | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the processed store; with ``month``, only that partition is listed and read."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        fields = [f for f in schema.fields if f.name != PARTITION_COLUMN]
        reader = reader.schema(StructType(fields + [StructField(PARTITION_COLUMN, StringType(), True)]))
    df = reader.parquet(partition_path(root, month) if month else root)
    if columns is not None:
        df = df.select(*columns)
    return df


def sink_if_absent(df: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Add the rows whose key the table at ``path`` lacks, NULLs comparing equal; return the whole table.

    Files already there are never rewritten, so running the same load again adds nothing.
    """
    table = df.sparkSession.read.schema(df.schema)
    df.limit(0).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)  # makes the table if it is new
    held = table.parquet(path).select(*[F.col(c).alias(f"_held_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in key]
    df.join(held, same, "left_anti").write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)
    return table.parquet(path).select(*df.columns)


def sink_report(df: DataFrame, directory: str, name: str) -> str:
    path = f"{directory.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def sink_reports(reports: Mapping[str, DataFrame], directory: str, parallel: int = 8) -> dict[str, str]:
    """One Parquet dataset per named report.

    Reports are independent Spark jobs; up to ``parallel`` of them are submitted
    at once from separate threads, so small report jobs share the cluster
    instead of running one after another.
    """
    if parallel <= 1 or len(reports) <= 1:
        return {name: sink_report(df, directory, name) for name, df in reports.items()}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(sink_report, df, directory, name) for name, df in reports.items()}
        return {name: f.result() for name, f in futures.items()}


def sink_json(df: DataFrame, path: str) -> str:
    """JSON Lines, NULL fields written out, one file for a one-row record."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def sink_csv_snapshot(df: DataFrame, path: str, order: Sequence[Column | str]) -> str:
    """A headed text snapshot in a fixed row order; NULL is an empty field."""
    (df.orderBy(*order).write.mode("overwrite").option("header", True)
       .option("nullValue", "").option("emptyValue", "").csv(path))
    return path


def sink_noop(df: DataFrame) -> None:
    """Run a plan to the end without storing anything (for timing)."""
    df.write.format("noop").mode("overwrite").save()
