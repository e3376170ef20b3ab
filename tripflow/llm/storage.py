"""Intermediate tables of multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    The result no longer depends on the plan that made it: a lost executor costs
    a re-read, and several readers share one computation.
    """
    return _written(df, run_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Tables that an operator needs only until its result is stored; leaving the context deletes them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: list[str] = []

    def __enter__(self) -> Workspace:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = run_dir(self.spark, name)
        self.made.append(path)
        return _written(df, path)

    def clear(self) -> None:
        """Delete the tables made so far."""
        context = self.spark.sparkContext
        while self.made:
            path = context._jvm.org.apache.hadoop.fs.Path(self.made.pop())
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    def __exit__(self, *error: object) -> None:
        self.clear()
