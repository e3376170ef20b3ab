"""Trip and warehouse readers.

Readers are lazy: they bind a declared schema and leave filters and column
selection to Catalyst, so a report that needs three columns of one month reads
three columns of the row groups that can hold that month.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.sources.schemas import ModeProfile, profile


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast declared columns to their types, add absent ones as NULL, pass others through.

    Declared columns come first, in declared order, then any extra input
    columns unchanged.  Casts from text never fail: unparseable values become
    NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for field in schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        if field.name not in present:
            exprs.append(f"CAST(NULL AS {field.dataType.simpleString()}) AS {name}")
        elif present[field.name] == field.dataType:
            exprs.append(name)
        else:
            exprs.append(f"try_cast({name} AS {field.dataType.simpleString()}) AS {name}")
    declared = {f.name for f in schema.fields}
    exprs.extend("`" + c.replace("`", "``") + "`" for c in df.columns if c not in declared)
    return df.selectExpr(*exprs)


def scan_parquet(spark: SparkSession, path: "str | Sequence[str]", mode: "str | ModeProfile") -> DataFrame:
    """Read a mode's Parquet trips with its declared column types."""
    paths = [path] if isinstance(path, str) else list(path)
    return conform(spark.read.parquet(*paths), profile(mode).schema)


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; absent columns are NULL; duplicates kept."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_positional(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column position, for inputs known to share one layout."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.union(b), frames)


#: Errors that say there is no table, as against one that cannot be read.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _exists(spark: SparkSession, reader) -> DataFrame | None:
    try:
        df = reader()
        _ = df.schema  # resolving the schema lists the files now
        return df
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return None
        raise


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none."""
    return _exists(spark, lambda: spark.read.parquet(path))


def _stacked_text(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Text files with header rows stacked by column name, read together where their headers are equal."""
    headed = spark.read.option("header", True).option("inferSchema", False)
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(lambda f: tuple(headed.csv(f).columns), files))
    same: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files, strict=True):
        same.setdefault(header, []).append(file)
    checked = headed.option("enforceSchema", False).option("mode", "PERMISSIVE")
    return union_by_name(checked.csv(own) for header, own in same.items() if header)


def _files(df: DataFrame) -> list[str]:
    return sorted(unquote(f) for f in df.inputFiles())


def scan_csv(spark: SparkSession, shards: "str | Sequence[str]", mode: "str | ModeProfile" = "citibike") -> DataFrame:
    """Read text shards that carry a header row, stacked by column name.

    Each entry of ``shards`` is a path or glob.  Every file counts by its own
    header, so files whose columns come in another order or lack a column still
    line up.  Every
    value is read as text and then cast to the declared type without errors.
    Absent shards are skipped; if none exists the call raises
    ``FileNotFoundError``.
    """
    shards = [shards] if isinstance(shards, str) else list(shards)
    found = [_exists(spark, lambda s=shard: spark.read.text(s)) for shard in shards]
    files = [f for df in found if df is not None for f in _files(df)]
    if not files:
        raise FileNotFoundError(f"no readable shard among {shards}")
    return conform(_stacked_text(spark, files), profile(mode).schema)


def scan_discovered(spark: SparkSession, root: str, pattern: str, mode: "str | ModeProfile",
                    on_missing: str = "skip") -> DataFrame | None:
    """Read every file matching ``pattern`` anywhere under ``root``.

    ``on_missing="skip"`` returns None when nothing matches, ``"fail"``
    raises ``FileNotFoundError``.
    """
    prof = profile(mode)
    if prof.text_stamps:
        reader = lambda: spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(root)
    else:
        reader = (lambda: spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
                  .parquet(root))
    df = _exists(spark, reader)
    if df is not None and prof.text_stamps:
        files = _files(df)
        df = _stacked_text(spark, files) if files else None
    if df is None:
        if on_missing == "fail":
            raise FileNotFoundError(f"no {prof.dataset} input matching {pattern!r} under {root}")
        return None
    return conform(df, prof.schema)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a named table of a data folder, optionally conformed to a schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, schema) if schema is not None else df


def try_read_table(spark: SparkSession, data_dir: str, name: str,
                   schema: StructType | None = None) -> DataFrame | None:
    """Like :func:`read_table`, but None when the table is absent."""
    df = _exists(spark, lambda: spark.read.parquet(table_path(data_dir, name)))
    if df is None:
        return None
    return conform(df, schema) if schema is not None else df


def read_trips(spark: SparkSession, data_dir: str, mode: "str | ModeProfile") -> DataFrame:
    """A mode's raw trip table from a data folder, with declared types."""
    prof = profile(mode)
    return scan_parquet(spark, table_path(data_dir, prof.table), prof)


def try_read_trips(spark: SparkSession, data_dir: str, mode: "str | ModeProfile") -> DataFrame | None:
    prof = profile(mode)
    return try_read_table(spark, data_dir, prof.table, prof.schema)
