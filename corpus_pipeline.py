"""From raw documents to a training corpus, in five stages.

Every stage takes a session, the documents so far and the folder of tables, and
returns documents.  :func:`run` writes the result of each stage to the shared
folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import secrets
from tripflow.llm.decontamination import contained_items
from tripflow.llm.language import UNKNOWN, fit_language_model, predicted_language
from tripflow.llm.mixing import mix_sources
from tripflow.llm.simhash import near_duplicates
from tripflow.llm.storage import stored
from tripflow.sources.readers import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts that are null, have no letter or fit none go.

    Languages close to a labelled one can still pass.
    """
    found = docs.withColumn("__found", predicted_language(docs, fit_language_model(docs)))
    fits = (F.col("__found.lang") != UNKNOWN) & (F.col("__found.score") >= 0.5) & F.col("__found.fits")
    return found.filter(fits).drop("__found")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Documents without an id are told apart by their text, and so are different texts
    that share an id, as in tables merged from several origins.
    """
    digest = F.xxhash64("text")
    key = F.struct(F.coalesce("doc_id", digest).alias("id"), digest.alias("text"))
    keyed = docs.withColumn("__key", key)
    groups = near_duplicates(keyed, key="__key")
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("__key"))
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, not even one with a few edits."""
    found = docs.withColumn("__items", contained_items(docs, read_table(spark, data_dir, "benchmark")))
    return found.filter(F.size("__items") == 0).drop("__items")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts blacked out and ``n_chars`` counted anew."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of a training run, small sources read up to twice."""
    return mix_sources(docs)


STAGES = [
    ("language", in_known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
