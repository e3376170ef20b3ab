"""Made-up documents for the tests of this folder."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(draw: random.Random, count: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 9))) for _ in range(count))


def documents(spark: SparkSession, texts: list[str | None], lang: str | None = "en", first: int = 0) -> DataFrame:
    rows = [(first + k, t, lang, f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty and blank texts, a very long one, null columns, repeated rows, and columns that results use too."""
    draw = random.Random(7)
    long = words(draw, 30_000)
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n ", "en", "a", 3), (4, long, "en", "a", len(long)),
            (5, "same text here", "en", "b", 14), (5, "same text here", "en", "b", 14), (6, "same text here", None, None, 14),
            (7, "…!?", "en", "a", 3), (None, "a text without an id", "en", "b", 20)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    clashing = ["key", "print", "component_id", "lower", "size", "n_tokens", "epoch", "secrets", "digest", "start", "end",
                "score", "bucket", "block", "blocks", "of", "number", "room", "first", "root", "node"]
    return docs.selectExpr("*", *[f"'x' AS `{c}`" for c in clashing])
