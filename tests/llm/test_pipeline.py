from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, words
from tripflow.llm.decontamination import contained_items
from tripflow.llm.secrets import with_secrets


def test_languages_without_labels_go_and_short_documents_stay(spark):
    draw = random.Random(1)
    known = documents(spark, [words(draw, draw.randint(3, 40), "abcdefgh") for _ in range(60)], "xa").union(
        documents(spark, [words(draw, draw.randint(3, 40), "fghijklmn") for _ in range(60)], "xb", 60))
    other = documents(spark, [words(draw, 20, "opqrstuvw"), "Все люди рождаются свободными", "人人生而自由"], None, 200)
    held = documents(spark, [words(draw, 4, "abcdefgh") for _ in range(20)], None, 300)
    kept = corpus_pipeline.in_known_language(spark, known.union(other).union(held), "").collect()
    assert {r["doc_id"] for r in kept} == {*range(120), *range(300, 320)}


def test_different_texts_under_one_id_all_stay(spark):
    draw = random.Random(2)
    one, two, three = (words(draw, 60) for _ in range(3))
    docs = documents(spark, [one, two, three]).withColumn("doc_id", F.lit(5).cast("long")).union(
        documents(spark, [one, three.upper(), None, None], first=6))
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == sorted([(5, one), (5, two), (5, three), (8, "")])


def test_all_stages_on_odd_tables(spark, data_root):
    folder = str(data_root / "odd")
    found = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert set(docs.columns) < set(found.columns)
    first = found.filter("epoch = 0")
    assert 0 < first.count() == first.select("doc_id").distinct().count() < docs.count()
    assert with_secrets(first).filter(F.size("secrets") > 0).count() == 0
    items = contained_items(first, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert first.filter(F.size(items) > 0).count() == 0


def test_stages_keep_further_columns(spark, data_root):
    folder = str(data_root / "odd")
    draw = random.Random(6)
    docs = documents(spark, [words(draw, 50) for _ in range(9)]).selectExpr("*", "doc_id AS `meta.url`", "'n' AS `__note`")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert {"meta.url", "__note"} < set(docs.columns) and docs.filter("`meta.url` = doc_id AND __note = 'n'").count() >= 9
