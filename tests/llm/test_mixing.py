from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS, odd_documents, words
from tripflow.llm.mixing import entropy, mix_sources, mixing_weights, passes, tempered


def test_passes_meet_the_limit():
    tokens = {"a": 1000, "b": 100, "c": 10}
    weights, budget = mixing_weights(tokens, max_passes=4)
    read = passes(tokens, weights, budget)
    assert read["a"] == pytest.approx(1) and read["c"] == pytest.approx(4)
    assert sum(weights.values()) == pytest.approx(1) and 1 < read["b"] < 4


def test_entropy_meets_the_target():
    tokens = {"a": 1000, "b": 100, "c": 10}
    weights, _ = mixing_weights(tokens, max_passes=None, target_entropy=0.8)
    assert entropy(weights) == pytest.approx(0.8)
    assert mixing_weights(tokens, None, 0.0)[0] == tempered(tokens, 1)
    assert set(mixing_weights(tokens, None)[0].values()) == {1 / 3}


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(4)
    sources = ["big"] * 300 + ["mid"] * 60 + ["small"] * 10
    texts = [words(draw, draw.randint(1, 60)) for _ in sources]
    return spark.createDataFrame([(k, t, "en", s, len(t)) for k, (s, t) in enumerate(zip(sources, texts, strict=True))], DOCUMENTS)


@pytest.mark.parametrize("budget", [None, 5000])
def test_each_source_is_read_to_its_budget(corpus, budget):
    mixed = mix_sources(corpus, max_passes=3.0, budget=budget, block_tokens=200).cache()
    count = F.sum(F.size(F.split("text", " ")))
    tokens = {r[0]: r[1] for r in corpus.groupBy("source").agg(count).collect()}
    weights, total = mixing_weights(tokens, 3.0, budget=budget)
    read = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum("n_tokens")).collect()}
    assert all(weights[s] * total - 1 <= read[s] <= weights[s] * total + 60 for s in tokens)
    assert mixed.groupBy("doc_id", "epoch").count().filter("count > 1").isEmpty()
    whole = mixed.filter("epoch = 0").groupBy("source").count().collect()
    if budget is None:
        assert {r[0]: r[1] for r in whole} == {"big": 300, "mid": 60, "small": 10}


def test_passes_are_in_different_orders_and_repeatable(corpus):
    mixed = mix_sources(corpus, max_passes=3.0, block_tokens=50)
    order = {e: [r[0] for r in mixed.filter((F.col("epoch") == e) & (F.col("source") == "mid")).orderBy("position", "doc_id")
                 .select("doc_id").collect()] for e in (0, 1)}
    assert order[0] != order[1] and sorted(order[0]) == list(range(300, 360))
    assert sorted(mixed.collect()) == sorted(mix_sources(corpus, max_passes=3.0, block_tokens=50).collect())


def test_odd_rows_stay(spark):
    odd = odd_documents(spark)
    mixed = mix_sources(odd)
    assert mixed.filter("epoch = 0").count() == odd.count()
    assert set(mixed.columns) == set(odd.columns) | {"position"}
    assert mix_sources(odd.filter(F.lit(False))).count() == 0


def test_columns_of_any_name_stay(spark):
    odd = odd_documents(spark).selectExpr("*", "doc_id AS `meta.url`", "'n' AS `__draw`", "'m' AS `__source`")
    found = mix_sources(odd).filter("epoch = 0")
    assert set(found.columns) == set(odd.columns) | {"position"}
    assert found.filter("`meta.url` <=> doc_id AND __draw = 'n' AND __source = 'm'").count() == odd.count()


def test_unspaced_scripts_and_given_counts(spark):
    docs = spark.createDataFrame([(1, "two words", "en", "a", 9), (2, "日本語の文章 is 日本語", "ja", "b", 13)], DOCUMENTS)
    assert {r["doc_id"]: r["n_tokens"] for r in mix_sources(docs, max_passes=1.0).collect()} == {1: 2, 2: 10}
    given = mix_sources(docs.withColumn("held", F.col("n_chars") * 2), max_passes=1.0, tokens="held")
    assert {r["doc_id"]: r["n_tokens"] for r in given.collect()} == {1: 18, 2: 26}
