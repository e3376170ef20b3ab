from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_documents, words
from tripflow.llm import jaccard
from tripflow.llm.queries import similar_document_groups


def plain_set(text: str | None) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(zip(found, found[1:], found[2:])) if len(found) >= 3 else frozenset([tuple(found)] if found else [])


def plain(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    sets = {k: plain_set(t) for k, t in texts.items()}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            least, most = sorted((group[a], group[b]))
            group = {k: least if g == most else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def near_copies(draw: random.Random) -> list[str]:
    """Made-up texts: families of copies of copies with a few words changed, some with a long passage in common."""
    passage = words(draw, 60)
    texts = []
    for _ in range(12):
        text = words(draw, draw.choice([3, 12, 80, 250])).split()
        if draw.random() < 0.6:
            text[1:1] = passage.split()
        for _ in range(draw.choice([1, 2, 9])):
            texts.append(" ".join(text))
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = words(draw, 1)
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize(("seed", "percent", "crowded"), [(1, 90, 32), (2, 90, 1), (3, 70, 2)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, percent, crowded):
    monkeypatch.setattr(jaccard, "CROWDED", crowded)
    texts = [*near_copies(random.Random(seed)), None, "", " ", "one", "One", "two words", "two  WORDS", "words two"]
    found = jaccard.jaccard_groups(documents(spark, texts), percent=percent).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain(dict(enumerate(texts)), percent)


def test_frequent_shingles_come_last(spark):
    text = words(random.Random(5), 100)
    own = jaccard.shingles(text)
    first = spark.createDataFrame([(text,)], "text string").select(jaccard.summaries("text", 3, 90, own[:20]).alias("own")).first()
    assert np.array(first["own"]["prefix"], np.int64).view(np.uint64).tolist() == own[20:20 + len(first["own"]["prefix"])].tolist()


def test_only_texts_that_may_be_compared_are_joined(spark):
    docs = spark.range(20_000).select(F.md5(F.col("id").cast("string").cast("binary")).alias("text_key"), "id")
    wanted = docs.filter("id % 100 = 0")
    found = {r["id"] for r in jaccard._marked(docs, wanted.select("text_key")).collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 220


def test_odd_and_missing_rows(spark):
    docs = odd_documents(spark)
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in jaccard.jaccard_groups(docs).collect())
    assert found == [(0, None), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (5, 5), (6, 5), (7, 7)]
    assert jaccard.jaccard_groups(docs.filter(F.lit(False))).count() == 0


def test_query_equals_a_comparison_of_all_pairs(spark, small):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r[0]: tuple(r)[1:] for r in similar_document_groups(spark, small).collect()} == plain(docs, 90)
