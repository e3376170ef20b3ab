from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_documents, words
from tripflow.llm import neighbours, substrings

VECTORS = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("scale", [False, True])
def test_recall_against_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 2500)
    draw = np.random.default_rng(1)
    data = draw.normal(size=(6000, 32)).astype(np.float32)
    if scale:
        data *= draw.uniform(0.5, 2, size=(len(data), 1)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], VECTORS)
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 100 = 0"), 10).collect()
    exact = data.astype(np.float64) @ data[::100].astype(np.float64).T
    hits = 0
    for k in range(60):
        score = exact[:, k].copy()
        score[k * 100] = -np.inf
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == k * 100)
        assert [r[0] for r in own] == list(range(1, 11)) and np.allclose([r[2] for r in own], score[[r[1] for r in own]])
        hits += len({r[1] for r in own} & set(np.argsort(-score)[:10].tolist()))
    assert hits >= 0.9 * 600


def test_ranking_all_vectors_is_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    data = np.random.default_rng(2).normal(size=(2000, 16)).astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], VECTORS)
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 100 = 0"), 5, shortlist=1.0)
    exact = data.astype(np.float64) @ data[::100].astype(np.float64).T
    exact[np.arange(0, 2000, 100), np.arange(20)] = -np.inf
    best = np.argsort(-exact, axis=0)[:5].T
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found.collect()} == {
        (k * 100, rank + 1, int(v)) for k, own in enumerate(best) for rank, v in enumerate(own)}


def test_vectors_are_moved_once(spark):
    table = spark.createDataFrame([(k, [1.0, float(k)]) for k in range(50)], VECTORS)
    plan = neighbours.nearest_neighbours(table, table)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and plan.count("MapInArrow") == 1


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (5, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 1.0]), (6, None), (7, [0.0, 0.0]), (8, [nan, 1.0]),
            (9, [inf, 1.0]), (10, [None, 1.0]), (11, [1.0]), (None, [1.0, 1.0]), (12, [])]
    table = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest_neighbours(table, table.filter("vec_id IN (0, 6, 7)"))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 3, 1.0), (0, 2, 5, 1.0), (0, 3, 4, 0.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    assert neighbours.nearest_neighbours(table, table.limit(0)).count() == 0


def test_chunks_cover_texts_and_fall_into_place():
    draw = random.Random(1)
    data = words(draw, 400, "abcé😀").encode()
    ends = substrings.cuts(data)
    assert ends[-1] == len(data) and ends == sorted(set(ends)) and max(np.diff([0, *ends])) <= substrings.LONGEST
    assert all(data[a:b].decode() for a, b in zip([0, *ends], ends))
    moved = {e - 7 for e in substrings.cuts(b"shifted" + data)}
    assert len(set(ends) - moved) <= 4
    assert substrings.cuts(b"a" * 1000)[-1] == 1000


def test_shared_passages_are_found_and_only_they(spark):
    draw = random.Random(2)
    texts, copies = [], set()
    for k in range(0, 200, 2):
        shared = words(draw, 55, "abcdeéfgh")
        texts += [f"{words(draw, draw.randint(0, 90))} {shared} {words(draw, 20)}", f"{words(draw, 30)} {shared}"]
        copies.add(k + 1)
    docs = documents(spark, [*texts, *[words(draw, 80) for _ in range(50)]])
    found = substrings.repeated_passages(docs)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == copies and {r["first_doc_id"] for r in rows} == {c - 1 for c in copies}
    assert all(texts[r["doc_id"]][r["start"]:r["end"]] in texts[r["first_doc_id"]] for r in rows)
    left = substrings.without_passages(docs, found).filter("doc_id < 200").orderBy("doc_id").collect()
    removed = sum(r["end"] - r["start"] for r in rows)
    assert sum(map(len, texts)) - sum(len(r["text"]) for r in left) == removed and left[0]["text"] == texts[0]


def test_a_passage_names_the_document_that_holds_it(spark):
    draw = random.Random(3)
    line, left, right = words(draw, 20), words(draw, 60), words(draw, 60)
    whole = f"{words(draw, 60)} {line} {words(draw, 60)}"
    joined = f"{left} {right}"
    docs = documents(spark, [f"{words(draw, 30)} {line} {words(draw, 30)}", whole, whole, left, right, joined, joined])
    found = {r["doc_id"]: r for r in substrings.repeated_passages(docs).collect() if r["doc_id"] in (2, 6)}
    assert {k: (r["start"], r["end"], r["first_doc_id"]) for k, r in found.items()} == {
        2: (0, len(whole), 1), 6: (0, len(joined), 5)}


def test_a_passage_lists_all_its_origins(spark):
    draw = random.Random(4)
    short, both, long = words(draw, 40), words(draw, 30), words(draw, 120)
    docs = documents(spark, [f"{short} {both}", f"{both} {long}", f"{short} {both} {long}"])
    row = substrings.repeated_passages(docs).filter("doc_id = 2").first()
    assert [o["doc_id"] for o in row["origins"]] == [1, 0] and row["first_doc_id"] == 1
    assert sum(o["chars"] for o in row["origins"]) == row["end"] - row["start"]


def test_repeats_within_a_document_are_found_and_cut(spark):
    draw = random.Random(5)
    passage, ahead, between = words(draw, 60), words(draw, 30), words(draw, 30)
    docs = documents(spark, [f"{ahead} {passage} {between} {passage}", words(draw, 60)])
    found = substrings.repeated_passages(docs)
    (row,) = found.collect()
    second = len(f"{ahead} {passage} {between} ")
    assert (row["doc_id"], row["first_doc_id"]) == (0, 0) and second <= row["start"] < second + 100
    assert row["end"] - row["start"] > 0.6 * len(passage)
    left = substrings.without_passages(docs, found).filter("doc_id = 0").first()["text"]
    assert left.startswith(f"{ahead} {passage} {between} ") and left.count(passage) == 1


def test_odd_documents_share_nothing_long(spark):
    odd = odd_documents(spark)
    found = substrings.repeated_passages(odd)
    assert found.count() == 0 and substrings.repeated_passages(odd.filter(F.lit(False))).count() == 0
    assert substrings.without_passages(odd, found).count() == odd.count()
