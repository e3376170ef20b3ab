from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_documents, words
from tripflow.llm import simhash
from tripflow.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    found = text.encode().lower().split()
    runs = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
    votes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", ["", "One", "two Words", "a b c", "a b c d", "É b\tc\x0bd é", "x " * 70000])
def test_fingerprint_counts_votes(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("positions", [range(64), range(0, 64, 2)])
def test_some_mask_clears_any_three_positions(positions):
    masks = simhash.covering_masks(3, positions)
    assert all(any(not m & (1 << a | 1 << b | 1 << c) for m in masks) for a, b, c in combinations(positions, 3))


def plain_groups(prints: list[int]) -> dict[int, int]:
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(sorted(group), 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 and group[a] != group[b]:
                least, most = sorted((group[a], group[b]))
                group = {k: least if v == most else v for k, v in group.items()}
                changed = True
    return group


@pytest.mark.parametrize("limit", [2048, 3])
def test_links_join_exactly_what_is_near(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", limit)
    draw = random.Random(limit)
    prints = set()
    for _ in range(25):
        at = draw.getrandbits(64)
        for _ in range(8):
            prints.add(at)
            for _ in range(draw.randint(1, 4)):
                at ^= 1 << draw.randrange(64)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    found = {p: p for p in signed} | {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == plain_groups(signed)


def test_chains_stars_and_rings(spark):
    chain = [(k, k + 1) for k in range(0, 40)]
    star = [(100, 100 + k) for k in range(1, 30)]
    ring = [(200 + k, 200 + (k + 1) % 9) for k in range(9)] + [(200, 200)]
    links = spark.createDataFrame(chain + star + ring, "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {n: 0 if n <= 40 else 100 if n < 200 else 200 for n in found} and len(found) == 41 + 30 + 9
    assert connected_components(links.limit(0)).count() == 0


def test_copies_share_a_group_and_odd_rows_have_one(spark):
    draw = random.Random(1)
    text = words(draw, 400)
    docs = documents(spark, [words(draw, 50), text, text.upper(), text + " end", None, ""])
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    odd = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(odd_documents(spark)).collect())
    assert odd == [(0, None), (1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (5, 5), (6, 5), (7, 7)]
    assert simhash.near_duplicates(docs.filter(F.lit(False))).count() == 0
