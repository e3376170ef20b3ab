from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_documents, words
from tripflow.llm.decontamination import ItemIndex, Pattern, contained_items, normalised


def plain_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        following = [i]
        for j, b in enumerate(text, 1):
            following.append(min(row[j] + 1, following[-1] + 1, row[j - 1] + (a != b)))
        row = following
    return min(row)


def test_distance_is_that_of_the_full_table():
    draw = random.Random(1)
    for _ in range(200):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 90)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 120)))
        assert Pattern(0, item, 0).distance(text)[0] == plain_distance(item, text)


def edited(draw: random.Random, text: str, edits: int) -> str:
    letters = list(text)
    for _ in range(edits):
        at = draw.randrange(len(letters))
        letters[at:at + draw.randint(0, 1)] = draw.choice(["", "q", "z"])
    return "".join(letters)


def test_every_item_within_the_budget_is_found():
    draw = random.Random(2)
    for _ in range(150):
        item = normalised(words(draw, draw.randint(4, 50), "abcd"))
        budget = int(len(item) * 0.05)
        text = normalised(f"{words(draw, 30, 'abcd')} {edited(draw, item, draw.randint(0, 2 * budget))} {words(draw, 30, 'abcd')}")
        found = ItemIndex([(1, item)], 0.05).matches(text)
        least = plain_distance(f" {item} ", f" {text} ")
        assert bool(found) == (least <= budget)
        assert not found or least <= found[0]["distance"] <= budget


def test_short_items_are_whole_words():
    index = ItemIndex([(1, "No"), (2, "art of war")], 0.05)
    assert index.matches("I know nothing; smart of warfare") == []
    assert index.matches("no. The Art of War!") == [{"item_id": 1, "distance": 0, "start": 0, "end": 2},
                                                    {"item_id": 2, "distance": 0, "start": 7, "end": 17}]


def test_slices_of_the_benchmark_find_the_same(spark):
    draw = random.Random(3)
    items = [words(draw, 30) for _ in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (0, items[0])], "item_id long, text string")
    texts = [f"{words(draw, 40)}\n{item.upper().replace(' ', ', ')}. {words(draw, 9)}" for item in items] + [words(draw, 80)]
    docs = documents(spark, texts)
    for size in (100, 10**6):
        found = docs.select("doc_id", F.inline(contained_items(docs, benchmark, slice_chars=size))).collect()
        assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in found) == [(k, k, 0) for k in range(12)]


def test_odd_rows_match_nothing(spark):
    odd = odd_documents(spark)
    benchmark = spark.createDataFrame([(1, "not in any of these texts"), (None, None)], "item_id long, text string")
    for items in (benchmark, benchmark.filter(F.lit(False))):
        assert odd.select(F.size(contained_items(odd, items)).alias("n")).groupBy().sum("n").first()[0] == 0
