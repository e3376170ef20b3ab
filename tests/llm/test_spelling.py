from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def words_with_edits(draw: random.Random, letters: str = "abcdeé") -> Counter:
    """Made-up words and misspellings of them, of misspellings too, with very different counts."""
    counts: Counter = Counter()
    for _ in range(60):
        word = "".join(draw.choice(letters) for _ in range(draw.randint(5, 12)))
        n = draw.choice([400, 150, 40])
        while n >= 3:
            counts[word] = n
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", draw.choice(letters), word[at] + draw.choice(letters)]) + word[at + 1:]
            n //= draw.randint(1, 4) if len(word) >= 5 else 1000
    return counts


@pytest.mark.parametrize(("letters", "leaf"), [(1 << 18, 64), (200, 2)])
def test_forms_and_roots_equal_a_plain_search(spark, monkeypatch, letters, leaf):
    monkeypatch.setattr(spelling, "PART_LETTERS", letters)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    counts = words_with_edits(random.Random(leaf))
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("rareword",), ("rareword",), (None,)] + [("four",)] * 9
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain(counts)


def test_every_word_lies_in_one_box():
    draw = random.Random(1)
    names = ["".join(draw.choice("abcdefg") for _ in range(9)) for _ in range(3000)]
    bits = spelling.count_bits(spelling.letters(names, 9))
    found = spelling.boxes(bits[:500], 40)
    inside = np.array([spelling.gap(bits, every, some) == 0 for every, some in found])
    assert len(found) > 10 and (inside.sum(axis=0) == 1).all()


def test_words_of_texts(spark):
    text = "Éclair, don't STOP_2 naïve ×÷ 日本 Straße"
    found = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(spelling.word_runs("text")).collect()
    assert [r[0] for r in found] == [["Éclair", "don", "t", "stop", "naïve", "×÷", "Straße".lower()], None, []]


def test_no_words_and_words_without_others(spark):
    words = spark.createDataFrame([("lonely",)] * 3, "word string")
    assert [tuple(r) for r in spelling.spelling_variants(words).collect()] == [("lonely", None, "lonely", 3, 0, None)]
    assert spelling.spelling_variants(words.filter(F.lit(False))).count() == 0


def test_very_long_words(spark):
    long = "ab" * 4000
    words = spark.createDataFrame([(long,)] * 6 + [(long[1:],)] * 3, "word string")
    found = {r["word"]: r["form"] for r in spelling.spelling_variants(words).collect()}
    assert found == {long: None, long[1:]: long}
