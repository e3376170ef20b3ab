from __future__ import annotations

import random

from tests.llm.texts import documents, odd_documents, words
from tripflow.llm.language import UNKNOWN, fit_language_model, predicted_language

ALPHABETS = {"xa": "abcdefgh", "xb": "fghijklmn", "xc": "àéèßabcd"}


def labelled(spark, seed, count):
    draw = random.Random(seed)
    frames = [documents(spark, [words(draw, draw.randint(3, 40), letters) for _ in range(count)], lang)
              for lang, letters in ALPHABETS.items()]
    return frames[0].union(frames[1]).union(frames[2])


def test_unseen_documents_get_their_language(spark):
    model = fit_language_model(labelled(spark, 1, 60))
    held = labelled(spark, 2, 60)
    found = held.select("lang", predicted_language(held, model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_texts_without_letters_are_unknown(spark):
    model = fit_language_model(labelled(spark, 1, 20))
    odd = odd_documents(spark)
    found = {(r["doc_id"], r["p"]["lang"] == UNKNOWN) for r in
             odd.select("doc_id", predicted_language(odd, model).alias("p")).collect()}
    assert {i for i, unknown in found if unknown} == {1, 2, 3, 7}


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text", None], None)
    model = fit_language_model(docs)
    assert [r["p"]["lang"] for r in docs.select(predicted_language(docs, model).alias("p")).collect()] == [UNKNOWN] * 2


def test_sample_is_bounded_and_prior_is_not(spark):
    draw = random.Random(3)
    docs = documents(spark, [words(draw, 5, "ab") for _ in range(90)], "xa").union(
        documents(spark, [words(draw, 5, "cd") for _ in range(10)], "xb", 100))
    model = fit_language_model(docs, max_rows_per_language=5)
    assert model.languages == ["xa", "xb"]
    assert [round(2.718281828 ** p, 3) for p in model.log_prior] == [0.9, 0.1]
