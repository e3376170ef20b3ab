"""All credentials in this file are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_documents
from tripflow.llm import secrets
from tripflow.llm.trigrams import trigram_query

PARTS = ["password", "Secret", "api_key", "APIKEY", "token", "=", ":", " ", "  ", '"', "'", "abc", "abcdef", "AKIA", "A" * 16,
         "0123456789abcdef", "deadbeef", "é", "😀", "\n", "-", "/", "gh", "ghp_", "x" * 36]


def plain(text: str) -> list[tuple[int, int, str]]:
    found = []
    for rank, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if len(m[1]) >= rule.least:
                found.append((m.start(), rank, m.end(), rule.kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_spans_are_those_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(secrets, "FOLD", 3)
    draw = random.Random(5)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    texts += ["secret=token:abcdefgh", "x" * 5000 + " token = abcdef", "password=short password=longenough"]
    found = secrets.with_secrets(documents(spark, texts)).select("doc_id", "secrets").collect()
    assert {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in found} == dict(enumerate(map(plain, texts)))


def test_odd_rows_keep_their_columns(spark):
    odd = odd_documents(spark)
    found = secrets.with_secrets(odd)
    assert found.columns == [c for c in odd.columns if c != "secrets"] + ["secrets"] or set(found.columns) == set(odd.columns)
    assert found.count() == odd.count() and found.filter(F.size("secrets") > 0).count() == 0
    assert secrets.with_secrets(odd.filter(F.lit(False))).count() == 0


def test_rows_with_the_same_key_are_searched_apart(spark):
    docs = spark.createDataFrame([(1, "password: abcdefgh"), (1, "nothing"), (None, "token=abcdefgh")], "doc_id long, text string")
    found = sorted(len(r["secrets"]) for r in secrets.with_secrets(docs).collect())
    assert found == [0, 1, 1]


def test_redaction_leaves_the_rest(spark):
    docs = documents(spark, ['a token = "abcdef0123" b', "AKIA" + "B" * 16 + " é", "clean", None])
    found = [r[0] for r in docs.orderBy("doc_id").select(secrets.redacted(F.col("text"))).collect()]
    assert found == ['a token = "[redacted]" b', "AKIA[redacted] é", "clean", None]


def test_nothing_is_left_after_redaction(spark):
    """Credentials are made up; leads follow each other, overlap and stand within secrets."""
    draw = random.Random(4)
    parts = ["secret=", "token:", "password: ", 'api_key="', "AKIA", "Bearer ", "abcdefgh123", "hunter2xyz", "ab", " ", "\n", "é", "=",
             "0123456789abcdef" * 2, "B" * 17, "eyJab.eyJcd.", "x" * 40, "ghp_", "AIza"]
    texts = ["secret=token:abcdefgh123", "password: secret: hunter2xyz", "password=abtoken=cdefg"]
    texts += ["".join(draw.choice(parts) for _ in range(draw.randint(1, 12))) for _ in range(400)]
    clean = secrets.without_secrets(documents(spark, [*texts, "no secret here", None]))
    assert clean.columns == documents(spark, []).columns and clean.count() == 405
    assert secrets.with_secrets(clean).filter(F.size("secrets") > 0).count() == 0
    found = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert found[0] == "secret=token:[redacted]" and found[1] == "password: [redacted]: [redacted]"
    assert found[2] == "password=[redacted]" and found[403] == "no secret here" and found[404] is None


@pytest.mark.parametrize(("pattern", "query"), [
    ("[0-9a-f]{24,}", None),
    ("ab", None),
    ("AKIA[A-Z]+", [{"aki", "kia"}]),
    ("(?i)(?:token|key_?s)+", [{"tok", "oke", "ken"}, {"key", "eys"}, {"key", "ey_", "y_s"}]),
    ("x*abc.*defg", [{"def", "efg"}]),
    ("(abcd)?x", None),
])
def test_mandatory_trigrams(pattern, query):
    found = trigram_query(pattern)
    assert (found and sorted(map(sorted, found))) == (query and sorted(map(sorted, query)))
