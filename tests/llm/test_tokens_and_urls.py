from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import odd_documents
from tripflow.llm import tokens, urls

PARTS = ["a", "the ", " ", "  ", "\n", "'s", "é", "<|endoftext|>", "12", "!", "\t", " x", "日本", "。", "，", "²"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_whole_texts(monkeypatch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    draw = random.Random(1)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 200))) for _ in range(200)]
    monkeypatch.setattr(tokens, "BATCH_BYTES", 500)
    cut = tokens.pieces
    monkeypatch.setattr(tokens, "pieces", lambda text: cut(text, 20))
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        whole = [len(Tokenizer.encode(t, x, add_special_tokens=False).ids) for t in [Tokenizer.from_file(path)] for x in texts]
    else:
        from sentencepiece import SentencePieceProcessor

        whole = [len(x) for x in SentencePieceProcessor(model_file=path).encode(texts)]
    assert tokens.counted(texts, path).tolist() == whole


def test_pieces_make_up_the_text():
    text = "ab  cd e\n f" * 50 + "x" * 900
    parts = list(tokens.pieces(text, 10))
    assert "".join(parts) == text and len(parts) > 10


def test_texts_without_blanks_are_cut_at_their_stops():
    text = "日本語の文章です。" * 500
    parts = list(tokens.pieces(text, 100))
    assert "".join(parts) == text and max(map(len, parts)) <= 110


def test_odd_texts_have_counts(spark):
    odd = odd_documents(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = {r[0]: r[1] for r in odd.select("doc_id", tokens.token_count(odd["text"], path)).collect()}
    assert found[1] == found[2] == 0 and found[5] == 3 and found[4] > 30_000


def as_pattern(glob: str) -> str:
    parts = re.findall(r"\*\*|.", glob)
    return "".join({"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in parts)


def test_globs_match_like_regular_expressions():
    draw = random.Random(3)
    globs = ["".join(draw.choice(["a", "b", "/", "*", "**", "?"]) for _ in range(draw.randint(0, 12))).replace("***", "**")
             for _ in range(60)]
    texts = ["".join(draw.choice("ab/") for _ in range(draw.randint(0, 14))) for _ in range(500)]
    found = urls.GlobSet(globs).matches([t.encode() for t in texts])
    assert [[bool(re.fullmatch(as_pattern(g), t)) for g in globs] for t in texts] == found.tolist()


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("https://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("http://notexample.com/net/en/", "notexample.com", "/net/en/", None, "allow"),
    ("http://x.spam.example.com", "x.spam.example.com", "", None, "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?b/c", "a.net", "", None, "allow"),
    ("x://É.net/://b.org/", "É.net", "/://b.org/", "net/", "block"),
    ("no address", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
])
def test_verdicts(spark, url, host, path, rule, verdict):
    rules = [urls.SiteRule("net/", "block"), urls.SiteRule("example.net/en/", "allow")]
    row = spark.createDataFrame([(url,)], "url string").select(urls.url_host("url").alias("host"), urls.url_path("url").alias("path"))
    row = row.withColumn("found", urls.url_verdict(F.col("host"), F.col("path"), rules, ["*.spam.**"])).first()
    assert (row["host"], row["path"], row["found"]["rule"], row["found"]["verdict"]) == (host, path, rule, verdict)
