from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_documents, words
from tripflow.llm import alignment
from tripflow.llm.queries import token_alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Blanks of many kinds, other scripts, special tokens, and characters that a tokenizer changes.
ODD_TEXTS = ["a  b", " a", "a ", "\tx", "日本語テキスト 漢字", "a▁b c", "<s> x <0x41> <|endoftext|>", "\x00a", "é", "\n\nx", "   ", "x",
             "a\xa0b   c d", "it's 's 'll x' y", "مرحبا بالعالم", "😀😃 👍🏽a", "ÿþ\x1c \x1d a \x85 b", "aaaa" * 2000 + " bb"]


def plain(texts: list[str | None]) -> list[tuple]:
    """Measures of each text, token by token and pair by pair."""
    pair = alignment.TokenizerPair(*PATHS)
    found, holders = [], defaultdict(int)
    for text in texts:
        a = pair.first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pair.second.encode(text) if text else []
        sides = [[(t, table[t]) for t in ids] for ids, table in ((a, pair.first_bytes), (b, pair.second_bytes))]
        if any(b"".join(part for _, part in side) != f" {text}".encode() for side in sides):
            found.append(([], [], [], Counter()))
            continue
        ends = []
        for side in sides:
            at, own = 0, {}
            for token, part in side:
                at += len(part)
                own[at] = token
            ends.append(own)
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[t for at, t in own.items() if last < at <= end] for own in ends])
            last = end
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        for link in links:
            holders[link] += 1
        found.append((a, b, groups, links))
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    out = []
    for a, b, groups, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((len(a), len(b), len(groups), sum(links.values()), sum(n for k, n in links.items() if holders[k] == most[k[0]]),
                    sum(n * holders[k] for k, n in links.items()), sha256(written.encode()).hexdigest() if a else ""))
    return out


@pytest.mark.parametrize("common", [1 << 17, 20])
def test_documents_equal_a_plain_alignment(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    draw = random.Random(3)
    base = words(draw, 300)
    texts = [*ODD_TEXTS, None, "", base, base, base.replace("a", "Ä"), *(words(draw, 40) for _ in range(10))]
    found, pairs = alignment.tokenizer_alignment(documents(spark, texts), *PATHS)
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == plain(texts)
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"), F.max(F.when(F.col("best"), F.col("documents"))).alias("best"))
    assert most.filter("best <> most OR best IS NULL").count() == 0


def test_wide_groups_are_counted_by_distinct_tokens(monkeypatch):
    pair = alignment.TokenizerPair(*PATHS)
    texts = ["日本語の文 héé 12345678901234567890 𝔘𝔫𝔦𝔠𝔬𝔡𝔢", "naïve ﬁancée"]
    listed = [{k: str(v) for k, v in r.items()} for r in alignment.aligned_block(texts, pair)]
    monkeypatch.setattr(alignment, "WIDE", 1)
    assert [{k: str(v) for k, v in r.items()} for r in alignment.aligned_block(texts, pair)] == listed


def test_few_words_are_encoded_at_a_time(monkeypatch):
    pair = alignment.TokenizerPair(*PATHS)
    texts = [*ODD_TEXTS, None, words(random.Random(4), 200)]
    whole = [{k: str(v) for k, v in r.items()} for r in alignment.aligned_block(texts, pair)]
    encoded, sizes = pair.encoded, []
    monkeypatch.setattr(pair, "encoded", lambda parts: sizes.append(len(parts)) or encoded(parts))
    monkeypatch.setattr(alignment, "PARTS_AT_ONCE", 7)
    assert [{k: str(v) for k, v in r.items()} for r in alignment.aligned_block(texts, pair)] == whole
    assert max(sizes) == 7


def test_texts_of_several_batches_keep_their_order(spark):
    draw = random.Random(6)
    texts = [None, *(words(draw, n) for n in range(1, 40)), ""]
    docs = documents(spark, texts).coalesce(1)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 3)
    try:
        found = docs.select("doc_id", alignment.alignment("text", *PATHS).alias("own")).orderBy("doc_id").select("own.*").collect()
    finally:
        spark.conf.set(size, before)
    assert [(r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups_sha256"]) for r in found] == [
        (*r[:4], r[-1]) for r in plain(texts)]


def test_odd_and_missing_rows(spark):
    docs = odd_documents(spark)
    found = alignment.tokenizer_alignment(docs, *PATHS)[0]
    assert found.count() == docs.count() and found.filter("doc_id IN (1, 2)").filter("n_a + n_links > 0").count() == 0
    assert alignment.tokenizer_alignment(docs.filter(F.lit(False)), *PATHS)[0].count() == 0


def test_query_covers_every_document(spark, small):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment(spark, small).collect()}
    assert found == dict(zip(docs, plain(list(docs.values()))))
