"""The operators with their usual parameters, against plain Python over whole tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import pytest

from tripflow.llm import queries

GENERAL = [
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def test_secret_counts_and_digests(spark, small, texts):
    expected = {}
    for key, text in texts.items():
        spans = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, part, least) in enumerate(GENERAL)
                 for m in pattern.finditer(text) if len(m[part]) >= least]
        written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[key] = (*(sum(s[2] == kind for s in spans) for kind, *_ in GENERAL), hashlib.sha256(written.encode()).hexdigest())
    found = queries.document_secrets(spark, small).collect()
    assert {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in found} == expected


def test_token_counts_and_limits(spark, small, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = {k: len(tokenizer.encode(t, add_special_tokens=False).ids) for k, t in texts.items()}
    found = queries.document_tokens(spark, small, limit=50).collect()
    assert {tuple(r) for r in found} == {(k, len(t.encode()), counts[k], counts[k] > 50) for k, t in texts.items()}


def test_languages_of_held_out_documents(spark, small):
    labels = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    found = queries.document_languages(spark, small).collect()
    assert {r["doc_id"]: r["held_out"] for r in found} == {k: zlib.crc32(str(k).encode()) % 4 == 2 for k in labels}
    tested = [r["lang_pred"] == labels[r["doc_id"]] for r in found if r["held_out"] and labels[r["doc_id"]]]
    assert sum(tested) >= 0.95 * len(tested) > 0


def test_archived_pages_come_back(spark, small):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{small}/pages.parquet").collect()}
    last = {html: key for key, html in sorted(pages.items())}
    expected = {(k, len(h), base64.b32encode(hashlib.sha1(h).digest()).decode(), "response" if last[h] == k else "revisit",
                 None if last[h] == k else last[h]) for k, h in pages.items()}
    found = queries.archived_pages(spark, small).collect()
    assert {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found} == expected
