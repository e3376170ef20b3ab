"""The damaged archives in this file are made up for the tests."""

from __future__ import annotations

import random

import pytest
import zstandard

from tests.llm.texts import words
from tripflow.llm import warc

DATE = "2025-01-31T00:00:00Z"


@pytest.fixture(scope="module")
def pages(spark):
    draw = random.Random(1)
    same = words(draw, 40).encode()
    rows = [(k, f"http://a.example/{k}", words(draw, draw.randint(1, 300)).encode()) for k in range(300)]
    rows += [(400, None, same), (402, "http://b.example/\r\nX: 1", same), (401, "é", same), (500, "", b""), (501, "", b""),
             (600, "http://c.example/", b"\r\n\r\nWARC/1.1\r\n\r\n" * 9000)]
    return spark.createDataFrame(rows, "page_id long, url string, payload binary")


@pytest.mark.parametrize("least", [0, 1])
def test_round_trip(spark, pages, scratch, least):
    linked = warc.with_revisits(pages, least)
    path = f"{scratch}/archives"
    warc.write_archives(linked.selectExpr("concat('urn:n:', page_id) AS record_id", "url", "payload",
                                          "concat('urn:n:', refers_to) AS refers_to").coalesce(2), path, DATE)
    back = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(back) == pages.count() and all(r["error"] is None for r in back.values())
    for page in pages.collect():
        r = back[f"urn:n:{page['page_id']}"]
        holder = {400: 402, 401: 402, 500: 501 if least == 0 else None}.get(page["page_id"])
        assert r["refers_to"] == (f"urn:n:{holder}" if holder else None)
        assert r["payload"] == (None if holder else page["payload"])
        assert r["payload_bytes"] == len(page["payload"]) and r["payload_digest"] == warc.payload_digest(page["payload"])


def test_frames_need_the_dictionary():
    draw = random.Random(2)
    records = [warc.record(f"urn:n:{k}", "http://a.example/", words(draw, 60).encode(), None, DATE) for k in range(300)]
    frames = list(warc.archive_frames(iter(records)))
    assert frames[0][:4] == warc.DICTIONARY and len(frames) == 301
    with pytest.raises(zstandard.ZstdError):
        zstandard.ZstdDecompressor().decompress(frames[1])
    assert [data for _, data, _ in warc.archived_frames(b"".join(frames))] == records


def test_damage_costs_one_record():
    records = [warc.record(f"urn:n:{k}", "u", b"x" * 50 * k, None, DATE) for k in range(1, 4)]
    frames = list(warc.archive_frames(iter(records)))
    broken = bytearray(frames[1])
    broken[len(broken) // 2] ^= 255
    found = list(warc.archived_frames(frames[0] + bytes(broken) + frames[2]))
    assert [f[1] for f in found if f[2] is None] == [records[0], records[2]] and any(f[2] for f in found)
    cut = list(warc.archived_frames(frames[0] + frames[1][:-3]))
    assert cut[0][1] == records[0] and cut[1][2] == "the frame is cut off"
    assert list(warc.archived_frames(b"")) == []


def test_records_are_checked():
    good = warc.record("urn:n:1", "u", b"payload", None, DATE)
    assert "error" not in warc.parsed_record(good)
    assert "no WARC header" in warc.parsed_record(b"plain text")["error"]
    assert "missing warc-date" in warc.parsed_record(good.replace(b"WARC-Date", b"X-Date"))["error"]
    assert "the block has" in warc.parsed_record(good[:-6] + b"\r\n\r\n")["error"]
    assert "digest" in warc.parsed_record(good.replace(b"payload\r\n", b"pAyload\r\n"))["error"]


def test_no_pages(spark, pages, scratch):
    none = warc.with_revisits(pages.limit(0)).selectExpr("'x' AS record_id", "url", "payload", "'y' AS refers_to")
    warc.write_archives(none, f"{scratch}/none", DATE)
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
