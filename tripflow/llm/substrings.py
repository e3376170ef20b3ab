"""Substring deduplication: passages that stand in texts more than once, whatever stands around them.

Texts are cut into chunks where a rolling gear hash of the last 32 bytes has its
top bits at zero.  Cuts depend on content alone, so after an insertion they fall
into place again within a chunk or two.  Equal chunks have equal digests, and
neighbouring chunks that were there before form a repeated passage.
Longer stretches of chunks have digests as well.  They tell the document that
holds a whole passage from those that only share a line of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

#: A chunk has 2**AVERAGE_BITS bytes beyond the shortest on average.
AVERAGE_BITS = 4
SHORTEST = 16
LONGEST = 256
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def cuts(data: bytes) -> list[int]:
    """Where the chunks of UTF-8 text end; never within a character."""
    text = np.frombuffer(data, np.uint8)
    rolling = GEAR[text]
    for step in (1, 2, 4, 8, 16):  # sums of 2, 4, ... 32 bytes, each shifted by its distance
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    starts = (text & 0xC0) != 0x80
    wanted = np.flatnonzero((rolling[:-1] >> np.uint32(32 - AVERAGE_BITS) == 0) & starts[1:]) + 1
    ends, last = [], 0
    for at in [*wanted.tolist(), len(data)]:
        while at - last > LONGEST:
            last += LONGEST
            while not starts[last]:
                last -= 1
            ends.append(last)
        if at - last >= SHORTEST or at == len(data):
            ends.append(at)
            last = at
    return ends


def stretches(ends: list[int], digests: list[int]) -> list[tuple[int, int]]:
    """Stretches of neighbouring chunks, nested in each other, up to the whole text.

    Each joins about four of the next shorter ones.  Where it ends depends on the
    digest of its last chunk, so equal passages have equal stretches inside.  There
    are about a third as many stretches as chunks.
    """
    out, bounds, marks = [], np.array(ends), np.array(digests, np.uint64)
    while len(bounds) > 1:
        closes = marks & np.uint64(3) == 3
        closes[-1] = True
        last = np.flatnonzero(closes)
        first = np.r_[0, last[:-1] + 1]
        joined = last > first
        out += zip(np.r_[0, bounds][first[joined]].tolist(), bounds[last[joined]].tolist())
        bounds, marks = bounds[last], marks[last] >> np.uint64(2)
    return out


def chunks(text: str | Column) -> Column:
    """The chunks of each text and their stretches: ``array<struct<digest, start, end, again>>``.

    Places are in characters, end exclusive.  ``again`` tells whether the same text has
    an equal one further ahead.
    """

    @F.arrow_udf("array<struct<digest: long, start: int, end: int, again: boolean>>")
    def chunked(texts: pa.Array) -> pa.Array:
        digest = xxhash.xxh3_64_intdigest
        offsets, digests, starts, ends, again = [0], [], [], [], []
        for value in texts:
            data = (value.as_py() or "").encode("utf-8", "replace")
            if data:
                own = cuts(data)
                spans = list(zip([0, *own], own))
                found = [digest(data[a:b]) for a, b in spans]
                longer = stretches(own, found)
                found += [digest(data[a:b]) for a, b in longer]
                digests += found
                places = np.array(spans + longer)
                order = np.argsort(places[:, 0], kind="stable")
                repeats = np.ones(len(found), bool)
                repeats[order[np.unique(np.array(found, np.uint64)[order], return_index=True)[1]]] = False
                again.append(repeats)
                if not data.isascii():
                    places = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)][places]
                starts.append(places[:, 0])
                ends.append(places[:, 1])
            offsets.append(len(digests))
        none = [np.zeros(0, np.int64)]
        fields = [pa.array(np.array(digests, np.uint64).view(np.int64)),
                  *(pa.array(np.concatenate(none + x).astype(np.int32)) for x in (starts, ends)),
                  pa.array(np.concatenate(none + again).astype(bool))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(fields, ["digest", "start", "end", "again"]))

    return chunked(text)


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", least_chars: int = 64) -> DataFrame:
    """Passages that stand earlier as well: ``(doc_id, start, end, first_doc_id, origins)``.

    Earlier means in a document with a smaller id, or further ahead in the same one.
    A passage is a run of chunks that all stand earlier, at least ``least_chars``
    long; up to about a chunk at either end of what is truly repeated is not counted
    in.  The first occurrence keeps its text.  ``origins`` lists them as
    ``array<struct<doc_id, chars>>``, the one with most characters first, then by
    id; ``first_doc_id`` is the first of them.  Every part of the passage counts for
    one document: the smallest id that has the longest stretch around it, which is
    the document's own for what only repeats there.  Null and empty texts, and
    documents without an id have no rows.  Digests have 64 bits, so that a chunk alone
    could match by accident, but hardly two in a row.
    """
    found = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), chunks(docs[text]).alias("chunks"))
    each = stored(found.select("doc_id", F.inline("chunks")), "chunks")
    shared = each.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                        F.max("again").alias("within"))
    shared = stored(shared.filter("first < last OR within").select("digest", "first"), "shared-chunks")
    later = each.join(shared, "digest").filter("first < doc_id OR again").select("doc_id", "start", "end", "first")
    along = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "first")
    reached = F.coalesce(F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    widest = later.withColumn("reached", reached).filter("end > reached")
    runs = widest.withColumn("run", F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(along))
    parts = runs.groupBy("doc_id", "run", "first").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                       F.sum(F.col("end") - F.col("start")).alias("chars"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("chars")).alias("less"), "first")))
    passages = parts.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                  ranked.alias("ranked"))
    origins = F.transform("ranked", lambda o: F.struct(o["first"].alias("doc_id"), (-o["less"]).alias("chars")))
    return passages.filter(F.col("end") - F.col("start") >= least_chars).select(
        "doc_id", "start", "end", F.col("ranked")[0]["first"].alias("first_doc_id"), origins.alias("origins"))


def without_passages(docs: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the given passages cut out of their texts."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if value is not None and own:
                ends = [0, *(s["end"] for s in own)]
                value = "".join(value[a:b] for a, b in zip(ends, [*(s["start"] for s in own), len(value)], strict=True))
            out.append(value)
        return pa.array(out, pa.string())

    spans = passages.groupBy(F.col("doc_id").alias("__key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("__spans"))
    joined = docs.join(spans, docs[key] == spans["__key"], "left")
    return joined.withColumn(text, cut(F.col(text), F.col("__spans"))).drop("__key", "__spans")
