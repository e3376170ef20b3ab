"""Near-duplicate documents: SimHash fingerprints linked by covering locality-sensitive hashing.

Two 64-bit fingerprints are linked if they differ in at most ``radius`` bits.
The search is exact.  Every bit position gets a vector of ``radius + 1`` bits,
and every non-zero vector ``v`` of that length gives one table, whose mask
keeps the positions with an odd inner product with ``v``.  The vectors of at
most ``radius`` differing positions cannot span the space, so some ``v`` is
orthogonal to all of them, and in that table the two fingerprints agree on all
kept bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.storage import stored

BITS = 64
SEED = 42
BLOCK = 1 << 14
#: Fingerprints that one bucket may hold before it is split by a second set of masks.
BUCKET_LIMIT = 2048


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of one text, as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    Each shingle of ``words`` words, repeats included, votes with the bits of its
    XXH64; a bit is set if over half of the votes set it.  A text with fewer words
    is one shingle; a null text or one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    runs = zip(*(found[k:] for k in range(words))) if len(found) > words else [found]
    digest = xxhash.xxh64_intdigest
    votes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(votes), BLOCK):
        bits = np.unpackbits(votes[at:at + BLOCK].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(votes), bitorder="little").view("<i8")[0])


def simhash(text: str | Column, words: int = 3) -> Column:
    """A column with the fingerprint of each text."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return fingerprints(text)


def covering_masks(radius: int, positions: Sequence[int] = range(BITS)) -> list[int]:
    """Masks over ``positions`` such that any ``radius`` positions are all cleared in one of them."""
    size = (1 << radius + 1) - 1
    vectors = {p: 1 + k % size for k, p in enumerate(positions)}
    return [sum(1 << p for p, m in vectors.items() if (m & v).bit_count() % 2) for v in range(1, size + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _roots(prints: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the first row of its component among rows of the same group.

    ``groups`` is sorted.  Rows are compared with all others of their group, a
    bounded block at a time, and take the smallest root found until none changes.
    """
    roots = np.arange(len(prints))
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[first, len(groups)])
    size_at = np.repeat(sizes, sizes)
    few = size_at <= 32
    near = []
    for step in range(1, int(sizes[sizes <= 32].max(initial=1))):
        pair = np.flatnonzero((groups[step:] == groups[:-step]) & few[step:])
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + step]) <= radius]
        near.append(np.column_stack((pair, pair + step)))
    if near:
        a, b = np.concatenate(near).T
        while True:
            before = roots.copy()
            np.minimum.at(roots, b, roots[a])
            np.minimum.at(roots, a, roots[b])
            roots = roots[roots]
            if np.array_equal(before, roots):
                break
    for start, size in zip(first[sizes > 32], sizes[sizes > 32], strict=True):
        own = prints[start:start + size]
        label = np.arange(size)
        rows = max(1, (1 << 22) // size)
        while True:
            before = label.copy()
            for at in range(0, size, rows):
                linked = np.bitwise_count(own[at:at + rows, None] ^ own) <= radius
                label[at:at + rows] = np.where(linked, label, size).min(axis=1)
            label = label[label]
            if np.array_equal(before, label):
                break
        roots[start:start + size] = start + label
    return roots


def _links_within_groups(radius: int):
    """Links ``(a, b)`` that connect the near rows of each group, one at most for each row.

    Batches have columns ``bucket``, sorted, and ``print``.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                groups = np.r_[groups, batch.column(0).to_numpy()]
                prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
            whole = len(groups) if batch is None else int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if not whole:
                continue
            own = prints[:whole]
            roots = _roots(own, groups[:whole], radius)
            linked = np.flatnonzero(roots != np.arange(whole))
            yield pa.RecordBatch.from_arrays([pa.array(own[linked].view(np.int64)),
                                              pa.array(own[roots[linked]].view(np.int64))], ["a", "b"])
            groups, prints = groups[whole:], prints[whole:]

    return links


def _crowded(rows: DataFrame) -> DataFrame:
    """Rows of buckets that hold more than one, with the bucket's size."""
    return rows.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).filter("size > 1")


def _masked(masks: list[int]) -> Column:
    return F.array(*[F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks])


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits into components.

    ``prints`` has one column ``print`` of distinct fingerprints.  Each goes to one
    bucket per table; buckets are compared whole, and yield a link per row at most.
    A bucket above :data:`BUCKET_LIMIT` is first split by masks over the positions
    that its own mask dropped, which keeps the guarantee.  With a radius of 3 the
    rows of a bucket then agree on all but about 14 bits, so its size is bounded
    however many near copies there are.
    """
    masks = covering_masks(radius)
    inner = [covering_masks(radius, [p for p in range(BITS) if not m >> p & 1]) for m in masks]
    compare = _links_within_groups(radius)

    def compared(rows: DataFrame) -> DataFrame:
        return rows.select("bucket", "print").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")

    tables = prints.select("print", F.posexplode(_masked(masks)).alias("table", "kept"))
    buckets = _crowded(tables.select("print", "table", F.xxhash64("table", "kept").alias("bucket")))
    large = buckets.filter(F.col("size") > BUCKET_LIMIT)
    again = F.element_at(F.array(*[_masked(m) for m in inner]), F.col("table") + 1)
    split = large.select("print", "bucket", F.posexplode(again).alias("part", "kept"))
    split = _crowded(split.select("print", F.xxhash64("bucket", "part", "kept").alias("bucket")))
    return compared(buckets.filter(F.col("size") <= BUCKET_LIMIT)).union(compared(split))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3,
                    radius: int = 3) -> DataFrame:
    """The fingerprint and the group of near copies of every document.

    Returns one row ``(doc_id, print, component_id)`` for each row of ``docs``;
    ``component_id`` is the smallest id in the group, the document's own if it has
    no near copy.  Groups are connected components: copies of copies belong
    together.  Ids that are null are ignored when the smallest is sought.
    """
    prints = stored(docs.select(F.col(key).alias("doc_id"), simhash(docs[text], words).alias("print")), "fingerprints")
    same = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    component = connected_components(near_links(same.select("print"), radius))
    linked = same.join(component, same["print"] == component["node"], "left")
    linked = linked.select("print", "first", F.coalesce("root", "print").alias("root"))
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(linked.join(groups, "root").select("print", "component_id"), "fingerprint-groups")
    return prints.join(classes, "print").select("doc_id", "print", "component_id")
