"""Similar texts by their word sequences: an exact Jaccard join with adaptive prefixes.

Sets of shingles that share at least a given part hold common shingles near their
start, if all are sorted alike: ``k`` common ones within a prefix that grows with
``k``.  Sorting puts frequent shingles last.  Each set chooses how many common
shingles it asks for: those whose prefix has many other holders take a longer one,
and only partners that share more of it are compared as a whole.

A print of each set, one bit for the parity of the shingles that fall on it, rules out
most other pairs: two sets differ in at least as many shingles as their prints in bits.

Large groups of near copies are not compared pair by pair.  Every set is first
compared with the most typical holder of its shingles, the one whose print agrees in
part with most others: in a group of edited copies that is the one with the fewest
edits.  After that only pairs from different groups are left.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.llm.frequency import least_frequent
from tripflow.llm.storage import Workspace, stored

#: Common shingles that a set may ask for at most.
MOST_COMMON = 4
#: How many listed holders of a shingle cost as much as comparing two sets.
COMPARISON = 50
#: A shingle with more holders is moved to the end of the order, the first so many of them.
CROWDED, FREQUENT = 32, 1 << 17
#: Bits of a print, in numbers of 64.
PRINT_WORDS = 8
#: Numbers of a print with fewer bits say little: unrelated short sets agree in them.
TELLING_BITS = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int = 3) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit digests.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.  A text
    with fewer words is one shingle; without any it has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(words, len(found))
    if not size:
        return np.zeros(0, np.uint64)
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    out = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        out = out * FACTOR + digests[k:k + len(out)]
    return np.unique(out)


def least_overlap(size: int, percent: int) -> int:
    """How many elements a set of ``size`` shares at least with any similar one."""
    return -(-size * percent // 100)


def parity_print(own: np.ndarray) -> np.ndarray:
    """A bit for each place that an odd number of shingles falls on."""
    counts = np.bincount((own >> np.uint64(7)).astype(np.int64) % (64 * PRINT_WORDS), minlength=64 * PRINT_WORDS)
    return np.packbits((counts % 2).astype(bool)).view(np.int64)


def summaries(text: str | Column, words: int, percent: int, frequent: np.ndarray) -> Column:
    """For each text the size, digest and print of its set and its longest prefix, with ``frequent`` shingles last."""

    @F.arrow_udf("struct<size: long, high: long, low: long, print: array<long>, prefix: array<long>>")
    def summary(texts: pa.Array) -> pa.Array:
        sizes, digests, prints, prefixes = [], [], [], []
        for value in texts:
            own = shingles(value.as_py(), words)
            sizes.append(len(own))
            digests.append(xxhash.xxh3_128_digest(own.tobytes()))
            prints.append(parity_print(own))
            if len(frequent):
                last = frequent[np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)] == own
                own = np.r_[own[~last], own[last]]
            prefixes.append(own[:len(own) - least_overlap(len(own), percent) + MOST_COMMON])
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        offsets = np.r_[0, np.cumsum([len(p) for p in prefixes])].astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(high), pa.array(low), pa.array(prints, pa.list_(pa.int64())),
             pa.ListArray.from_arrays(offsets, pa.array(values))], ["size", "high", "low", "print", "prefix"])

    return summary(text)


def alike(a: str | Column, b: str | Column, words: int, percent: int) -> Column:
    """Whether the sets of two texts share ``percent`` or more of the shingles that any of them has."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        known = lru_cache(8)(lambda text: shingles(text, words))
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = known(x.as_py()), known(y.as_py())
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(common * 100 >= (len(x) + len(y) - common) * percent)
        return pa.array(out, pa.bool_())

    return similar(a, b)


def _distinct_sets(summarised: DataFrame) -> DataFrame:
    return summarised.filter("size > 0").groupBy("high", "low", "size").agg(
        F.min("doc_id").alias("first"), F.min("text_key").alias("text_key"), F.any_value("print").alias("print"),
        F.any_value("prefix").alias("prefix"))


def _holders(sets: DataFrame) -> DataFrame:
    """Shingles that stand in the prefixes of several sets, and in how many."""
    held = sets.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    return held.filter("holders > 1")


def frequent_shingles(summarised: DataFrame, own: Workspace) -> np.ndarray:
    """The shingles that crowd the prefixes, at most :data:`FREQUENT`, sorted."""
    crowded = own.stored(_holders(_distinct_sets(summarised)).filter(F.col("holders") > CROWDED), "crowded-shingles")
    least = least_frequent(crowded, "holders", FREQUENT)
    found = crowded.filter(F.col("holders") >= least).select("shingle").toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _postings(sets: DataFrame, percent: int, own: Workspace) -> DataFrame:
    """``(shingle, node, size, asked, typical)``: the prefix of each set, as long as it chooses, without shingles it holds alone.

    ``asked`` common shingles are needed before a partner is compared.  Asking for more
    lists more holders, but leaves fewer partners that have enough of them.
    """
    room = F.col("size") - F.ceil(F.col("size") * percent / 100)
    rows = sets.select("node", room.alias("room"), F.posexplode("prefix").alias("place", "shingle"))
    since = F.greatest(F.lit(1), F.col("place") - F.col("room") + 1).cast("byte")
    rows = own.stored(rows.select("node", "shingle", since.alias("since")).join(_holders(sets), "shingle"), "prefix-shingles")
    numbers = range(1, MOST_COMMON + 1)
    listed = rows.groupBy("node").agg(*[
        F.sum(F.when(F.col("since") <= k, F.col("holders") - 1).otherwise(0)).alias(f"listed_{k}") for k in numbers])
    costs = [F.when(F.col("size") - room >= k, F.struct((F.col(f"listed_{k}") * (1 + COMPARISON / k)).alias("cost"),
                                                       F.lit(k).alias("asked"))) for k in numbers]
    chosen = listed.join(sets.select("node", "size"), "node").select(
        "node", "size", F.array_min(F.array_compact(F.array(*costs)))["asked"].alias("asked"))
    chosen = chosen.join(_typical(sets), "node", "left").fillna(0, "typical")
    return rows.select("node", "shingle", "since").join(chosen, "node").filter("since <= asked").select(
        "shingle", "node", "size", "asked", "typical")


def _typical(sets: DataFrame) -> DataFrame:
    """``(node, typical)``: how many other sets agree with each one in a number of its print, over all its numbers."""
    numbers = sets.select("node", F.posexplode("print").alias("place", "number")).filter(F.bit_count("number") >= TELLING_BITS)
    held = numbers.groupBy("place", "number").agg((F.count(F.lit(1)) - 1).alias("others")).filter("others > 0")
    return numbers.join(held, ["place", "number"]).groupBy("node").agg(F.sum("others").alias("typical"))


def _may_fit(percent: int) -> Column:
    """Whether sizes and prints leave it open that two sets are similar."""
    total = F.col("size") + F.col("other_size")
    apart = sum((F.bit_count(F.col("print")[k].bitwiseXOR(F.col("other_print")[k])) for k in range(PRINT_WORDS)), F.lit(0))
    return ((F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent)
            & (apart * (100 + percent) <= total * (100 - percent)))


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text_key`` is in ``wanted``, and few others.

    Keys are marked by bits of at most a million numbers, however many there are.  These are
    broadcast, so that a join that follows need not shuffle all texts to find a few.
    """
    digest = F.xxhash64("text_key")
    number, place = F.shiftrightunsigned(digest, 44), digest.bitwiseAND(63).cast("int")
    marks = wanted.select(number.alias("number"), place.alias("place")).groupBy("number").agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("marks"))
    found = docs.withColumns({"number": number, "place": place}).join(F.broadcast(marks), "number")
    return found.filter(F.getbit("marks", "place") == 1).select(docs.columns)


def similar_sets(docs: DataFrame, sets: DataFrame, words: int, percent: int, own: Workspace) -> DataFrame:
    """Links ``(a, b)`` between distinct sets that join all similar ones into components."""
    def similar(pairs: DataFrame) -> DataFrame:
        pairs = own.stored(pairs, "candidate-pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        members = own.stored(sets.select("node", "text_key").join(nodes, "node", "left_semi"), "candidates")
        # Grouped by the key of the join, so that copies are dropped early and texts are shuffled once.
        texts = _marked(docs.select("text_key", "text"), members).groupBy("text_key").agg(F.any_value("text").alias("text"))
        texts = own.stored(texts.join(members, "text_key").select("node", "text"), "candidate-texts")
        both = pairs.join(texts.withColumnsRenamed({"node": "a", "text": "a_text"}), "a")
        both = both.join(texts.withColumnsRenamed({"node": "b", "text": "b_text"}), "b")
        return own.stored(both.filter(alike("a_text", "b_text", words, percent)).select("a", "b"), "similar-pairs")

    with Workspace(docs.sparkSession) as passing:
        rows = own.stored(_postings(sets, percent, passing), "postings")
    central = rows.groupBy("shingle").agg(F.max(F.struct("typical", "node", "size", "asked")).alias("central"))
    near = rows.join(central.select("shingle", F.col("central.node").alias("a"), F.col("central.size").alias("other_size"),
                                     F.col("central.asked").alias("other_asked")), "shingle").filter("a <> node")
    near = near.groupBy("a", F.col("node").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.min(F.least("asked", "other_asked")).alias("asked"),
        F.any_value("size").alias("size"), F.any_value("other_size").alias("other_size")).filter("shared >= asked")
    prints = sets.select("node", "print")
    near = near.join(prints.withColumnsRenamed({"node": "b"}), "b").join(
        prints.withColumnsRenamed({"node": "a", "print": "other_print"}), "a")
    links = similar(near.filter(_may_fit(percent)).select("a", "b"))

    rows = rows.drop("typical").join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rows.groupBy("shingle").agg(F.min("root").alias("main"), F.max("root").alias("most")).filter("main < most")
    rows = own.stored(rows.join(mixed.select("shingle", "main"), "shingle").join(prints, "node"), "mixed-postings")
    other = rows.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "print", "asked", "root")])
    apart = rows.filter("root <> main").join(other, "shingle").filter(
        "root <> other_root AND (other_root = main OR node < other_node)").filter(_may_fit(percent))
    pairs = apart.groupBy(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.min(F.least("asked", "other_asked")).alias("asked"))
    return links.union(similar(pairs.filter("shared >= asked").select("a", "b")))


def jaccard_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents whose shingles are alike by ``percent`` or more, directly or through others.

    Returns ``(doc_id, n_shingles, component_id)`` for each row of ``docs``: the number of
    distinct shingles and the smallest id in the group, the document's own if it is alone.
    Two texts are linked if the shingles that both have are at least ``percent`` in a
    hundred of those that any has.  Null texts and texts without words have no shingles and
    are linked with nothing.  Null ids are ignored when the smallest is sought.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), F.md5(F.col(text).cast("binary")).alias("text_key"))
    def summarised(frequent: np.ndarray) -> DataFrame:
        found = docs.select("doc_id", "text_key", summaries("text", words, percent, frequent).alias("own"))
        return found.select("doc_id", "text_key", "own.*")

    with Workspace(docs.sparkSession) as own:
        each = own.stored(summarised(frequent_shingles(summarised(np.zeros(0, np.uint64)), own)), "shingle-summaries")
        sets = own.stored(_distinct_sets(each).withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
        component = connected_components(similar_sets(docs, sets, words, percent, own))
        grouped = sets.join(component, "node", "left").select("high", "low", "first", F.coalesce("root", "node").alias("root"))
        least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
        groups = grouped.join(least, "root").select("high", "low", "component_id")
        alone = F.when(F.col("size") == 0, F.col("doc_id"))
        return stored(each.join(groups, ["high", "low"], "left").select(
            "doc_id", F.col("size").alias("n_shingles"), F.coalesce(alone, "component_id").alias("component_id")), "similar-texts")
