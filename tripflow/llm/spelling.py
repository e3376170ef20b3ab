"""Spelling variants: words one edit apart, each led to the usual form of its group.

An inserted, deleted or replaced letter changes how often letters occur in a word by
two at most.  So words of a length are kept in a k-d tree over their letter counts,
and a search skips every part of the tree whose box of counts is further away than
that.  Only words that remain have their letters compared in order.

Counts are written as bits, one for each of "occurs", "occurs twice" and so on: the
distance of two words is then the number of differing bits, and the box around a
set of words is given by the bits that all of them and any of them have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

#: Letters fall into this many kinds by code point; counts above LEVELS are the same to the tree.
KINDS, LEVELS = 32, 4
#: Letters of all words that one part of the tree holds, as estimated from SAMPLE words.
PART_LETTERS = 1 << 18
SAMPLE = 1 << 16
#: Words that are compared with all queries near them instead of being split further.
LEAF = 64
PAIRS = 1 << 22
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(text: str | Column) -> Column:
    """The words of each text: runs of Latin letters, accented ones included, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(r"[A-Za-zÀ-ÿ]+"), 0)


def letters(words: list[str], width: int) -> np.ndarray:
    """Code points, a row for each word, filled up with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def count_bits(points: np.ndarray) -> np.ndarray:
    """Letter counts of each row of code points, ``KINDS * LEVELS`` bits in two numbers."""
    rows = np.arange(len(points))
    seen = np.zeros((len(points), KINDS), np.uint8)
    bits = np.zeros((len(points), LEVELS, KINDS), np.uint8)
    for column in points.T:
        kind = column % KINDS
        there = column > 0
        level = np.minimum(seen[rows, kind], LEVELS - 1)
        bits[rows[there], level[there], kind[there]] = 1
        seen[rows[there], kind[there]] = level[there] + 1
    return np.packbits(bits.reshape(len(points), KINDS * LEVELS), axis=1).view(np.uint64)


def _ones(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits[..., 0]) + np.bitwise_count(bits[..., 1])


def gap(bits: np.ndarray, every: np.ndarray, some: np.ndarray) -> np.ndarray:
    """The distance from letter counts to the box around words, given the bits that all and any of those have."""
    return _ones((every & ~bits) | (bits & ~some))


def _halves(bits: np.ndarray) -> np.ndarray | None:
    """Whether each word has the bit that splits them most evenly; None if all are the same."""
    single = np.unpackbits(bits.view(np.uint8), axis=1)
    held = single.sum(axis=0, dtype=np.int64)
    best = int(np.minimum(held, len(bits) - held).argmax())
    return single[:, best].astype(bool) if 0 < held[best] < len(bits) else None


def boxes(bits: np.ndarray, parts: float) -> np.ndarray:
    """A k-d tree with about ``parts`` leaves, as the box of each: the bits all its words have, and those any may have.

    Boxes are bounded by the splits alone, so every word lies in exactly one, seen or not.
    """
    everything = np.full(2, ~np.uint64(0))
    open_parts, done = [(bits, everything & np.uint64(0), everything, parts)], []
    while open_parts:
        own, every, some, share = open_parts.pop()
        held = np.unpackbits(own.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
        best = int(np.minimum(held, len(own) - held).argmax()) if len(own) else 0
        if share <= 1 or not len(own) or not 0 < held[best] < len(own):
            done.append((every, some))
            continue
        mark = np.packbits(np.arange(KINDS * LEVELS) == best).view(np.uint64)
        has = (own & mark).any(axis=1)
        open_parts.append((own[has], every | mark, some, share * has.mean()))
        open_parts.append((own[~has], every, some & ~mark, share * (1 - has.mean())))
    return np.array(done)


def close_pairs(words: np.ndarray, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of queries and words whose letter counts are within ``reach``, found in a k-d tree over the words."""
    parts = [(np.arange(len(words)), np.arange(len(queries)))]
    while parts:
        own, near = parts.pop()
        if not len(own):
            continue
        bits = words[own]
        near = near[gap(queries[near], np.bitwise_and.reduce(bits), np.bitwise_or.reduce(bits)) <= reach]
        halves = _halves(bits) if len(own) > LEAF and len(near) else None
        if halves is not None:
            parts += [(own[halves], near), (own[~halves], near)]
            continue
        step = max(1, PAIRS // len(own))
        for at in range(0, len(near), step):
            some = near[at:at + step]
            q, w = np.nonzero(_ones(queries[some, None] ^ bits) <= reach)
            yield some[q], own[w]


def one_edit(longer: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Whether rows of code points are one replaced letter apart, or one deleted letter if the first are longer."""
    size = word.shape[1]
    if longer.shape[1] == size:
        return (longer != word).sum(axis=1) == 1
    head = np.logical_and.accumulate(longer[:, :size] == word, axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((longer[:, 1:] == word)[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= size


def _ends(points: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the first and last letters, half of ``size`` each: one edit leaves one of them as it is."""
    half = size // 2
    sides = (points[:, :half], points[:, points.shape[1] - (size - half):])
    factor = np.uint64(0x9E3779B97F4A7C15)
    found = []
    for side in sides:
        digest = np.zeros(len(points), np.uint64)
        for column in side.T:
            digest = (digest ^ column) * factor
            digest ^= digest >> np.uint64(29)
        found.append(digest)
    return tuple(found)


def _summed(word: np.ndarray, other: np.ndarray, names: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    """For every word in pairs, how many others it has, and the one with the largest count, then first in order."""
    order = np.lexsort((names[other], -n[other], word))
    word, other = word[order], other[order]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
    return {"word": names[word[first]], "n_near": np.diff(np.r_[first, len(word)]), "near_n": n[other[first]],
            "near": names[other[first]]}


def near_in_part(rows: pa.Table) -> pa.Table:
    """Near words within one part of the tree, from rows ``(size, query, word, n)``.

    Words of the part's own ``size`` are searched for those one letter replaced away;
    longer queries for those they become by losing a letter.
    """
    size = rows["size"][0].as_py()
    query = rows["query"].to_numpy()
    names, n = np.array(rows["word"].to_pylist(), f"<U{size + 1}"), rows["n"].to_numpy()
    length = np.char.str_len(names)
    found = []
    here = np.flatnonzero(~query)
    own = letters(names[here], size)
    for width, reach in ((size, 2), (size + 1, 1)):
        asked = np.flatnonzero(query & (length == width))
        if not len(asked) or not len(here):
            continue
        points = letters(names[asked], width)
        ends = list(zip(_ends(points, size), _ends(own, size)))
        for q, w in close_pairs(count_bits(own), count_bits(points), reach):
            alike = (ends[0][0][q] == ends[0][1][w]) | (ends[1][0][q] == ends[1][1][w])
            q, w = q[alike], w[alike]
            edited = one_edit(points[q], own[w])
            found.append((asked[q[edited]], here[w[edited]]))
            if width > size:
                found.append(found[-1][::-1])
    pairs = [np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)] if found else [np.zeros(0, np.int64)] * 2
    sums = _summed(*pairs, names, n)
    return pa.table({k: pa.array(v.tolist(), t) for (k, v), t in zip(
        sums.items(), (pa.string(), pa.int64(), pa.int64(), pa.string()))})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near_n, near)`` for every word of ``(word, n)`` that has others one edit away.

    ``n_near`` counts them, ``near`` is the one with the largest ``n``, ties going to the
    first in code-point order.  The tree's upper levels are fitted on :data:`SAMPLE` words;
    all words are searched.  Each word is sent to the parts that may hold near ones.
    """
    sized = words.withColumn("size", F.length("word"))
    total = dict(sized.groupBy("size").count().collect())
    drawn: dict[int, list[str]] = {}
    for row in sized.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).collect():
        drawn.setdefault(row["size"], []).append(row["word"])
    trees = {size: boxes(count_bits(letters(drawn.get(size, []), size)), number * size / PART_LETTERS)
             for size, number in total.items()}

    @F.arrow_udf("array<struct<size: int, part: int, query: boolean>>")
    def places(names: pa.Array) -> pa.Array:
        names = np.array(names.to_pylist(), object)
        sizes = np.array([len(w) for w in names])
        out: list[list[dict]] = [[] for _ in names]
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            bits = count_bits(letters(names[at].tolist(), size))
            for target, reach in ((size, 2), (size - 1, 1)):
                for part, (every, some) in enumerate(trees.get(int(target), ())):
                    distance = gap(bits, every, some)
                    for k in at[distance <= reach]:
                        out[k].append({"size": int(target), "part": part, "query": True})
                    for k in at[(distance == 0) & (target == size)]:
                        out[k].append({"size": int(target), "part": part, "query": False})
        return pa.array(out, pa.list_(pa.struct([("size", pa.int32()), ("part", pa.int32()), ("query", pa.bool_())])))

    sent = words.select("word", "n", F.inline(places("word")))
    found = sent.groupBy("size", "part").applyInArrow(near_in_part, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where ``(word, form)`` leads in the end.  Every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                         F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "word-roots")
        if moved.filter("moved").isEmpty():
            return roots
        roots = moved.select("word", "root")


def spelling_variants(occurrences: DataFrame, word: str = "word", least_letters: int = 5,
                      least_count: int = 3) -> DataFrame:
    """The usual form of every word, from a row for each of its occurrences.

    Words with fewer letters or occurrences are left out, nulls too.  Returns ``word``;
    ``form``, the most frequent word one edit away, if it is at least twice as frequent,
    else null; ``root``, where following the forms ends, the word itself if it has none;
    ``n``, its occurrences; ``n_near``, how many words are one edit away; ``form_n``, the
    occurrences of the form.
    """
    words = occurrences.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    words = stored(words.filter((F.col("n") >= least_count) & (F.length("word") >= least_letters)), "words")
    usual = F.col("near_n") >= 2 * F.col("n")
    known = words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n"))
    known = stored(known, "word-forms")
    roots = _roots(known.filter("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
