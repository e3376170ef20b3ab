"""Benchmark decontamination: documents that contain a test item up to a few edits.

An item that occurs in a text with at most ``e`` edits, cut into ``e + 1``
pieces, has at least one piece there without any edit.  So every piece of every
item goes into one Aho-Corasick automaton, a single pass finds all exact piece
hits, and the surroundings of each hit are verified with Myers' bit-parallel
edit distance.  Texts and items are compared as lower-case words and numbers
with one blank between them, so layout and ASCII punctuation use up no edits.
The blanks around an item belong to it, so a short one is not found inside a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHES = "array<struct<item_id: long, distance: int, start: int, end: int>>"
#: Bytes of UTF-8 with all ASCII characters but letters and digits turned into blanks.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def normalised(text: str | None) -> str:
    plain = (text or "").lower().encode("utf-8", "replace").translate(WORD_BYTES)
    return b" ".join(plain.split()).decode("utf-8")


def pieces(item: str, errors: int) -> Iterator[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length with their offsets."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


class Pattern:
    """One item, ready for Myers' algorithm: a bit mask for each of its characters."""

    def __init__(self, item_id: int, text: str, errors: int):
        self.item_id, self.text, self.errors = item_id, text, errors
        self.masks: dict[str, int] = {}
        for k, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << k

    def distance(self, window: str) -> tuple[int, int]:
        """The least edit distance between the item and any part of ``window``, and where that part ends."""
        size = len(self.text)
        full, top = (1 << size) - 1, 1 << size - 1
        up, down, score = full, 0, size
        best, end = size, 0
        for k, c in enumerate(window, 1):
            match = self.masks.get(c, 0)
            diagonal = ((match & up) + up ^ up) | match | down
            rise, fall = (down | ~(diagonal | up)) & full, up & diagonal
            score += bool(rise & top) - bool(fall & top)
            if score < best:
                best, end = score, k
            rise, fall = rise << 1 & full, fall << 1 & full
            up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal
        return best, end


class ItemIndex:
    """All pieces of a set of items in one automaton; it travels as its items and is built anew on arrival."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.made_from = items, error_rate
        self.patterns: list[Pattern] = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normalised(text)
            errors = int(len(text) * error_rate)
            if text:
                text = f" {text} "
                for at, piece in pieces(text, errors):
                    places.setdefault(piece, []).append((len(self.patterns), at))
                self.patterns.append(Pattern(item_id, text, errors))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def __reduce__(self):
        return ItemIndex, self.made_from

    def matches(self, text: str | None) -> list[dict]:
        """The best occurrence of each item found in ``text``, positions in the normalised text.

        A window reaches far enough to cover the hits that follow within the error
        budget, so those are not verified again.
        """
        text = normalised(text)
        if not text or not self.patterns:
            return []
        text, size_before = f" {text} ", len(text)
        best: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        for last, (size, found) in self.automaton.iter(text):
            for k, offset in found:
                pattern, start = self.patterns[k], last + 1 - size - offset
                before = tried.get(k)
                if k in best and best[k][0] == 0 or before is not None and before <= start <= before + pattern.errors:
                    continue
                low = max(0, start - pattern.errors)
                high = max(0, start + len(pattern.text) + 2 * pattern.errors)
                tried[k] = start
                if text.startswith(pattern.text, max(0, start)) and start >= 0:
                    distance, low, end = 0, start, len(pattern.text)
                else:
                    distance, end = pattern.distance(text[low:high])
                if distance <= pattern.errors and (k not in best or distance < best[k][0]):
                    best[k] = distance, max(low, low + end - len(pattern.text)), low + end
        return [{"item_id": self.patterns[k].item_id, "distance": d, "start": a, "end": min(b - 2, size_before)}
                for k, (d, a, b) in sorted(best.items())]


def contained_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                    item_text: str = "text", error_rate: float = 0.05, slice_chars: int = 20_000_000) -> Column:
    """A column with the benchmark items that each text of ``docs`` contains.

    An item counts if some part of the text is within ``error_rate`` edits for each
    of its characters.  Entries hold the item's id, its least edit distance and
    where it was found.  Null and empty texts and items match nothing.  The
    benchmark is indexed in slices of about ``slice_chars`` characters, each of
    which is broadcast, so what is sent at once stays bounded.
    """
    items = benchmark.select(F.col(item).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    items = items.filter(F.length("text") > 0).distinct()
    slices = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // slice_chars

    def found_in(part: int) -> Column:
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part)
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in own.collect()], error_rate))

        @F.arrow_udf(MATCHES)
        def matches(texts: pa.Array) -> pa.Array:
            return pa.array([index.value.matches(t.as_py()) for t in texts], pa.list_(pa.struct(
                [("item_id", pa.int64()), ("distance", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))

        return matches.asNondeterministic()(docs[text])

    return reduce(F.concat, [found_in(part) for part in range(slices)])
