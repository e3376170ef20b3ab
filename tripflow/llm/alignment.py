"""Cross-tokenizer alignment: which tokens of one tokenizer stand where another one has which.

Texts are grouped by their whole content first, so copies are encoded and aligned
once and weigh as many documents as they are.  Places where tokens of both end cut
a text into groups; every pair of tokens within a group is linked.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frequency import least_frequent
from tripflow.llm.storage import stored

#: Characters of text that are encoded at a time.
BLOCK_CHARS = 1 << 22
#: Distinct words that are encoded and aligned at a time: a tokenizer's results take far more memory than their token ids.
PARTS_AT_ONCE = 1 << 13
#: Token pairs of one group that are listed one by one; larger groups are counted by distinct tokens.
WIDE = 1 << 12
#: Most frequent pairs that are looked up without a shuffle.
COMMON_PAIRS = 1 << 17
#: Neither tokenizer joins characters across a single blank between two others.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
MEASURES = "n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
ALIGNED = f"struct<{MEASURES}, links: array<struct<a: int, b: int, times: long>>>"


@cache
def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: printable ones themselves, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level tokenizer (``.json``) and a sentencepiece model, with the bytes of all their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_level_path)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_path)
        byte_of = _byte_of()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = np.full(self.first.get_vocab_size(), b"", object)
        for token, at in vocabulary.items():
            self.first_bytes[at] = bytes(byte_of[c] for c in token)
        names = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.second_bytes = np.array([bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode()
                                      for k, p in enumerate(names)], object)
        self.widths = [np.array([len(b) for b in table], np.int64) for table in (self.first_bytes, self.second_bytes)]
        self.written = np.array([str(k) for k in range(max(map(len, self.widths)))], object)

    def encoded(self, parts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of all parts, each with a blank in front, and their number in each part, for both tokenizers.

        A part that a tokenizer changes has no tokens.
        """
        wanted = [f" {p}" for p in parts]
        sides = [[e.ids for e in self.first.encode_batch_fast(wanted, add_special_tokens=False)],
                 self.second.encode(parts, num_threads=1)]
        whole = "".join(wanted).encode()
        for own, table in zip(sides, (self.first_bytes, self.second_bytes)):
            if b"".join(table[_joined(own)]) != whole:
                for k, part in enumerate(wanted):
                    if b"".join(table[own[k]]) != part.encode():
                        sides[0][k], sides[1][k] = [], []
        return [_joined(own) for own in sides], [np.fromiter(map(len, own), np.int64, len(own)) for own in sides]


def _joined(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


@cache
def _loaded(byte_level_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_level_path, piece_path)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one after another."""
    return np.repeat(starts - _starts(sizes), sizes) + np.arange(sizes.sum())


class AlignedParts:
    """Distinct parts of texts, each encoded by both tokenizers and aligned, with what a text needs of them."""

    def __init__(self, parts: list[str], pair: TokenizerPair):
        shares = [self._aligned(parts[k:k + PARTS_AT_ONCE], pair) for k in range(0, max(1, len(parts)), PARTS_AT_ONCE)]
        first, second, self.groups, self.links, self.written, self.pairs, self.codes, self.times = map(np.concatenate, zip(*shares))
        self.counts = first, second
        self.exact = first > 0

    def _aligned(self, parts: list[str], pair: TokenizerPair) -> tuple[np.ndarray, ...]:
        """For each part its tokens of both kinds, groups, links, groups as text and number of pairs; then all pairs."""
        tokens, counts = pair.encoded(parts)
        exact = counts[0] > 0
        ends = [np.cumsum(w[t]) for w, t in zip(pair.widths, tokens)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        sizes = [np.bincount(g, minlength=len(shared)) for g in group]
        part_ends = ends[0][np.cumsum(counts[0])[exact] - 1]
        part_of = np.flatnonzero(exact)[np.searchsorted(part_ends, shared)]
        links = np.bincount(part_of, sizes[0] * sizes[1], len(parts)).astype(np.int64)
        written = np.full(len(parts), "", object)
        written[exact] = self._written([pair.written[t] for t in tokens], group, part_of)
        codes, times, pair_part = self._pairs(tokens, sizes, part_of)
        return (*counts, np.bincount(part_of, minlength=len(parts)), links, written, np.bincount(pair_part, minlength=len(parts)),
                codes, times)

    @staticmethod
    def _written(tokens: list[np.ndarray], group: list[np.ndarray], part_of: np.ndarray) -> list[str]:
        """The groups of each part as text, such as ``a1,a2|b1;a3|b2,b3``."""
        order = np.argsort(np.r_[group[0] * 2, group[1] * 2 + 1], kind="stable")
        place = np.r_[group[0] * 2, group[1] * 2 + 1, -1][np.r_[order, -1]]
        here, after = place[:-1], place[1:]
        last = np.r_[part_of, -1][here // 2] != np.r_[part_of, -1][np.where(after < 0, -1, after // 2)]
        mark = np.select([here == after, here // 2 == after // 2, ~last], [",", "|", ";"], "\n").astype(object)
        return "".join(np.concatenate(tokens)[order] + mark).split("\n")[:-1]

    @staticmethod
    def _pairs(tokens: list[np.ndarray], sizes: list[np.ndarray], part_of: np.ndarray) -> tuple[np.ndarray, ...]:
        """Linked pairs as ``a << 32 | b``, how often each is meant, and its part, in order of parts."""
        firsts = [_starts(s) for s in sizes]
        total = sizes[0] * sizes[1]
        few = np.where(total <= WIDE, sizes[0], 0)
        left = _ranges(firsts[0], few)
        spread = np.repeat(sizes[1], few)
        right = _ranges(np.repeat(firsts[1], few), spread)
        codes = [np.repeat(tokens[0][left], spread) << 32 | tokens[1][right]]
        times = [np.ones(len(right), np.int64)]
        owner = [np.repeat(np.repeat(part_of, few), spread)]
        for g in np.flatnonzero(total > WIDE):
            (a, n), (b, m) = (np.unique(t[f[g]:f[g] + s[g]], return_counts=True) for t, f, s in zip(tokens, firsts, sizes))
            codes.append((a[:, None] << 32 | b).ravel())
            times.append((n[:, None] * m).ravel())
            owner.append(np.full(len(codes[-1]), part_of[g]))
        found = [np.concatenate(x) for x in (codes, times, owner)]
        order = np.argsort(found[2], kind="stable")
        return tuple(x[order] for x in found)


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def aligned_block(texts: list[str | None], pair: TokenizerPair) -> Iterator[dict]:
    """The measures and links of each text.  Words that texts share are encoded and aligned once."""
    index: dict[str, int] = {}
    rows = [np.array([index.setdefault(p, len(index)) for p in BETWEEN_WORDS.split(t)] if t else [], np.int64) for t in texts]
    parts = AlignedParts(list(index), pair)
    firsts = _starts(parts.pairs)
    for own in rows:
        if not len(own) or not parts.exact[own].all():
            yield {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "links": ([], [], [])}
            continue
        used, times = np.unique(own, return_counts=True)
        sizes = parts.pairs[used]
        at = _ranges(firsts[used], sizes)
        codes, place = np.unique(parts.codes[at], return_inverse=True)
        weights = np.bincount(place, parts.times[at] * np.repeat(times, sizes)).astype(np.int64)
        yield {"n_a": parts.counts[0][own].sum(), "n_b": parts.counts[1][own].sum(), "n_groups": parts.groups[own].sum(),
               "n_links": parts.links[own].sum(), "groups_sha256": sha256(";".join(parts.written[own]).encode()).hexdigest(),
               "links": (codes >> 32, codes & 0xFFFFFFFF, weights)}


def alignment(text: str | Column, byte_level_path: str, piece_path: str) -> Column:
    """A column with the alignment of each text: its measures and distinct links with their number."""

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = _loaded(byte_level_path, piece_path)
        for block in _blocks(text.as_py() for texts in batches for text in texts):
            yield _as_arrow(list(aligned_block(block, pair)))

    return aligned(text)


def _as_arrow(rows: list[dict]) -> pa.StructArray:
    offsets = np.r_[0, np.cumsum([len(r["links"][0]) for r in rows])].astype(np.int32)
    fields = [pa.array(np.concatenate([r["links"][k] for r in rows]), t) for k, t in enumerate((pa.int32(), pa.int32(), pa.int64()))]
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    columns = [pa.array([r[n] for r in rows], pa.string() if n == "groups_sha256" else pa.int64()) for n in names]
    links = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["a", "b", "times"]))
    return pa.StructArray.from_arrays([*columns, links], [*names, "links"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of tokens is linked, and whether none is more frequent for its ``a``."""
    pairs = aligned.select("copies", F.inline("links")).groupBy("a", "b").agg(F.sum("copies").alias("documents"))
    pairs = stored(pairs, "token-pairs")
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def tokenizer_alignment(docs: DataFrame, byte_level_path: str, piece_path: str, text: str = "text",
                        key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all texts: measures of every document, and the linked pairs of tokens.

    The first tokenizer reads each text with a blank in front, as the second one does by
    itself.  Special tokens are neither added nor recognised.  Texts that are null or
    empty, or that a tokenizer changes, have no tokens: their measures are 0 and their
    digest is empty.  Documents hold, for each row of ``docs``:

    - ``n_a``, ``n_b``: tokens; ``n_groups``: parts between places where tokens of both end
    - ``n_links``: pairs of tokens within a group
    - ``n_best``: links to the most frequent partner, over all documents, of their first token
    - ``count_sum``: documents that hold the pair, added up over all links
    - ``groups_sha256``: digest of the groups' token ids

    Pairs are rows ``(a, b, documents, best)``.  The most frequent ones, at most
    :data:`COMMON_PAIRS`, are broadcast to the texts; links to all others are shuffled.
    """
    texts = docs.filter(F.length(text) > 0).groupBy(F.col(text).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    aligned = texts.select(F.sha2("text", 256).alias("digest"), "copies",
                           alignment("text", byte_level_path, piece_path).alias("own"))
    aligned = stored(aligned.select("digest", "copies", "own.*"), "aligned-texts")
    pairs = stored(pair_counts(aligned), "token-pair-counts")
    least = least_frequent(pairs, "documents", COMMON_PAIRS)
    common = F.broadcast(pairs.filter(F.col("documents") >= least))
    links = aligned.select("digest", F.inline("links"))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("digest").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                           F.sum(F.col("times") * F.col("documents")).alias("count_sum"))

    rare = links.join(common, ["a", "b"], "left_anti").join(pairs.filter(F.col("documents") < least), ["a", "b"])
    sums = summed(links.join(common, ["a", "b"])).union(summed(rare))
    sums = sums.groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    whole = aligned.drop("copies", "links").join(sums, "digest", "left")
    found = docs.select(F.col(key).alias("doc_id"), F.sha2(F.col(text), 256).alias("digest")).join(whole, "digest", "left")
    return found.select("doc_id", *[F.coalesce(m, F.lit(0)).alias(m) for m in measures],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")), pairs
