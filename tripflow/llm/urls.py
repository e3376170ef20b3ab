"""URL filters: all glob rules matched at once by a bit-parallel automaton.

Every rule is a glob over a canonical URL, the host in lower case followed by
the path: ``*`` stands for any characters but a slash, ``**`` for any, ``?`` for
one that is no slash.  The states of all globs lie side by side in 64-bit words.
One step of the extended Shift-And algorithm moves them all on by one character,
for a whole batch of URLs in step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLASH = ord("/")
WORD = 64
#: URLs that move through the automaton together.
BATCH = 4096


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and for texts without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host, its subdomains and the paths below a prefix, written like ``example.net/en/``."""

    site: str
    verdict: str

    def globs(self) -> list[str]:
        return [f"{self.site}**", f"*.{self.site}**"]


class GlobSet:
    """Globs compiled to masks over the bits of all their states."""

    def __init__(self, globs: Sequence[str]):
        starts, finals, moves, loops = [], [], [], []
        state = 0
        for glob in globs:
            starts.append(state)
            text = glob.encode("utf-8")
            at = 0
            while at < len(text):
                if text[at:at + 1] == b"*":
                    anything = text[at + 1:at + 2] == b"*"
                    loops.append((state, anything))
                    at += 1 + anything
                else:
                    state += 1
                    moves.append((state, text[at]))
                    at += 1
            finals.append(state)
            state += 1
        self.words = max(1, -(-state // WORD))
        self.start = self._bits(starts)
        self.final = np.array(finals, np.int64)
        self.move = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        question = ord("?")
        wild = self._bits(s for s, c in moves if c == question)
        self.move |= wild
        self.move[SLASH] = 0
        for c in {c for _, c in moves} - {question}:
            self.move[c] |= self._bits(s for s, own in moves if own == c)
        self.stay |= self._bits(s for s, _ in loops)
        self.stay[SLASH] = self._bits(s for s, anything in loops if anything)

    def _bits(self, states) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for s in states:
            out[s // WORD] |= np.uint64(1 << s % WORD)
        return out

    def matches(self, urls: Sequence[bytes]) -> np.ndarray:
        """Which globs match each whole URL: a row for each URL, a column for each glob."""
        sizes = np.array([len(u) for u in urls], np.int64)
        found = np.zeros((len(urls), len(self.final)), bool)
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, len(urls), BATCH):
            rows = order[at:at + BATCH]
            ends = sizes[rows]
            text = np.frombuffer(b"".join(urls[r] for r in rows), np.uint8)
            first = np.cumsum(ends) - ends
            states = np.tile(self.start, (len(rows), 1))
            for k in range(int(ends[0]) if len(ends) else 0):
                live = int(np.searchsorted(-ends, -k))  # URLs are in order of length, longest first
                own, c = states[:live], text[first[:live] + k]
                moved = own << np.uint64(1)
                moved[:, 1:] |= own[:, :-1] >> np.uint64(WORD - 1)
                states[:live] = moved & self.move[c] | own & self.stay[c]
            found[rows] = states[:, self.final // WORD] >> (self.final % WORD).astype(np.uint64) & np.uint64(1) != 0
        return found


def url_verdict(host: Column, path: Column, rules: Sequence[SiteRule], blocked: Sequence[str]) -> Column:
    """``struct<rule: string, verdict: string>`` for each URL, given as host and path.

    Of the site rules that fit, the longest decides.  Where none fits, ``rule`` is
    null, and the URL is blocked if it matches one of the ``blocked`` globs.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.site), r.site))
    globs = GlobSet([g for r in ranked for g in r.globs()] + list(blocked))

    @F.arrow_udf("rule string, verdict string")
    def judge(urls: pa.Array) -> pa.Array:
        hit = globs.matches([u or b"" for u in urls.cast(pa.binary()).to_pylist()])
        fits = hit[:, :2 * len(ranked)].reshape(len(hit), len(ranked), 2).any(axis=2)
        spam = hit[:, 2 * len(ranked):].any(axis=1)
        first = np.where(fits.any(axis=1), fits.argmax(axis=1) if ranked else 0, -1)
        names = [ranked[k].site if k >= 0 else None for k in first]
        verdicts = [ranked[k].verdict if k >= 0 else "block" if s else "allow" for k, s in zip(first, spam, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                                          ["rule", "verdict"])

    return judge(F.concat(host, path))
