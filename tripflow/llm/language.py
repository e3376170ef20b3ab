"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one to four characters per language, on a bounded
sample of labelled rows; the counts become one matrix of log-probabilities
(languages x hash buckets) that is broadcast.  Prediction adds, for every
text, the matrix columns of all its n-grams.  Letters are lower-cased and
everything else counts as a blank, so digits, markup and punctuation carry no
weight.  All log-probabilities are relative to n-grams drawn evenly from all
buckets: a text with a sum below zero is less like the language than like chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 16
SLICE_CHARS = 1 << 20
_BLANK = 32
_PAD = " " * max(ORDERS)


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, the hash bucket of the n-gram that starts at each character."""
    rolling = np.zeros(len(codes) + 1, np.uint32)
    for order in ORDERS:
        rolling = rolling[:-1] * np.uint32(0x01000193) + codes[order - 1:]
        yield (rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def _slices(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as code points in slices of bounded size: row numbers, first and last positions, codes.

    A text longer than a slice goes on in the next one under the same row number.
    """
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, len(text), SLICE_CHARS):
            part = f" {text[at:at + SLICE_CHARS]}{_PAD}"
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= SLICE_CHARS:
                yield _encode(rows, parts)
                rows, parts, size = [], [], 0
    if rows:
        yield _encode(rows, parts)


def _encode(rows: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p) for p in parts])
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.array(rows), np.r_[0, ends[:-1]], ends, np.where(_letters()[codes], codes, np.uint32(_BLANK))


@dataclass
class LanguageModel:
    """Learned languages and, for each, the log-probability of every n-gram bucket relative to an even draw."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The most probable language of each text, its probability, and whether the text fits it.

        The probability only compares the learned languages.  A text fits if its
        n-grams are likelier in that language than drawn evenly.

        Texts without a letter, and all texts under a model that has learned no
        language, get :data:`UNKNOWN` and 0.  Ties go to the first language in
        alphabetical order.
        """
        total = np.tile(self.log_prior, (len(texts), 1))
        known = np.zeros(len(texts), bool)
        for rows, starts, ends, codes in _slices(texts):
            np.logical_or.at(known, rows, np.logical_or.reduceat(codes != _BLANK, starts))
            for order, buckets in zip(ORDERS, _buckets(codes), strict=True):
                spans = np.column_stack((starts, ends - order + 1)).ravel()
                for k, table in enumerate(self.log_prob):
                    sums = np.add.reduceat(np.append(table[buckets], np.float32(0)), spans, dtype=np.float64)[::2]
                    np.add.at(total[:, k], rows, sums)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return names, np.where(known, share, 0.0), known & (total.max(axis=1) > self.log_prior[best])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        texts = batch.column(0).to_pylist()
        for lang in set(langs):
            own = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            for _, _, _, codes in _slices([texts[i] for i in np.flatnonzero(langs == lang)]):
                for buckets in _buckets(codes):
                    own += np.bincount(buckets, minlength=len(own))
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                          pa.array(own[used], pa.int64())], ["lang", "bucket", "n"])


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       max_rows_per_language: int = 2000, smoothing: float = 0.1) -> LanguageModel:
    """Learn a model from the rows of ``labelled`` whose language is not null.

    All rows count towards how common a language is.  N-grams are counted on at
    most about ``max_rows_per_language`` rows of each language, chosen by a hash
    of ``key``.  What reaches the driver is bounded by languages x buckets.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key"))
    rows = rows.filter("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    log_prob = np.zeros((len(languages), 1 << BUCKET_BITS))
    if not languages:
        return LanguageModel([], np.zeros(0), log_prob.astype(np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_rows_per_language / sizes[k]))])
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = rows.filter(F.col("text").isNotNull() & (draw < share[F.col("lang")])).select("text", "lang")
    counts = (sample.mapInArrow(_count_grams, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    at = {k: i for i, k in enumerate(languages)}
    row = np.array([at[k] for k in counts["lang"].to_pylist()], np.int64)
    log_prob[row, counts["bucket"].to_numpy().astype(np.int64)] = counts["n"].to_numpy()
    log_prob += smoothing
    log_prob = np.log(log_prob / log_prob.mean(axis=1, keepdims=True))
    for blank in _buckets(np.full(max(ORDERS), _BLANK, np.uint32)):
        log_prob[:, blank[0]] = 0
    prior = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()), log_prob.astype(np.float32))


def predicted_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column of ``struct<lang: string, score: double, fits: boolean>`` for the texts of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, fits boolean")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, fits = shared.value.score(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(fits)],
                                          ["lang", "score", "fits"])

    return predict.asNondeterministic()(docs[text])
