"""Token counts: how many tokens a tokenizer makes of each text.

Texts are encoded in batches of about equal size in bytes of UTF-8, whatever the number
of rows, and only lengths leave the tokenizer.  Long texts are split where the
tokenizer never joins characters, so the counts stay those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 19
PIECE_CHARS = 1 << 15
#: Before a single blank between two other characters, or between a letter or digit and a full-width stop or comma.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)|(?<=[^\W_])(?=[、。！，：；？])")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at the safe places of :data:`SAFE_CUT`, into parts of ``size`` characters or a little more.

    A part without such a place stays whole.
    """
    start = 0
    while len(text) - start > size:
        found = SAFE_CUT.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


@cache
def _loaded(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to their token counts, and whether texts may be given to it in pieces."""
    if path.endswith(".json"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Byte-level pre-tokenizers end every word before a blank, and give the blank to the next one.
        splits = (isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) and tokenizer.normalizer is None
                  and not tokenizer.pre_tokenizer.add_prefix_space)
        return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], splits
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)], False
    raise ValueError(f"{path}: expected a tokenizers .json file or a sentencepiece .model file")


def counted(texts: list[str | None], path: str) -> np.ndarray:
    """The number of tokens of each text; null counts as empty."""
    count, splits = _loaded(path)
    totals = np.zeros(len(texts), np.int64)
    rows: list[int] = []
    batch: list[str] = []
    size = 0

    def flush() -> None:
        np.add.at(totals, rows, count(batch))
        rows.clear()
        batch.clear()

    for row, text in enumerate(texts):
        for piece in pieces(text) if splits and text else [text or ""]:
            rows.append(row)
            batch.append(piece)
            size += len(piece) if piece.isascii() else len(piece.encode("utf-8", "surrogatepass"))
            if size >= BATCH_BYTES:
                flush()
                size = 0
    if batch:
        flush()
    return totals


def token_count(text: str | Column, tokenizer_path: str) -> Column:
    """A column with the number of tokens of each text.

    Null and empty texts have none.  ``tokenizer_path`` names a file that every executor can open: a ``.json`` file
    of the tokenizers library or a ``.model`` file of sentencepiece.  No begin, end
    or other special tokens are added; special strings inside a text are handled as
    the library does by default.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counted(texts.to_pylist(), tokenizer_path))

    return count(text)
