"""Mixing sources to target weights: temperature mixing, realised as block permutations.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they come), then normalised.  The exponent is
bisected to meet a target: the entropy of the weights, or how many times the
documents of one source may be repeated.

Every source is dealt into blocks of about ``block_tokens`` tokens by a hash of
the document's key.  Each pass over a source takes its blocks in a new random
order, and the last pass stops where the source's token budget ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

STEPS = 60
#: Characters of scripts that put no blanks between words: Thai to Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF\x{20000}-\x{3FFFF}"


def tempered(tokens: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Normalised weights of sources with the given token counts; sources without tokens get 0."""
    total = sum(tokens.values())
    raw = {s: (n / total) ** exponent if n else 0.0 for s, n in tokens.items()}
    whole = sum(raw.values())
    return {s: w / whole if whole else 0.0 for s, w in raw.items()}


def entropy(weights: dict[str | None, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w)


def passes(tokens: dict[str | None, int], weights: dict[str | None, float], budget: float) -> dict[str | None, float]:
    """How many times each source is read to fill its part of the budget."""
    return {s: weights[s] * budget / n if n else 0.0 for s, n in tokens.items()}


def least_budget(tokens: dict[str | None, int], weights: dict[str | None, float]) -> float:
    """The smallest total at which every source is read once in full."""
    return max((n / weights[s] for s, n in tokens.items() if n), default=0.0)


def bisected(holds: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 at which ``holds`` is true, given that it then stays true; 1 if it never is."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def mixing_weights(tokens: dict[str | None, int], max_passes: float | None = 2.0, target_entropy: float | None = None,
                   budget: float | None = None) -> tuple[dict[str | None, float], float]:
    """Weights for the sources and the budget in tokens that they share.

    Without a ``budget`` it is the smallest one that reads every source once in
    full.  The weights are as even as the target allows: no source read more than
    ``max_passes`` times, and an entropy of at most ``target_entropy`` nats.  A
    limit that even the natural shares break is met as nearly as they do.
    """
    def spent(weights: dict[str | None, float]) -> float:
        return least_budget(tokens, weights) if budget is None else budget

    def holds(exponent: float) -> bool:
        weights = tempered(tokens, exponent)
        most = max(passes(tokens, weights, spent(weights)).values(), default=0.0)
        return ((max_passes is None or most <= max_passes * (1 + 1e-9))
                and (target_entropy is None or entropy(weights) <= target_entropy))

    weights = tempered(tokens, bisected(holds))
    return weights, spent(weights)


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                max_passes: float | None = 2.0, target_entropy: float | None = None, budget: float | None = None,
                block_tokens: int = 1_000_000, seed: int = 0, tokens: str | None = None) -> DataFrame:
    """The documents of a training run, once for each time they are read.

    Returns the columns of ``docs`` and ``epoch`` (from 0), ``position`` (the place
    of the document's block in that pass over its source) and ``n_tokens``; order a
    pass by ``position``.  Columns of ``docs`` with these names are replaced.
    ``tokens`` names a column with the token count of each text, as a tokenizer gives
    it.  Without it, words between white space are counted, and single characters in
    scripts that put no blanks between words.  A text without tokens counts as one, so
    that it takes part.  Null sources are one source.

    Token counts per source are all that reaches the driver.  The cut in the last
    pass looks at the documents of one block per source, so no step needs a
    source's rows together.
    """
    words = F.regexp_count(text, F.lit(rf"[^\s{UNSPACED}]++|[{UNSPACED}]")) if tokens is None else F.col(tokens)
    own = [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c not in ("epoch", "position", "n_tokens")]
    sized = docs.select(F.struct(*own).alias("row"), F.greatest(words, F.lit(1)).cast("long").alias("n_tokens"),
                        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("__draw"), F.col(source).cast("string").alias("__source"))
    counts = stored(sized.select("__source", "__draw", "n_tokens"), "token-counts")
    held_by = {r["__source"]: r["n"] for r in counts.groupBy("__source").agg(F.sum("n_tokens").alias("n")).collect()}
    weights, total = mixing_weights(held_by, max_passes, target_entropy, budget)
    plan = []
    for name, held in held_by.items():
        own = weights[name] * total
        times = max(1, math.ceil(own / held - 1e-9))
        plan.append((name, max(1, round(held / block_tokens)), times, own - (times - 1) * held))
    plan = docs.sparkSession.createDataFrame(plan, "__for string, __blocks long, __times int, __last double")
    order = _block_order(_in_blocks(counts, plan), seed)
    dealt = _in_blocks(sized, plan)
    order = order.withColumnsRenamed({"__source": "__of", "__block": "__number"})
    read = dealt.join(order, dealt["__source"].eqNullSafe(order["__of"]) & (dealt["__block"] == order["__number"]))
    read = read.select(*sized.columns, F.explode("__reads").alias("__read"))
    read = read.filter(F.col("__read.cut").isNull() | (F.col("__draw") <= F.col("__read.cut")))
    return read.select("row.*", "n_tokens", F.col("__read.epoch").alias("epoch"), F.col("__read.position").alias("position"))


def _in_blocks(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with what is planned for their source and the number of their block.

    The plan has one row per source and was made in the driver, so it is small enough to broadcast.
    """
    joined = rows.join(F.broadcast(plan), rows["__source"].eqNullSafe(plan["__for"]))
    return joined.withColumn("__block", F.pmod("__draw", "__blocks"))


def _block_order(counts: DataFrame, seed: int) -> DataFrame:
    """For each block that is read, the passes it is read in: ``(__source, __block, __reads)``.

    Each read holds ``epoch``, ``position`` and, where the budget ends within the
    block, the last draw that still belongs to it (``cut``).
    """
    block = ["__source", "__block"]
    sizes = stored(counts.groupBy(*block, "__times", "__last").agg(F.sum("n_tokens").alias("tokens")), "source-blocks")
    each = sizes.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__times") - 1)))
    shuffled = Window.partitionBy("__source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "__block"), "__block")
    each = each.withColumns({"position": F.row_number().over(shuffled),
                             "room": F.col("__last") - F.sum("tokens").over(shuffled) + F.col("tokens")})
    final = F.col("epoch") == F.col("__times") - 1
    each = stored(each.filter(~final | (F.col("room") > 0)), "block-order")
    ending = each.filter(final & (F.col("room") < F.col("tokens")))
    ending = ending.select(F.col("__source").alias("of"), F.col("__block").alias("number"), "room", "epoch")
    inside = counts.join(ending, counts["__source"].eqNullSafe(ending["of"]) & (counts["__block"] == ending["number"]))
    sofar = F.sum("n_tokens").over(Window.partitionBy("of", "number").orderBy("__draw")
                                   .rowsBetween(Window.unboundedPreceding, -1))
    cuts = (inside.withColumn("before", F.coalesce(sofar, F.lit(0))).filter("before < room")
            .groupBy("of", "number", F.col("epoch").alias("at")).agg(F.max("__draw").alias("cut")))
    reads = each.join(cuts, each["__source"].eqNullSafe(cuts["of"]) & (each["__block"] == cuts["number"])
                      & (each["epoch"] == cuts["at"]), "left")
    reads = reads.groupBy(*block).agg(F.collect_list(F.struct("epoch", "position", "cut")).alias("__reads"))
    return stored(reads, "block-reads")
