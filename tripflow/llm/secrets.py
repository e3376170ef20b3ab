"""Secret scans: credentials in texts, found through a trigram index.

Each rule's expression is turned into the trigrams that a text must hold for it
to match.  Those trigrams are posted, document by document, to an inverted
index; intersecting the postings of a rule leaves its candidates, and only they
are searched with the expression.  Rules without mandatory trigrams search every
text.  All of it is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored
from tripflow.llm.trigrams import trigram_query

REDACTED = "[redacted]"
MARK = "\ufdd0"
SPAN = "struct<start: int, rank: int, end: int>"
#: Matches that are folded at a time, so that texts with very many take linear time.
FOLD = 512


@dataclass(frozen=True)
class SecretRule:
    """A secret: what leads up to it, its characters and how many there are at least.

    Matches are taken from the left without overlap, each as long as it can be,
    and dropped afterwards if the secret is too short.
    """

    kind: str
    lead: str
    characters: str
    least: int

    @property
    def pattern(self) -> str:
        return f"{self.lead}({self.characters}+)" if self.lead else f"({self.characters}{{{self.least},}})"


#: Names before an assigned value, then formats that issuers of credentials publish.
RULES = (
    SecretRule("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
               "[A-Za-z0-9+/_.=-]", 6),
    SecretRule("access", "AKIA", "[A-Z0-9]", 16),
    SecretRule("hex", "", "[0-9a-f]", 24),
    SecretRule("private_key", r"-----BEGIN[A-Z\x20]*PRIVATE KEY-----", r"[A-Za-z0-9+/=\s]", 64),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 10),
    SecretRule("bearer", r"(?i)bearer\x20+", "[A-Za-z0-9._~+/=-]", 20),
    SecretRule("git_token", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    SecretRule("chat_token", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    SecretRule("cloud_key", "AIza", "[A-Za-z0-9_-]", 35),
)


def trigram_postings(docs: DataFrame, trigrams: Sequence[str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """The inverted index ``(trigram, key)`` of ``docs``, limited to the given lower-case trigrams."""
    lower = docs.select(F.col(key).alias("key"), F.lower(text).alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("key", F.explode(held).alias("trigram"))


def rule_candidates(docs: DataFrame, rules: Sequence[SecretRule], text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """For each key that may match any rule with mandatory trigrams, the kinds of those rules: ``(key, kinds)``."""
    clauses = [(trigram, rule.kind, number, 1 << bit, (1 << len(needed)) - 1)
               for rule in rules for number, needed in enumerate(trigram_query(rule.pattern) or ())
               for bit, trigram in enumerate(sorted(needed))]
    needs = docs.sparkSession.createDataFrame(
        clauses, "trigram string, kind string, alternative int, bit long, complete long")
    postings = trigram_postings(docs, sorted({c[0] for c in clauses}), text, key)
    met = (postings.join(F.broadcast(needs), "trigram").groupBy("key", "kind", "alternative", "complete")
           .agg(F.bit_or("bit").alias("bits")).filter("bits = complete"))
    return met.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Start and end, in characters, of every match of a rule in one text."""
    none = F.array().cast(f"array<{SPAN}>")
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, 0).alias("match"),
                         F.regexp_extract_all(text, pattern, 1).alias("secret"))

    def start(at: Column) -> Column:
        return F.struct(at.alias("at"), none.alias("spans"))

    def step(sofar: Column, x: Column) -> Column:
        begin = sofar["at"] + F.length(x["before"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(x["secret"]) >= rule.least, F.array_append(sofar["spans"], span))
                        .otherwise(sofar["spans"]).alias("spans"))

    def block(all_steps: Column):
        def fold(sofar: Column, number: Column) -> Column:
            part = F.aggregate(F.slice(all_steps, number * FOLD + 1, F.lit(FOLD)), start(sofar["at"]), step)
            return _let(part, lambda p: F.struct(p["at"].alias("at"), F.concat(sofar["spans"], p["spans"]).alias("spans")))
        return fold

    found = _let(steps, lambda z: F.aggregate(
        F.sequence(F.lit(0), F.floor((F.size(z) - 1) / FOLD).cast("int")), start(F.lit(0)), block(z), lambda a: a["spans"]))
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def _with_kinds(docs: DataFrame, rules: Sequence[SecretRule], text: str, key: str) -> DataFrame:
    """``docs`` with ``__kinds``, the rules that each key is a candidate for, null if there are none."""
    candidates = stored(rule_candidates(docs, rules, text, key), "secret-candidates")
    candidates = candidates.select(F.col("key").alias("__key"), F.col("kinds").alias("__kinds"))
    return docs.join(candidates, docs[key].eqNullSafe(candidates["__key"]), "left").drop("__key")


def with_secrets(docs: DataFrame, into: str = "secrets", rules: Sequence[SecretRule] = RULES, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``into`` of the secrets in each text, by start and then in the order of ``rules``.

    Each is a struct of ``start``, ``end`` (in characters, end exclusive) and
    ``kind``.  Null and empty texts have none.  A key may be null or repeated: its
    rows share candidates, and each row is searched on its own.  A column of
    ``docs`` that is already called ``into`` is replaced.
    """
    joined = _with_kinds(docs, rules, text, key)
    none = F.array().cast(f"array<{SPAN}>")

    def found(rank: int, rule: SecretRule) -> Column:
        spans = _spans(F.col(text), rule, rank)
        if trigram_query(rule.pattern) is None:
            return F.coalesce(spans, none)
        return F.when(F.array_contains("__kinds", rule.kind), spans).otherwise(none)

    spans = F.array_sort(reduce(F.concat, [found(rank, rule) for rank, rule in enumerate(rules)]))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                  kinds[s["rank"]].alias("kind")))
    return joined.withColumn(into, named).drop("__kinds")


def redacted(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """``text`` with every secret replaced by :data:`REDACTED`; what leads up to it stays.

    Secrets are looked for after every lead, also where one match would hide the next:
    in ``password: secret: ...`` or after a secret that is too short to count.  For that,
    leads are marked first with a character that Unicode keeps out of texts.
    """
    for rule in rules:
        if rule.lead:
            marked = F.regexp_replace(text, f"({rule.lead})", f"$1{MARK}")
            text = F.translate(F.regexp_replace(marked, f"{MARK}(?:{rule.characters}|{MARK}){{{rule.least},}}", REDACTED), MARK, "")
        else:
            text = F.regexp_replace(text, f"{rule.characters}{{{rule.least},}}", REDACTED)
    return text


def without_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the secrets in their texts blacked out; texts that no rule can match are left alone."""
    joined = _with_kinds(docs, rules, text, key)
    unindexed = [F.regexp_like(text, F.lit(rule.pattern)) for rule in rules if trigram_query(rule.pattern) is None]
    possible = reduce(Column.__or__, unindexed, F.col("__kinds").isNotNull())
    return joined.withColumn(text, F.when(possible, redacted(F.col(text), rules)).otherwise(F.col(text))).drop("__kinds")
