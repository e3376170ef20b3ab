"""The operators applied to a folder of tables, with their usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.alignment import tokenizer_alignment
from tripflow.llm.decontamination import contained_items
from tripflow.llm.jaccard import jaccard_groups
from tripflow.llm.language import fit_language_model, predicted_language
from tripflow.llm.mixing import mix_sources
from tripflow.llm.neighbours import nearest_neighbours
from tripflow.llm.secrets import with_secrets
from tripflow.llm.simhash import near_duplicates
from tripflow.llm.substrings import repeated_passages
from tripflow.llm.tokens import token_count
from tripflow.llm.urls import SiteRule, url_host, url_path, url_verdict
from tripflow.llm.warc import read_archives, with_revisits, write_archives
from tripflow.session import run_dir
from tripflow.sources.readers import read_table

#: Verdicts for whole sites or parts of them.
SITE_RULES = (
    SiteRule("net/", "block"),
    SiteRule("example.net/en/", "allow"),
    SiteRule("example.com/de/", "block"),
    SiteRule("org/fr/", "allow"),
)
#: Hosts with a label that only advertisers and link farms use, and pages that are never content.
BLOCKED_URLS = tuple(f"{start}{label}.**" for label in ("ads-track", "cheap-pills", "free-bets", "spam-farm")
                     for start in ("", "*.")) + ("*/cgi-bin/**", "*/wp-admin/**", "*/wp-login.php")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents whose id has a CRC-32 remainder of 2 modulo 4 are held out: the
    model never sees them, so their labels measure its accuracy.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", predicted_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group at up to three differing bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item with at most one edit in twenty characters, a row for each item."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", contained_items(docs, read_table(spark, data_dir, "benchmark")).alias("found"))
    return found.select("doc_id", F.inline("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three general kinds, their digest, and all spans.

    A span reads ``kind:start:end``; the digest is the SHA-256 of the general kinds' spans.
    """
    general = ("assign", "access", "hex")
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in general],
                        F.sha2(written(of(*general)), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice, in block order for each pass."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                    limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counts = docs.select("doc_id", size.alias("n_bytes"), token_count(docs["text"], path).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict for the address of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    verdict = url_verdict(F.col("host"), F.col("path"), SITE_RULES, BLOCKED_URLS)
    return pages.withColumn("found", verdict).select("page_id", "host", "path", "found.rule", "found.verdict")


def archived_pages(spark: SparkSession, data_dir: str, date: str = "2025-01-31T00:00:00Z") -> DataFrame:
    """Write all pages to web archives, read these back and say what each page's record holds.

    Pages with the same content refer to the one with the largest id. A record that
    did not come back sound stops the job.
    """
    pages = read_table(spark, data_dir, "pages")
    pages = with_revisits(pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")))
    name = F.lit("urn:page:")
    path = run_dir(spark, "page-archives")
    write_archives(pages.select(F.concat(name, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
                                "url", "payload", F.concat(name, "refers_to").alias("refers_to")), path, date)
    records = read_archives(spark, path)
    sound = F.when(F.col("error").isNull(), F.col("record_id")).otherwise(F.raise_error(F.concat_ws(": ", "archive", "error")))
    return records.select(
        F.regexp_extract(sound, r"^urn:page:(.*)$", 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.substring_index("refers_to", ":", -1).try_cast("long").alias("refers_to"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of each document that stand earlier in it or in one with a smaller id."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How far two tokenizers agree in every document: groups, links, and how usual the linked pairs are.

    They are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``tokenizer_dir``, by
    default the folder that the environment variable TOKENIZER_DIR names.
    """
    own = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(own, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return tokenizer_alignment(read_table(spark, data_dir, "documents"), *paths)[0]


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of three-word shingles and its group at a Jaccard similarity of 0.9."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))
