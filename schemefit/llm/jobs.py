"""Jobs over whole tables: each applies one operator to its table and digests the result.

Every function takes the session and the folder that holds the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.llm.byte_bpe import round_trip_digests
from schemefit.llm.collocations import mine_collocations
from schemefit.llm.decontaminate import find_contamination
from schemefit.llm.html_text import extract_main_text
from schemefit.llm.license_scan import scan_licenses
from schemefit.llm.line_dedup import dedup_lines
from schemefit.llm.near_duplicates import first_rows, grouped_rows
from schemefit.llm.quality_rules import rate_quality
from schemefit.llm.secret_scan import BASE_KINDS, scan_secrets
from schemefit.llm.storage import read_table, with_row_keys
from schemefit.llm.token_alignment import align_tokenizers
from schemefit.llm.token_counts import count_tokens
from schemefit.llm.toxicity import fit_chain, score_toxicity
from schemefit.llm.warc import RECORD_ID, read_archives, write_pages
from schemefit.session import scratch_dir


def shared_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the decoded bytes."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return round_trip_digests(docs)


def secret_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, all spans."""
    found = scan_secrets(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def of(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def token_budget(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context window."""
    return count_tokens(read_table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, base, "documents").select("doc_id", "lang", "source", "text")
    return rate_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce("kept", F.lit(False)).alias("kept"), "distance",
    )


def near_duplicate_census(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep.

    A group is named by its smallest id, and by NULL if none of its documents has one.
    """
    groups = grouped_rows(with_row_keys(read_table(spark, base, "documents"), "_row").select("_row", "doc_id", "text"), "_row")
    return groups.join(first_rows(groups, "_row"), "group").select(
        "doc_id", "n_shingles", F.col("first_id").alias("component_id"), (F.col("first_key") == F.col("_row")).alias("kept")
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, base, "benchmark")).drop("text")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, base, "pages")).select("page_id", "url", "text", "n_chars")


def license_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Licences that each document's notices name, with the sentences that tell."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses", "license_sentences")


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is junk and that it is toxic, with the verdicts."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = fit_chain(docs, labels, ("junk", "toxic"))
    return score_toxicity(docs, chain).select("doc_id", "p_junk", "p_toxic", F.col("is_toxic").alias("toxic"))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups."""
    aligned, _ = align_tokenizers(read_table(spark, base, "documents").select("doc_id", "text"), digests=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive every web page, read the archives back and list what each record holds."""
    path = scratch_dir(spark, "page-archive")
    write_pages(read_table(spark, base, "pages"), path)

    def page(record_id: str) -> F.Column:
        return F.replace(record_id, F.lit(RECORD_ID), F.lit("")).try_cast("long")

    stored_digest = F.replace("payload_digest", F.lit("sha1:"), F.lit(""))
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("type") == "revisit", stored_digest).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
    )


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return mine_collocations(read_table(spark, base, "documents"))
