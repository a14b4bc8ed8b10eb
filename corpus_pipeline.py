"""Preparation of a document table for training: filter, de-duplicate, decontaminate, tokenize.

Each stage takes what the one before it has kept and returns a table with the same columns, but
for the last, which adds the token ids.  Tables between stages are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.llm.byte_bpe import encode_documents
from schemefit.llm.decontaminate import find_contamination
from schemefit.llm.line_dedup import dedup_lines
from schemefit.llm.membership import rows_not_listed
from schemefit.llm.near_duplicates import first_rows, grouped_rows
from schemefit.llm.quality_rules import rate_quality
from schemefit.llm.storage import read_table, stored, with_row_keys


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return rate_quality(docs).where("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one; documents left without text go."""
    kept = dedup_lines(docs).where(F.btrim("text", F.lit(" \t\n\x0b\f\r")) != "")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, also where ids repeat or are missing."""
    rows = with_row_keys(docs, "_row")
    groups = grouped_rows(rows, "_row")
    kept = first_rows(groups, "_row").select(F.col("first_key").alias("_row"))
    dropped = stored(groups.join(kept, "_row", "left_anti").select("_row"), "near-duplicate-rest")
    return rows_not_listed(rows, dropped, "_row").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of benchmark items."""
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("NOT contaminated").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; the ids are little-endian unsigned 32-bit integers."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
