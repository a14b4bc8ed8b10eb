"""Removal of lines that many documents share, with built-in functions only.

Each line is reduced to a hash.  The hashes are range-partitioned and sorted by document and
position, so that the lines of one key pass by in order: the first document keeps the line, the
later ones lose it.  What comes back per document is a compressed bitmap of kept lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemefit.llm.storage import stored

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3
SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Hash buckets per shuffle partition when looking for keys that would fill a partition.
BUCKETS_PER_PARTITION = 64


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def _version(text: Column) -> Column:
    """Tells apart rows that share a document id but not their text."""
    return F.xxhash64(text)


def line_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """One row (doc, version, pos, h1, h2) per line whose key has ``min_chars`` characters or more."""
    text = F.col(text_col)
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"),
        _version(text).alias("version"),
        F.posexplode(split_lines(lower_ascii(text))).alias("pos", "line"),
    )
    key = F.btrim("line", F.lit(SPACES))
    return (
        lines.select("doc", "version", "pos", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc", "version", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"))
    )


def _heavy_keys(keys: DataFrame, partitions: int) -> DataFrame:
    """Keys with more lines than an average partition, so at most ``partitions`` of them, with the
    last document and the number of documents of each."""
    limit = max(1000, keys.count() // partitions)
    bucket = F.pmod("h1", F.lit(partitions * BUCKETS_PER_PARTITION))
    full = keys.groupBy(bucket.alias("bucket")).count().where(F.col("count") > limit).select("bucket")
    return (
        keys.withColumn("bucket", bucket)
        .join(F.broadcast(full), "bucket", "left_semi")
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.max("doc").alias("last_doc"), F.count_distinct("doc").alias("n_docs"))
        .where(F.col("n") > limit)
        .select("h1", "h2", "last_doc", "n_docs")
    )


def dropped_lines(keys: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc, version, pos) of each line that ``min_documents`` documents or more hold and that a
    document with a larger id holds too."""
    spark = keys.sparkSession
    heavy = stored(_heavy_keys(keys, int(spark.conf.get("spark.sql.shuffle.partitions"))), "line-heavy-keys")
    by_key = Window.partitionBy("h1", "h2")
    streamed = (
        keys.join(F.broadcast(heavy), ["h1", "h2"], "left_anti")
        .repartitionByRange("h1", "h2")
        .withColumn("nth_doc", F.dense_rank().over(by_key.orderBy(F.desc("doc"))))
        .withColumn("n_docs", F.max("nth_doc").over(by_key))
        .where((F.col("nth_doc") > 1) & (F.col("n_docs") >= min_documents))
    )
    split = keys.join(F.broadcast(heavy), ["h1", "h2"]).where(
        (F.col("doc") < F.col("last_doc")) & (F.col("n_docs") >= min_documents)
    )
    return streamed.select("doc", "version", "pos").union(split.select("doc", "version", "pos"))


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """Per document, the bitmap of kept lines in run-length form: kept, dropped, kept, dropped, …
    line counts from the top; every line after the last run is kept."""
    positions = dropped.groupBy("doc", "version").agg(F.array_sort(F.collect_set("pos")).alias("at"))
    at = F.col("at")
    starts = F.filter(at, lambda p, i: (i == 0) | (F.get(at, i - 1) != p - 1))
    ends = F.filter(at, lambda p, i: (i == F.size(at) - 1) | (F.get(at, i + 1) != p + 1))
    runs = positions.select("doc", "version", F.size("at").alias("n_dropped"), starts.alias("starts"), ends.alias("ends"))
    kept_before = F.transform("starts", lambda s, i: s - F.when(i == 0, 0).otherwise(F.get("ends", i - 1) + 1))
    dropped_here = F.zip_with("ends", "starts", lambda e, s: e - s + 1)
    keep = F.flatten(F.zip_with(kept_before, dropped_here, lambda k, d: F.array(k, d)))
    return runs.select("doc", "version", "n_dropped", keep.cast("array<int>").alias("keep_runs"))


def apply_bitmap(lines: Column, keep_runs: Column) -> Column:
    """The kept lines, joined by line breaks."""
    flags = F.flatten(F.transform(keep_runs, lambda n, i: F.array_repeat(i % 2 == 0, n)))
    kept = F.zip_with(lines, flags, lambda line, keep: F.when(F.coalesce(keep, F.lit(True)), line))
    return F.array_join(kept, "\n")  # skips the NULLs that stand for dropped lines


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_LINE_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Drop lines that many documents share, except in the document with the largest id.

    A line's key is the line without ASCII white space at both ends and with A-Z in lower case.
    Shorter keys, and keys in fewer documents, are left alone.  Returns ``docs`` with its text
    replaced and the columns ``n_lines`` (before dropping) and ``n_dropped`` added (columns of
    these names are replaced).  A NULL or empty text is one empty line; rows without an id keep
    all lines; rows that repeat an id count as one document.
    """
    keys = stored(line_keys(docs, id_col, text_col, min_chars), "line-keys")
    bitmaps = keep_bitmaps(dropped_lines(keys, min_documents)).select(
        F.struct("doc", "version").alias("_of"), F.struct("n_dropped", "keep_runs").alias("_bitmap")
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = F.when(F.col("_bitmap").isNull(), text).otherwise(
        apply_bitmap(split_lines(text), F.col("_bitmap.keep_runs"))
    )
    return (
        docs.withColumn("_of", F.struct(F.col(id_col).alias("doc"), _version(F.col(text_col)).alias("version")))
        .join(bitmaps, "_of", "left")
        .withColumns(
            {
                "n_lines": F.size(split_lines(text)).cast("long"),
                "n_dropped": F.coalesce("_bitmap.n_dropped", F.lit(0)).cast("long"),
                text_col: kept,
            }
        )
        .drop("_of", "_bitmap")
    )
