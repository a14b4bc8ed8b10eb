"""Markdown reports rebuilt as logged answers stream in.

``completions`` is read as a stream; scheme names come from the curated catalog as a fixed
table (a stream-static join).  A JVM streaming aggregation keeps, per request, the set of its
successful answers' sections in the state store -- an answer logged twice is one set member --
and each micro-batch emits the requests it touched (update mode).  The batch function renders
their reports in answer order into an upsert log, so the latest report per request is the one
the batch job would build; a late answer simply updates its request's report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.functions import report as rp
from schemefit.plans.catalog import curated
from schemefit.session import cut_lineage, scratch_dir
from schemefit.streaming.requests import stream_path
from schemefit.streaming.sinks import batch_writer, read_upserts, run_available

COMPLETION_SCHEMA = ("completion_id bigint, request_id bigint, slug string, model string, created_at timestamp, "
                     "prompt_tokens int, completion_tokens int, finish_reason string, raw_text string, error string")
REPORT_SCHEMA = "request_id bigint, report string, n_sections bigint"


def section_sets(completions: DataFrame, names: DataFrame) -> DataFrame:
    """Per request, the set of (created_at, completion_id, section) of its successful answers."""
    ok = F.col("error").isNull() & F.col("raw_text").isNotNull()
    named = completions.join(names, "slug", "left")
    sec = rp.render_section(F.coalesce(F.col("_name"), F.col("slug")), rp.clean_completion("raw_text"))
    return named.groupBy("request_id").agg(
        F.collect_set(F.when(ok, F.struct("created_at", "completion_id", sec.alias("section")))).alias("_sections"))


def render_reports(sets: DataFrame, title: str = rp.DEFAULT_TITLE) -> DataFrame:
    ordered = F.array_sort("_sections")
    return sets.select(
        "request_id",
        F.concat(rp.report_header(title), rp.join_sections(ordered)).alias("report"),
        F.size("_sections").cast("long").alias("n_sections"),
    )


def report_stream_job(spark: SparkSession, source: str, names: DataFrame, root: str,
                      title: str = rp.DEFAULT_TITLE, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COMPLETION_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    sets = section_sets(reader.parquet(stream_path(source)), names)
    writer = batch_writer(f"{root}/out")

    def emit(batch: DataFrame, batch_id: int) -> None:
        writer(render_reports(batch, title), batch_id)

    run_available(sets.writeStream.outputMode("update").foreachBatch(emit), f"{root}/ckpt")
    return read_upserts(spark, f"{root}/out", REPORT_SCHEMA, ["request_id"])


def report_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each request's report, maintained from the answer log read as a stream."""
    names = cut_lineage(curated(spark, base).select("slug", F.col("scheme_name").alias("_name")))
    return report_stream_job(spark, f"{base}/completions.parquet", names, scratch_dir(spark, "report-stream"))
