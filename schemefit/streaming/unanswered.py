"""Requests without a successful answer some minutes after submission, from two streams.

Requests and logged answers are read as one stream keyed by request.  A JVM streaming aggregation keeps each
request's first delivery and the set of its answers in the state store, so either may come first, days late or
twice.  Each micro-batch writes the requests that it touched to an upsert log (see ``sinks``): what a late row
changes replaces what was reported before, and an answer found later to be in time withdraws the report.

State is one small row a request and a narrow one an answer, and does not expire, as an answer may come at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.session import scratch_dir
from schemefit.streaming.reports import COMPLETION_SCHEMA
from schemefit.streaming.requests import request_stream, stream_path
from schemefit.streaming.sinks import batch_writer, read_upserts, run_available

WAIT = dt.timedelta(minutes=10)
STATUS_SCHEMA = ("request_id bigint, account_id bigint, submitted_at timestamp, n_failed bigint, answered_at timestamp, "
                 "in_time boolean")


def answer_status(requests: DataFrame, completions: DataFrame, wait: dt.timedelta = WAIT) -> DataFrame:
    """Per known request, whether it was answered ``in_time``, its failures until then and its first later answer."""
    asked = requests.select("request_id", F.struct("received_at", "account_id", "submitted_at").alias("_request"))
    answers = completions.select("request_id", F.struct("completion_id", "created_at", F.col("error").isNull().alias("ok")).alias("_answer"))
    both = asked.unionByName(answers, allowMissingColumns=True)
    state = both.groupBy("request_id").agg(F.min("_request").alias("_request"), F.collect_set("_answer").alias("_answers"))
    limit = F.col("_request.submitted_at") + F.lit(wait)
    early = F.filter("_answers", lambda a: a.created_at <= limit)
    late = F.filter("_answers", lambda a: a.ok & (a.created_at > limit))
    return state.where(F.col("_request").isNotNull()).select(
        "request_id", "_request.account_id", "_request.submitted_at",
        F.size(F.filter(early, lambda a: ~a.ok)).cast("long").alias("n_failed"),
        F.array_min(F.transform(late, lambda a: a.created_at)).alias("answered_at"),
        F.exists(early, lambda a: a.ok).alias("in_time"))


def unanswered_requests_writer(spark: SparkSession, requests: str, completions: str, root: str, wait: dt.timedelta = WAIT,
                               max_files: int | None = None):
    """The stream's writer into the upsert log under ``<root>/out``; start it with ``start_stream`` to run on."""
    reader = spark.readStream.schema(COMPLETION_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    status = answer_status(request_stream(spark, requests, max_files), reader.parquet(stream_path(completions)), wait)
    return status.writeStream.outputMode("update").foreachBatch(batch_writer(f"{root}/out"))


def read_unanswered(spark: SparkSession, root: str, now: dt.datetime | None = None, wait: dt.timedelta = WAIT) -> DataFrame:
    """The requests to retry, as known so far.  With ``now``, those whose ``wait`` is not over yet are left out."""
    status = read_upserts(spark, f"{root}/out", STATUS_SCHEMA, ["request_id"])
    due = F.lit(True) if now is None else F.col("submitted_at") + F.lit(wait) < F.lit(now)
    return status.where(~F.col("in_time") & due).drop("in_time")


def unanswered_requests_job(spark: SparkSession, requests: str, completions: str, root: str, wait: dt.timedelta = WAIT,
                            max_files: int | None = None) -> DataFrame:
    """Process everything available, from where the last run under ``root`` stopped; return the requests to retry."""
    run_available(unanswered_requests_writer(spark, requests, completions, root, wait, max_files), f"{root}/ckpt")
    return read_unanswered(spark, root)


def unanswered_requests_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every request without a successful answer ten minutes after submission, with its failures and later answer."""
    return unanswered_requests_job(spark, f"{base}/profile_requests.parquet", f"{base}/completions.parquet",
                                   scratch_dir(spark, "unanswered-stream"))


UNANSWERED_REQUESTS_SQL = """
WITH r AS (SELECT request_id, account_id, submitted_at, submitted_at + INTERVAL 10 MINUTE AS due
           FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS _rn FROM profile_requests) WHERE _rn = 1),
c AS (SELECT DISTINCT completion_id, request_id, created_at, error IS NULL AS ok FROM completions)
SELECT request_id, account_id, submitted_at, count(*) FILTER (NOT ok AND created_at <= due)::BIGINT AS n_failed,
       min(created_at) FILTER (ok AND created_at > due) AS answered_at
FROM r LEFT JOIN c USING (request_id) GROUP BY request_id, account_id, submitted_at
HAVING count(*) FILTER (ok AND created_at <= due) = 0
"""
