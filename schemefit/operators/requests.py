"""Request-log operators: de-duplication, lateness and sessions.

``profile_requests`` holds exact copies (client retries) and redeliveries (the same request
with a later ``received_at``).  Rows equal in (``request_id``, ``received_at``) are copies; a
request's attributes are read from its earliest delivery, and counts of requests are exact
distinct counts of ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schemefit.functions.text import has_word, is_blank
from schemefit.functions.timebuckets import utc_floor

REQUEST_COLUMNS = ("request_id", "account_id", "channel", "lang", "submitted_at", "received_at", "profile")


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per request with ``columns`` taken from its earliest delivery.

    Only ``request_id``, ``received_at`` and ``columns`` are read; the earliest delivery is
    chosen by a ``min`` over a struct, which Spark combines inside each map task before the
    shuffle, so copies and redeliveries never travel.
    """
    cols = [c for c in columns if c not in ("request_id", "received_at")]
    picked = requests.groupBy("request_id").agg(F.min(F.struct("received_at", *cols)).alias("_first"))
    return picked.select("request_id", *[F.col(f"_first.{c}").alias(c) for c in columns])


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request: its earliest delivery, with ``n_rows`` (all rows, copies included)
    and ``n_deliveries`` (distinct ``received_at``)."""
    others = [c for c in requests.columns if c not in ("request_id", "received_at")]
    per_delivery = requests.groupBy("request_id", "received_at").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.min(c).alias(c) for c in others],
    )
    picked = per_delivery.groupBy("request_id").agg(
        F.min(F.struct("received_at", *others)).alias("_first"),
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    return picked.select(
        "request_id",
        *[F.col(f"_first.{c}").alias(c) for c in requests.columns if c != "request_id"],
        "n_rows",
        "n_deliveries",
    )


def blank_reason(profile: str = "profile"):
    """'null', 'blank' or 'no_text' for a profile with nothing to match on, else NULL."""
    p = F.col(profile)
    return (
        F.when(p.isNull(), "null")
        .when(is_blank(p), "blank")
        .when(~has_word(p), "no_text")
    )


def split_blank_profiles(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests to embed, quarantined requests with ``reason``) from de-duplicated requests."""
    marked = requests.withColumn("reason", blank_reason())
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def sessionize(events: DataFrame, key: str, ts: str, tie: str, gap_seconds: int,
               bucket_hours: int = 24) -> DataFrame:
    """Group each ``key``'s events into sessions separated by idle gaps over ``gap_seconds``.

    Events are ordered by (``ts``, ``tie``).  Adds ``session_no`` (from 1) and
    ``session_start``.  Windows run per (key, time bucket), so one key holding a large share of
    all events is spread over many tasks; only a small per-bucket summary (one row per key and
    active bucket) is ordered per key to carry the previous event and the session count across
    bucket borders.
    """
    gap_us = F.lit(int(gap_seconds * 1_000_000))
    us = F.unix_micros(F.col(ts))
    b = events.withColumn("_bucket", utc_floor(ts, "hour", bucket_hours))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, tie)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_key = Window.partitionBy(key).orderBy("_bucket")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)

    a = b.withColumn("_prev", F.lag(ts).over(in_bucket))
    last_in_bucket = a.groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    carry = last_in_bucket.select(key, "_bucket", F.lag("_last").over(by_key).alias("_carry_prev"))
    a = a.join(carry, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    a = a.withColumn(
        "_start", prev.isNull() | ((us - F.unix_micros(prev)) > gap_us)
    ).withColumn("_start_n", F.col("_start").cast("long"))

    per_bucket = a.groupBy(key, "_bucket").agg(
        F.sum("_start_n").alias("_starts"),
        F.max(F.when(F.col("_start"), F.col(ts))).alias("_last_start"),
    )
    offsets = per_bucket.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_starts_before"),
        F.max("_last_start").over(before).alias("_carry_start"),
    )
    a = a.join(offsets, [key, "_bucket"], "left")
    return a.select(
        *events.columns,
        (F.col("_starts_before") + F.sum("_start_n").over(running)).alias("session_no"),
        F.coalesce(F.max(F.when(F.col("_start"), F.col(ts))).over(running), F.col("_carry_start")).alias(
            "session_start"
        ),
    )
