"""Jobs over the language-model answer log (``completions``): quality, usage, demand, reports.

``completions`` may log an answer twice as an exact copy (rows sharing ``completion_id`` are
copies), so each job first keeps one row per ``completion_id`` over the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.functions import report as rp
from schemefit.functions.missing import null_if_missing
from schemefit.functions.text import split_list
from schemefit.functions.timebuckets import utc_floor, utc_month
from schemefit.operators.catalog import with_previous
from schemefit.operators.ranking import global_row_number
from schemefit.plans.catalog import curated, scheme_raw
from schemefit.plans.sqlparts import CURATED_CTE, null_token, strip_ws, trim_ws, utc_trunc
from schemefit.sources.tables import read_table


def completions(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """One row per completion_id with the given columns (copies dropped map-side)."""
    return read_table(spark, base, "completions").select("completion_id", *columns).distinct()


def successful(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return completions(spark, base, "error", *columns).where(F.col("error").isNull()).drop("error")


def generation_error_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per model and UTC day: answers, failures, answers cut at the token limit, error rate."""
    c = completions(spark, base, "model", "created_at", "error", "finish_reason")
    return (
        c.groupBy("model", utc_floor("created_at", "day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("error").isNotNull()).alias("n_error"),
            F.count_if(F.col("finish_reason") == "length").alias("n_length"),
        )
        .withColumn("error_rate", F.col("n_error").cast("double") / F.col("n").cast("double"))
    )


GENERATION_ERROR_RATE_SQL = f"""
SELECT model, {utc_trunc('day', 'created_at')} AS day, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS n_error,
       count(*) FILTER (WHERE finish_reason = 'length')::BIGINT AS n_length,
       (count(*) FILTER (WHERE error IS NOT NULL))::DOUBLE / count(*) AS error_rate
FROM (SELECT DISTINCT * FROM completions) GROUP BY 1, 2
"""


def token_usage_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per model and UTC day: answers, summed prompt and answer tokens, unknown counts."""
    c = completions(spark, base, "model", "created_at", "prompt_tokens", "completion_tokens")
    return c.groupBy("model", utc_floor("created_at", "day").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("long").alias("completion_tokens"),
        F.count_if(F.col("prompt_tokens").isNull()).alias("n_unknown"),
    )


TOKEN_USAGE_DAILY_SQL = f"""
SELECT model, {utc_trunc('day', 'created_at')} AS day, count(*)::BIGINT AS n,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       count(*) FILTER (WHERE prompt_tokens IS NULL)::BIGINT AS n_unknown
FROM (SELECT DISTINCT * FROM completions) GROUP BY 1, 2
"""


def scheme_recommendation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requests successfully analysed per scheme, ranked by popularity."""
    pairs = successful(spark, base, "slug", "request_id").select("slug", "request_id").distinct()
    counts = pairs.groupBy("slug").agg(F.count(F.lit(1)).alias("n_requests"))
    named = counts.join(curated(spark, base).select("slug", "scheme_name"), "slug", "left")
    ranked = global_row_number(named, [F.col("n_requests").desc(), F.col("slug")], "popularity_rank")
    return ranked.select("slug", "scheme_name", "n_requests", "popularity_rank")


SCHEME_RECOMMENDATION_COUNTS_SQL = f"""WITH {CURATED_CTE},
c AS (SELECT slug, count(DISTINCT request_id)::BIGINT AS n_requests
      FROM (SELECT DISTINCT * FROM completions) WHERE error IS NULL GROUP BY slug)
SELECT c.slug, curated.scheme_name, n_requests,
       row_number() OVER (ORDER BY n_requests DESC, c.slug)::BIGINT AS popularity_rank
FROM c LEFT JOIN curated USING (slug)
"""


def never_recommended_schemes(spark: SparkSession, base: str) -> DataFrame:
    """Catalog schemes that no logged answer ever covered (errors included)."""
    asked = read_table(spark, base, "completions").select("slug").distinct()
    return curated(spark, base).select("slug", "scheme_name").join(asked, "slug", "left_anti")


NEVER_RECOMMENDED_SCHEMES_SQL = f"""WITH {CURATED_CTE}
SELECT slug, scheme_name FROM curated WHERE slug NOT IN (SELECT slug FROM completions WHERE slug IS NOT NULL)
"""


def orphan_completions(spark: SparkSession, base: str) -> DataFrame:
    """Logged answers naming an unknown request or an unknown scheme."""
    c = completions(spark, base, "request_id", "slug")
    known_req = read_table(spark, base, "profile_requests").select("request_id").distinct().withColumn("_kr", F.lit(True))
    known_slug = scheme_raw(spark, base).select("slug").distinct().withColumn("_ks", F.lit(True))
    j = c.join(known_req, "request_id", "left").join(known_slug, "slug", "left")
    return j.select(
        "completion_id",
        "request_id",
        "slug",
        F.col("_kr").isNull().alias("unknown_request"),
        F.col("_ks").isNull().alias("unknown_scheme"),
    ).where(F.col("unknown_request") | F.col("unknown_scheme"))


ORPHAN_COMPLETIONS_SQL = """
SELECT completion_id, request_id, slug,
       request_id NOT IN (SELECT request_id FROM profile_requests) AS unknown_request,
       slug NOT IN (SELECT slug FROM scheme_raw) AS unknown_scheme
FROM (SELECT DISTINCT completion_id, request_id, slug FROM completions)
WHERE request_id NOT IN (SELECT request_id FROM profile_requests) OR slug NOT IN (SELECT slug FROM scheme_raw)
"""


def _request_accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_requests").select("request_id", "account_id").distinct()


def account_scheme_history(spark: SparkSession, base: str) -> DataFrame:
    """Per account and scheme: requests answered about it, first and last answer time."""
    c = successful(spark, base, "request_id", "slug", "created_at")
    accts = _request_accounts(spark, base).where(F.col("account_id").isNotNull())
    return (
        c.join(accts, "request_id")
        .groupBy("account_id", "slug")
        .agg(
            F.count_distinct("request_id").alias("n_requests"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


ACCOUNT_SCHEME_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM completions WHERE error IS NULL),
r AS (SELECT DISTINCT request_id, account_id FROM profile_requests WHERE account_id IS NOT NULL)
SELECT account_id, slug, count(DISTINCT c.request_id)::BIGINT AS n_requests,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM c JOIN r USING (request_id) GROUP BY account_id, slug
"""


def category_demand(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requests that received an analysis, per UTC month and scheme category."""
    c = successful(spark, base, "request_id", "slug", "created_at")
    parts = split_list("schemecategory")
    cats = curated(spark, base).select(
        "slug",
        F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit(None).cast("string"))).alias("_cats"),
    )
    return (
        c.join(cats, "slug")
        .select(utc_month("created_at").alias("month"), F.explode("_cats").alias("category"), "request_id")
        .distinct()
        .groupBy("month", "category")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


CATEGORY_DEMAND_SQL = f"""WITH {CURATED_CTE},
cats AS (SELECT slug, list_filter(list_transform(string_split(schemecategory, ','), lambda p: {trim_ws('p')}),
                                  lambda p: length(p) > 0) AS parts FROM curated),
c AS (SELECT DISTINCT * FROM completions WHERE error IS NULL),
e AS (SELECT {utc_trunc('month', 'created_at')} AS month,
             unnest(CASE WHEN len(parts) > 0 THEN parts ELSE [NULL::VARCHAR] END) AS category, request_id
      FROM c JOIN cats USING (slug))
SELECT month, category, count(DISTINCT request_id)::BIGINT AS n_requests FROM e GROUP BY 1, 2
"""


def request_match_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC submission day: requests, requests with a successful answer, and the share."""
    reqs = read_table(spark, base, "profile_requests").select("request_id", "submitted_at").distinct()
    answered = successful(spark, base, "request_id").select("request_id").distinct().withColumn("_ok", F.lit(True))
    return (
        reqs.join(answered, "request_id", "left")
        .groupBy(utc_floor("submitted_at", "day").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("_ok").isNotNull()).alias("n_answered"))
        .withColumn("share", F.col("n_answered").cast("double") / F.col("n_requests").cast("double"))
    )


REQUEST_MATCH_COVERAGE_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, submitted_at FROM profile_requests),
a AS (SELECT DISTINCT request_id FROM completions WHERE error IS NULL)
SELECT {utc_trunc('day', 'submitted_at')} AS day, count(*)::BIGINT AS n_requests,
       count(a.request_id)::BIGINT AS n_answered, count(a.request_id)::DOUBLE / count(*) AS share
FROM r LEFT JOIN a USING (request_id) GROUP BY 1
"""


def completion_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per model: seconds from a request's first arrival to each of its answers."""
    c = completions(spark, base, "request_id", "model", "created_at")
    arrival = read_table(spark, base, "profile_requests").groupBy("request_id").agg(
        F.min("received_at").alias("_arrived")
    )
    # Integer microseconds sum exactly, so the mean does not depend on summation order.
    lat_us = F.unix_micros("created_at") - F.unix_micros("_arrived")
    per = c.join(arrival, "request_id").groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(lat_us).alias("_min"),
        F.sum(lat_us).alias("_sum"),
        F.max(lat_us).alias("_max"),
    )
    return per.select(
        "model", "n",
        (F.col("_min").cast("double") / F.lit(1e6)).alias("min_seconds"),
        (F.col("_sum").cast("double") / F.col("n").cast("double") / F.lit(1e6)).alias("avg_seconds"),
        (F.col("_max").cast("double") / F.lit(1e6)).alias("max_seconds"),
    )


COMPLETION_LATENCY_SQL = """
WITH c AS (SELECT DISTINCT completion_id, request_id, model, created_at FROM completions),
a AS (SELECT request_id, min(received_at) AS arrived FROM profile_requests GROUP BY request_id),
l AS (SELECT model, epoch_us(created_at) - epoch_us(arrived) AS us FROM c JOIN a USING (request_id))
SELECT model, count(*)::BIGINT AS n, min(us)::DOUBLE / 1e6 AS min_seconds,
       sum(us)::DOUBLE / count(*)::DOUBLE / 1e6 AS avg_seconds, max(us)::DOUBLE / 1e6 AS max_seconds
FROM l GROUP BY model
"""


def clean_completion(spark: SparkSession, base: str) -> DataFrame:
    """Each logged answer's analysis text: cut at the stop marker, then stripped."""
    c = completions(spark, base, "request_id", "slug", "raw_text", "error")
    return c.select("completion_id", "request_id", "slug", rp.clean_completion("raw_text").alias("analysis"), "error")


CLEAN_COMPLETION_SQL = f"""
SELECT completion_id, request_id, slug,
       {strip_ws("CASE WHEN raw_text IS NULL THEN NULL ELSE split_part(raw_text, '<|im_end|>', 1) END")} AS analysis,
       error
FROM (SELECT DISTINCT completion_id, request_id, slug, raw_text, error FROM completions)
"""


def _named_sections(spark: SparkSession, base: str, *extra: str) -> DataFrame:
    c = successful(spark, base, "request_id", "slug", "raw_text", *extra).where(F.col("raw_text").isNotNull())
    names = curated(spark, base).select("slug", F.col("scheme_name").alias("_name"))
    return c.join(names, "slug", "left").withColumn(
        "section",
        rp.render_section(F.coalesce(F.col("_name"), F.col("slug")), rp.clean_completion("raw_text")),
    )


def render_section(spark: SparkSession, base: str) -> DataFrame:
    """A Markdown section for each successful logged answer, headed by the scheme name."""
    return _named_sections(spark, base).select("completion_id", "request_id", "section")


_SECTION_SQL = (
    "'### ' || coalesce(curated.scheme_name, c.slug) || '\n**Analysis:** ' || "
    + strip_ws("split_part(raw_text, '<|im_end|>', 1)")
    + " || '\n---\n'"
)

RENDER_SECTION_SQL = f"""WITH {CURATED_CTE}
SELECT completion_id, request_id, {_SECTION_SQL} AS section
FROM (SELECT DISTINCT * FROM completions WHERE error IS NULL AND raw_text IS NOT NULL) c
LEFT JOIN curated USING (slug)
"""


def report_from_completions(spark: SparkSession, base: str, title: str = rp.DEFAULT_TITLE) -> DataFrame:
    """One Markdown report per request from its logged answers, in answer order."""
    sections = _named_sections(spark, base, "created_at").select(
        "request_id", F.struct("created_at", "completion_id", "section").alias("_s")
    )
    every = completions(spark, base, "request_id").select("request_id", F.lit(None).alias("_s").cast(sections.schema["_s"].dataType))
    grouped = sections.unionByName(every).groupBy("request_id").agg(F.array_sort(F.collect_list("_s")).alias("_ss"))
    return grouped.select(
        "request_id",
        F.concat(rp.report_header(title), rp.join_sections(F.col("_ss"))).alias("report"),
        F.size("_ss").cast("long").alias("n_sections"),
    )


REPORT_FROM_COMPLETIONS_SQL = f"""WITH {CURATED_CTE},
s AS (SELECT request_id, created_at, completion_id, {_SECTION_SQL} AS section
      FROM (SELECT DISTINCT * FROM completions WHERE error IS NULL AND raw_text IS NOT NULL) c
      LEFT JOIN curated USING (slug)),
r AS (SELECT DISTINCT request_id FROM completions)
SELECT r.request_id,
       '## Matches\n\n' || coalesce(string_agg(section, '' ORDER BY created_at, completion_id), '') AS report,
       count(section)::BIGINT AS n_sections
FROM r LEFT JOIN s USING (request_id) GROUP BY r.request_id
"""


def answers_to_revisit(spark: SparkSession, base: str) -> DataFrame:
    """Successful answers whose scheme has since changed its eligibility or benefits.

    A version is in force until the scheme's next scrape.  Only the spans of versions that differ
    from the current one meet the answers, as narrow rows with digests instead of page text.
    """
    fields = ("eligibility", "benefits")
    versions = (
        scheme_raw(spark, base).where(F.col("scraped_at").isNotNull())
        .groupBy("slug", "scraped_at").agg(F.max(F.struct(*fields)).alias("_v"))
        .select("slug", "scraped_at", *[F.md5(F.coalesce(null_if_missing(F.col(f"_v.{f}")), F.lit(""))).alias(f) for f in fields])
    )
    current = versions.groupBy("slug").agg(F.max(F.struct("scraped_at", *fields)).alias("_now"))
    changed = F.concat_ws(",", *[F.when(F.col(f"_prev.{f}") != F.col(f"_now.{f}"), f) for f in fields])
    outdated = (
        with_previous(versions, "slug", ["scraped_at"], list(fields), "scraped_at")
        .where(F.col("_prev").isNotNull())
        .join(current, "slug")
        .select("slug", F.col("_prev.scraped_at").alias("answered_version_at"), F.col("scraped_at").alias("_until"),
                F.col("_now.scraped_at").alias("current_version_at"), changed.alias("changed"))
        .where(F.col("changed") != "")
    )
    in_force = (F.col("created_at") >= F.col("answered_version_at")) & (F.col("created_at") < F.col("_until"))
    return (
        successful(spark, base, "request_id", "slug", "created_at")
        .join(outdated, "slug").where(in_force)
        .join(_request_accounts(spark, base), "request_id", "left")
        .select("completion_id", "request_id", "account_id", "slug", "answered_version_at", "current_version_at", "changed")
    )


ANSWERS_TO_REVISIT_SQL = f"""
WITH v AS (SELECT slug, scraped_at, coalesce({null_token('eligibility')}, '') AS e, coalesce({null_token('benefits')}, '') AS b
           FROM (SELECT *, row_number() OVER (PARTITION BY slug, scraped_at
                                              ORDER BY eligibility DESC NULLS LAST, benefits DESC NULLS LAST) AS _rn
                 FROM scheme_raw WHERE scraped_at IS NOT NULL) WHERE _rn = 1),
now AS (SELECT slug, max(scraped_at) AS at, arg_max(e, scraped_at) AS e, arg_max(b, scraped_at) AS b FROM v GROUP BY slug),
c AS (SELECT DISTINCT completion_id, request_id, slug, created_at FROM completions WHERE error IS NULL),
a AS (SELECT c.*, max(v.scraped_at) AS at FROM c JOIN v ON c.slug = v.slug AND v.scraped_at <= c.created_at GROUP BY ALL),
r AS (SELECT DISTINCT request_id, account_id FROM profile_requests)
SELECT completion_id, a.request_id, account_id, a.slug, a.at AS answered_version_at, now.at AS current_version_at,
       concat_ws(',', CASE WHEN v.e <> now.e THEN 'eligibility' END, CASE WHEN v.b <> now.b THEN 'benefits' END) AS changed
FROM a JOIN v ON a.slug = v.slug AND a.at = v.scraped_at JOIN now ON a.slug = now.slug
LEFT JOIN r ON a.request_id = r.request_id WHERE v.e <> now.e OR v.b <> now.b
"""
