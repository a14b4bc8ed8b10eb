"""Catalog audit and curation jobs over scraped scheme pages (``scheme_raw``).

Each job is a function of ``(spark, base)`` where ``base`` is the folder holding the input
tables; it returns a lazy DataFrame.  Where a DuckDB statement can state the result, it sits
beside the job as ``<JOB>_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schemefit.functions.missing import MISSING_TOKENS_SQL, is_missing_token
from schemefit.functions.text import char_length, is_padded, split_list, tidy_code, token_count
from schemefit.operators import catalog as cat
from schemefit.plans.sqlparts import CURATED_CTE, CURRENT_ROWS_CTE, null_token, tokens, trim_ws
from schemefit.sources.tables import read_table

RAW_COLUMNS = (
    "slug", "unnamed_0", "scheme_name", "details", "benefits", "eligibility", "application",
    "documents", "level", "schemecategory", "tags", "source_url", "scraped_at",
)


def scheme_raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scheme_raw").select(*RAW_COLUMNS)


def curated(spark: SparkSession, base: str) -> DataFrame:
    """The curated catalog: one cleaned current row per slug."""
    return cat.curated_catalog(scheme_raw(spark, base))


# --- current versions -------------------------------------------------------------------------

def latest_scheme_version(spark: SparkSession, base: str) -> DataFrame:
    """Each scheme's current scraped row exactly as stored, with its distinct versions and
    stored copies counted."""
    return cat.current_versions(scheme_raw(spark, base), with_counts=True)


LATEST_SCHEME_VERSION_SQL = f"""
WITH d AS (SELECT *, count(*) AS _c FROM scheme_raw GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY slug ORDER BY
              scraped_at DESC NULLS LAST, eligibility DESC NULLS LAST, benefits DESC NULLS LAST,
              details DESC NULLS LAST, scheme_name DESC NULLS LAST, unnamed_0 DESC NULLS LAST,
              application DESC NULLS LAST, documents DESC NULLS LAST, level DESC NULLS LAST,
              schemecategory DESC NULLS LAST, tags DESC NULLS LAST, source_url DESC NULLS LAST) AS _rn,
         count(*) OVER (PARTITION BY slug) AS n_versions,
         sum(_c) OVER (PARTITION BY slug) AS n_rows
  FROM d)
SELECT {', '.join(RAW_COLUMNS)}, n_versions::BIGINT AS n_versions, n_rows::BIGINT AS n_rows
FROM r WHERE _rn = 1
"""


CHANGE_FIELDS = (
    "scheme_name", "details", "benefits", "eligibility", "application", "documents", "level",
    "schemecategory", "tags", "source_url",
)
# Version order: scrape time, then the tie-break fields, then the remaining columns, ascending.
CHANGE_ORDER = ("scraped_at", "eligibility", "benefits", "details", "scheme_name", "unnamed_0", "application",
                "documents", "level", "schemecategory", "tags", "source_url")


def scheme_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Every rescrape that changed a scheme's content, with the fields that changed.

    Distinct scraped rows with a scrape time are ordered per slug; each is compared with the
    one before it (raw values, NULL equal to NULL).
    """
    rows = scheme_raw(spark, base).where(F.col("scraped_at").isNotNull()).distinct()
    prev = cat.with_previous(rows, "slug", list(CHANGE_ORDER), list(CHANGE_FIELDS), "scraped_at")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in CHANGE_FIELDS]))
    return (
        prev.where(F.col("_prev").isNotNull())
        .select("slug", F.col("_prev.scraped_at").alias("previous_at"), F.col("scraped_at").alias("changed_at"),
                diffs.alias("changed_fields"))
        .where(F.size("changed_fields") > 0)
    )


SCHEME_CHANGE_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM scheme_raw WHERE scraped_at IS NOT NULL),
o AS (SELECT *, {', '.join(f"lag({c}) OVER w AS p_{c}" for c in ("scraped_at",) + CHANGE_FIELDS)},
             row_number() OVER w AS _rn
      FROM d WINDOW w AS (PARTITION BY slug ORDER BY {', '.join(f"{c} ASC NULLS FIRST" for c in CHANGE_ORDER)}))
SELECT slug, p_scraped_at AS previous_at, scraped_at AS changed_at,
       list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in CHANGE_FIELDS)}],
                   lambda x: x IS NOT NULL) AS changed_fields
FROM o WHERE _rn > 1 AND len(list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in CHANGE_FIELDS)}],
                   lambda x: x IS NOT NULL)) > 0
"""


def duplicate_scheme_records(spark: SparkSession, base: str) -> DataFrame:
    """Scraped rows stored more than once, exactly alike: one row per group of copies."""
    return cat.exact_copy_groups(scheme_raw(spark, base)).select("slug", "scraped_at", "copies")


DUPLICATE_SCHEME_RECORDS_SQL = f"""
SELECT slug, scraped_at, copies FROM (
  SELECT {', '.join(RAW_COLUMNS)}, count(*)::BIGINT AS copies
  FROM scheme_raw GROUP BY {', '.join(RAW_COLUMNS)} HAVING count(*) >= 2)
"""

# --- column profiles ----------------------------------------------------------------------------

QUALITY_COLUMNS = (
    "scheme_name", "details", "benefits", "eligibility", "application", "documents", "level",
    "schemecategory", "tags", "source_url",
)
CENSUS_COLUMNS = ("unnamed_0",) + QUALITY_COLUMNS


def _long(raw: DataFrame, columns) -> DataFrame:
    """Unpivot text columns to (column_name, value) rows; a narrow step, no shuffle."""
    return raw.select(*columns).unpivot([], list(columns), "column_name", "value")


def catalog_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per scraped text column: rows, NULLs, missing tokens, padded values, distinct other
    values and the longest value in code points, over all rows."""
    v = F.col("value")
    other = v.isNotNull() & ~is_missing_token(v)
    long = _long(scheme_raw(spark, base), QUALITY_COLUMNS)
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(is_missing_token(v)).alias("n_token"),
        F.count_if(other & is_padded(v)).alias("n_padded"),
        F.count_distinct(F.when(other, v)).alias("n_distinct"),
        F.coalesce(F.max(char_length(v)), F.lit(0)).cast("long").alias("max_chars"),
    )


def _quality_sql() -> str:
    parts = []
    for c in QUALITY_COLUMNS:
        other = f"({c} IS NOT NULL AND {c} NOT IN ({MISSING_TOKENS_SQL}))"
        padded = (
            f"regexp_matches({c}, '^[\\x{{09}}-\\x{{0D}}\\x{{20}}\\x{{85}}\\x{{A0}}\\x{{1680}}"
            f"\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]|"
            f"[\\x{{09}}-\\x{{0D}}\\x{{20}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}"
            f"\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]\\z')"
        )
        parts.append(f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null,
  count(*) FILTER (WHERE {c} IN ({MISSING_TOKENS_SQL}))::BIGINT AS n_token,
  count(*) FILTER (WHERE {other} AND {padded})::BIGINT AS n_padded,
  count(DISTINCT CASE WHEN {other} THEN {c} END)::BIGINT AS n_distinct,
  coalesce(max(length({c})), 0)::BIGINT AS max_chars
FROM scheme_raw""")
    return "\nUNION ALL\n".join(parts)


CATALOG_QUALITY_REPORT_SQL = _quality_sql()


def missing_token_census(spark: SparkSession, base: str) -> DataFrame:
    """How often each missing-value token, and true NULL, occurs per scraped text column."""
    v = F.col("value")
    long = _long(scheme_raw(spark, base), CENSUS_COLUMNS)
    return (
        long.where(v.isNull() | is_missing_token(v))
        .groupBy("column_name", F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


MISSING_TOKEN_CENSUS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS token, count(*)::BIGINT AS n FROM scheme_raw
WHERE {c} IS NULL OR {c} IN ({MISSING_TOKENS_SQL}) GROUP BY {c}"""
    for c in CENSUS_COLUMNS
)

# --- cleaning -------------------------------------------------------------------------------------


def null_missing_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Scraped rows with every missing-value token turned into NULL (copies and versions kept)."""
    return cat.null_missing_tokens(scheme_raw(spark, base))


NULL_MISSING_TOKENS_SQL = "SELECT slug, " + ", ".join(
    f"{null_token(c)} AS {c}" for c in cat.RAW_TEXT_COLUMNS
) + ", source_url, scraped_at FROM scheme_raw"

FILL_OUTPUT = (
    "slug", "scheme_name", "details", "benefits", "eligibility", "application", "documents",
    "level", "schemecategory", "tags", "source_url", "scraped_at",
)


def fill_text_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Scraped rows with tokens nulled, then NULL -> '' in the seven catalog text fields only."""
    df = cat.fill_text_nulls(cat.null_missing_tokens(scheme_raw(spark, base)))
    return df.select(*FILL_OUTPUT)


def _fill_expr(c: str) -> str:
    if c in cat.FILL_COLUMNS:
        return f"coalesce({null_token(c)}, '') AS {c}"
    if c in cat.RAW_TEXT_COLUMNS:
        return f"{null_token(c)} AS {c}"
    return c


FILL_TEXT_NULLS_SQL = "SELECT " + ", ".join(_fill_expr(c) for c in FILL_OUTPUT) + " FROM scheme_raw"


def build_search_context(spark: SparkSession, base: str) -> DataFrame:
    """Every scraped row's search string: six cleaned, filled fields joined with ' | '."""
    df = cat.with_search_context(cat.fill_text_nulls(cat.null_missing_tokens(scheme_raw(spark, base))))
    return df.select("slug", "scraped_at", "search_context")


BUILD_SEARCH_CONTEXT_SQL = (
    "SELECT slug, scraped_at, concat_ws(' | ', "
    + ", ".join(f"coalesce({null_token(c)}, '')" for c in cat.CONTEXT_COLUMNS)
    + ") AS search_context FROM scheme_raw"
)

# --- curated catalog -------------------------------------------------------------------------------


def upsert_catalog_rows(spark: SparkSession, base: str) -> DataFrame:
    """The rows the catalog merge writes: one curated current row per slug."""
    return curated(spark, base)


CURATED_CATALOG_SQL = f"WITH {CURATED_CTE} SELECT * FROM curated"


def catalog_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` curated rows by slug (binary order) with name and search string."""
    return (
        curated(spark, base)
        .select("slug", "scheme_name", "search_context")
        .orderBy("slug")
        .limit(n)
    )


CATALOG_PREVIEW_SQL = f"""WITH {CURATED_CTE}
SELECT slug, scheme_name, search_context FROM curated ORDER BY slug LIMIT 10"""


def assign_item_ids(spark: SparkSession, base: str, verify: bool = True) -> DataFrame:
    """A stable 64-bit item id per curated slug, derived from the slug alone."""
    from schemefit.operators.ids import with_item_ids

    slugs = curated(spark, base).select("slug")
    return with_item_ids(slugs, verify=verify)


# --- category, level and tag summaries ---------------------------------------------------------------


def schemes_by_category_level(spark: SparkSession, base: str) -> DataFrame:
    """Current schemes per category and tidied level; multi-category entries are split."""
    cur = cat.null_missing_tokens(cat.current_versions(scheme_raw(spark, base)), ("schemecategory", "level"))
    parts = F.array_distinct(split_list("schemecategory"))
    cats = F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit(None).cast("string")))
    return (
        cur.select(
            "slug",
            F.explode(F.coalesce(cats, F.array(F.lit(None).cast("string")))).alias("category"),
            tidy_code("level").alias("level"),
        )
        .groupBy("category", "level")
        .agg(F.count_distinct("slug").alias("n_schemes"))
    )


def _split_sql(x: str, lower: bool = False) -> str:
    part = trim_ws("p")
    if lower:
        part = f"lower({part})"
    return f"list_filter(list_transform(string_split({x}, ','), lambda p: {part}), lambda p: length(p) > 0)"


SCHEMES_BY_CATEGORY_LEVEL_SQL = f"""WITH {CURRENT_ROWS_CTE},
c AS (SELECT slug, {null_token('schemecategory')} AS sc,
             lower({trim_ws(null_token('level'))}) AS level FROM current_rows),
e AS (SELECT slug, level, list_distinct(coalesce({_split_sql('sc')}, [])) AS cats FROM c)
SELECT category, level, count(DISTINCT slug)::BIGINT AS n_schemes FROM (
  SELECT slug, level, unnest(CASE WHEN len(cats) > 0 THEN cats ELSE [NULL::VARCHAR] END) AS category FROM e)
GROUP BY category, level
"""


def tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current schemes per tag; tags split, trimmed and lower-cased."""
    cur = cat.current_versions(scheme_raw(spark, base)).select("slug", "tags")
    usable = F.col("tags").isNotNull() & ~is_missing_token("tags")
    tags = F.when(usable, F.array_distinct(split_list("tags", lower=True)))
    return (
        cur.select("slug", F.explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(F.count_distinct("slug").alias("n_schemes"))
    )


TAG_COUNTS_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT tag, count(DISTINCT slug)::BIGINT AS n_schemes FROM (
  SELECT slug, unnest({_split_sql('tags', lower=True)}) AS tag FROM current_rows
  WHERE tags IS NOT NULL AND tags NOT IN ({MISSING_TOKENS_SQL}))
GROUP BY tag
"""

# --- embedder input limits ---------------------------------------------------------------------------


def truncated_contexts(spark: SparkSession, base: str, model: str = "textenc-s-384-v2") -> DataFrame:
    """Current schemes whose eligibility text starts beyond the embedder's input limit.

    Tokens are word runs, a word-level stand-in for the model's own pieces.
    """
    from schemefit.operators.embed import embedder_spec

    limit = embedder_spec(read_table(spark, base, "embedders"), model).max_tokens
    cur = curated(spark, base)
    before = F.concat(F.concat_ws(" | ", *[F.col(c) for c in cat.CONTEXT_COLUMNS[:-1]]), F.lit(" | "))
    start = token_count(before)
    truncated = (
        F.lit(False)
        if limit is None
        else (start >= F.lit(limit)) & (token_count("eligibility") > 0)
    )
    return cur.select(
        "slug",
        token_count("search_context").alias("n_tokens"),
        start.alias("eligibility_start"),
        truncated.alias("truncated"),
    )


TRUNCATED_CONTEXTS_SQL = f"""WITH {CURATED_CTE},
lim AS (SELECT max_tokens FROM embedders WHERE model = 'textenc-s-384-v2')
SELECT slug, len({tokens('search_context')})::BIGINT AS n_tokens,
       len({tokens("concat_ws(' | ', scheme_name, schemecategory, level, tags, details) || ' | '")})::BIGINT AS eligibility_start,
       CASE WHEN (SELECT max_tokens FROM lim) IS NULL THEN false
            ELSE len({tokens("concat_ws(' | ', scheme_name, schemecategory, level, tags, details) || ' | '")}) >= (SELECT max_tokens FROM lim)
                 AND len({tokens('eligibility')}) > 0 END AS truncated
FROM curated
"""
