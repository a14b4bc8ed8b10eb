"""Scheme catalog operators: choosing current versions, cleaning and the search string.

Scraped scheme pages arrive once per scrape, so a scheme (``slug``) has many rows: exact copies
and changed versions.  The curated catalog keeps one current row per slug, with missing-value
tokens nulled, the seven text fields filled with '' and a search string built from six of them.

Every per-slug choice here is an aggregation (``max`` over a struct), never a window: Spark
combines partial maxima inside each map task, so a slug holding a large share of all rows
costs one partial row per task instead of one oversized sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemefit.functions.missing import null_if_missing

# Text columns of a scraped row that may carry missing-value tokens.
RAW_TEXT_COLUMNS = (
    "unnamed_0",
    "scheme_name",
    "details",
    "benefits",
    "eligibility",
    "application",
    "documents",
    "level",
    "schemecategory",
    "tags",
)
# The seven catalog text fields that are filled with '' for the search string and prompt.
FILL_COLUMNS = ("scheme_name", "details", "benefits", "eligibility", "schemecategory", "tags", "level")
# Search string fields, from high-level categorisation down to specific details.
CONTEXT_COLUMNS = ("scheme_name", "schemecategory", "level", "tags", "details", "eligibility")
CONTEXT_SEPARATOR = " | "
# Tie-break between different rows scraped at the same instant: largest first, NULL lowest.
VERSION_TIE_BREAK = ("eligibility", "benefits", "details", "scheme_name")
# Columns of the curated catalog, in order.
CATALOG_COLUMNS = (
    "slug",
    "scheme_name",
    "schemecategory",
    "level",
    "tags",
    "details",
    "eligibility",
    "benefits",
    "application",
    "documents",
    "source_url",
    "version_at",
    "search_context",
)


def null_missing_tokens(df: DataFrame, columns=RAW_TEXT_COLUMNS) -> DataFrame:
    """Turn values exactly equal to a missing-value token into NULL in ``columns``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_if_missing(c) for c in present})


def fill_text_nulls(df: DataFrame, columns=FILL_COLUMNS) -> DataFrame:
    """NULL becomes '' in ``columns`` only; each is cast to string first, so non-string
    columns are filled too.  A missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required text columns: {', '.join(missing)}")
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns})


def search_context(columns=CONTEXT_COLUMNS, sep: str = CONTEXT_SEPARATOR) -> Column:
    """The search string: ``columns`` joined by ``sep`` (fill first so empty fields keep a slot)."""
    return F.concat_ws(sep, *[F.col(c) for c in columns])


def with_search_context(df: DataFrame, columns=CONTEXT_COLUMNS, sep: str = CONTEXT_SEPARATOR) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing search-string columns: {', '.join(missing)}")
    return df.withColumn("search_context", search_context(columns, sep))


def _version_struct(df: DataFrame, time_col: str = "scraped_at") -> Column:
    order = [time_col, *VERSION_TIE_BREAK]
    rest = [c for c in df.columns if c not in order and c != "slug"]
    return F.struct(*[F.col(c) for c in order + rest])


def current_versions(raw: DataFrame, time_col: str = "scraped_at", with_counts: bool = False) -> DataFrame:
    """One row per slug: its row with the latest ``time_col``, raw values untouched.

    Rows with NULL time count only when the slug has no other row; ties between different
    rows go to the largest (eligibility, benefits, details, scheme_name), NULL lowest, in
    binary string order.  With ``with_counts`` adds ``n_versions`` (distinct rows, NULL equal
    to NULL) and ``n_rows`` (all rows, copies included).
    """
    cols = raw.columns
    if with_counts:
        distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        picked = distinct_rows.groupBy("slug").agg(
            F.max(_version_struct(raw, time_col)).alias("_cur"),
            F.count(F.lit(1)).alias("n_versions"),
            F.sum("_copies").alias("n_rows"),
        )
        return picked.select("slug", *[F.col(f"_cur.{c}").alias(c) for c in cols if c != "slug"],
                             "n_versions", "n_rows")
    picked = raw.groupBy("slug").agg(F.max(_version_struct(raw, time_col)).alias("_cur"))
    return picked.select("slug", *[F.col(f"_cur.{c}").alias(c) for c in cols if c != "slug"])


def current_versions_by(raw: DataFrame, period: str, time_col: str = "scraped_at") -> DataFrame:
    """The current version of each slug among the rows of each ``period`` (a column of ``raw``)."""
    picked = raw.groupBy("slug", period).agg(F.max(_version_struct(raw.drop(period), time_col)).alias("_cur"))
    return picked.select("slug", period, *[F.col(f"_cur.{c}").alias(c) for c in raw.columns if c not in ("slug", period)])


def versions_by_time(raw: DataFrame, time_col: str = "scraped_at") -> DataFrame:
    """One raw row per slug and time, chosen among rows of the same time as in :func:`current_versions`."""
    picked = raw.groupBy("slug", time_col).agg(F.max(_version_struct(raw, time_col)).alias("_cur"))
    return picked.select("slug", *[F.col(f"_cur.{c}").alias(c) for c in raw.columns if c != "slug"])


def curate_current(current: DataFrame, time_col: str = "scraped_at") -> DataFrame:
    """Clean chosen current rows into curated catalog rows (``CATALOG_COLUMNS``).

    Missing-value tokens become NULL in every text column, the seven text fields are filled
    with '', the junk row-number column is dropped, the scrape time becomes ``version_at`` and
    the search string is added.  Nothing is trimmed or re-cased.
    """
    text_cols = [c for c, t in current.dtypes if t == "string" and c != "slug"]
    cleaned = null_missing_tokens(current, text_cols)
    filled = fill_text_nulls(cleaned).withColumnRenamed(time_col, "version_at")
    return with_search_context(filled).select(*CATALOG_COLUMNS)


def curated_catalog(raw: DataFrame) -> DataFrame:
    """The curated catalog from scraped rows: current version per slug, cleaned."""
    return curate_current(current_versions(raw))


def exact_copy_groups(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) having two or more members."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def with_previous(rows: DataFrame, key: str, order: list[str], fields: list[str], ts: str,
                  bucket_hours: int = 24) -> DataFrame:
    """Add ``_prev``: the struct of ``fields`` of the row before each row of its ``key``.

    Rows are ordered by ``order`` (ascending, NULL lowest), whose first column is the timestamp
    ``ts``.  The window runs per (key, time bucket), so a key with a long history is spread over
    many tasks; the first row of a bucket takes the last row of the key's previous non-empty
    bucket from a small per-bucket summary ordered per key.
    """
    from pyspark.sql import Window

    from schemefit.functions.timebuckets import utc_floor

    b = rows.withColumn("_bucket", utc_floor(ts, "hour", bucket_hours))
    row = F.struct(*[F.col(c) for c in order + [f for f in fields if f not in order]])
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    b = b.withColumn("_row", row).withColumn("_lag", F.lag("_row").over(in_bucket))
    last = b.groupBy(key, "_bucket").agg(F.max("_row").alias("_last"))
    carry = last.select(key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_carry"))
    return b.join(carry, [key, "_bucket"], "left").withColumn(
        "_prev", F.coalesce("_lag", "_carry")).drop("_bucket", "_row", "_lag", "_carry")


def merge_records(records: DataFrame, fields: list[str], seen_at: str = "seen_at") -> DataFrame:
    """One row per slug with the latest real value of each field, and ``last_seen_at``.

    NULL and missing-value tokens are no values; a value without a date is older than any dated
    one, and ties go to the largest value.  Records without a real slug are left out.
    """
    real = null_missing_tokens(records, ["slug", *fields]).where(F.col("slug").isNotNull())
    latest = [F.max(F.when(F.col(f).isNotNull(), F.struct(seen_at, f))).alias(f) for f in fields]
    return real.groupBy("slug").agg(*latest, F.max(seen_at).alias("last_seen_at")).select(
        "slug", *[F.col(f"{f}.{f}").alias(f) for f in fields], "last_seen_at")
