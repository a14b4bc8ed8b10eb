"""SQL building blocks shared by the DuckDB statements that state what each job returns.

The statements run over views named like the input tables.  They are written for DuckDB and
serve as independent, declarative definitions that tests compare the Spark jobs against.
"""

from __future__ import annotations

from schemefit.functions.missing import MISSING_TOKENS_SQL
from schemefit.functions.text import WHITE_SPACE_CLASS, WHITE_SPACE_ONLY_CLASS

TOKENS = r"regexp_extract_all(lower({x}), '[\p{{L}}\p{{N}}]+')"


def tokens(x: str) -> str:
    return TOKENS.format(x=x)


def null_token(x: str) -> str:
    return f"CASE WHEN {x} IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE {x} END"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE_SPACE_ONLY_CLASS}+|{WHITE_SPACE_ONLY_CLASS}+\\z', '', 'g')"


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z', '', 'g')"


def utc_trunc(part: str, x: str) -> str:
    return f"(date_trunc('{part}', {x} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


VERSION_ORDER = (
    "scraped_at DESC NULLS LAST, eligibility DESC NULLS LAST, benefits DESC NULLS LAST, "
    "details DESC NULLS LAST, scheme_name DESC NULLS LAST, unnamed_0 DESC NULLS LAST, "
    "application DESC NULLS LAST, documents DESC NULLS LAST, level DESC NULLS LAST, "
    "schemecategory DESC NULLS LAST, tags DESC NULLS LAST, source_url DESC NULLS LAST"
)

CURRENT_ROWS_CTE = f"""current_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY slug ORDER BY {VERSION_ORDER}) AS _rn
    FROM (SELECT DISTINCT * FROM scheme_raw)
  ) WHERE _rn = 1
)"""


def _filled(c: str) -> str:
    return f"coalesce({null_token(c)}, '')"


CURATED_CTE = f"""{CURRENT_ROWS_CTE},
curated AS (
  SELECT slug,
         {_filled('scheme_name')} AS scheme_name,
         {_filled('schemecategory')} AS schemecategory,
         {_filled('level')} AS level,
         {_filled('tags')} AS tags,
         {_filled('details')} AS details,
         {_filled('eligibility')} AS eligibility,
         {_filled('benefits')} AS benefits,
         {null_token('application')} AS application,
         {null_token('documents')} AS documents,
         {null_token('source_url')} AS source_url,
         scraped_at AS version_at,
         concat_ws(' | ', {_filled('scheme_name')}, {_filled('schemecategory')}, {_filled('level')},
                   {_filled('tags')}, {_filled('details')}, {_filled('eligibility')}) AS search_context
  FROM current_rows
)"""
