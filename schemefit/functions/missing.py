"""Missing-value tokens: the spellings a pandas-style CSV reader treats as "no value".

Catalog text arrives from scrapers and spreadsheet exports, where an absent value is often
written out as text.  These 19 exact strings (case and white space significant) are the default
missing-value markers of pandas 2.x ``read_csv``; a field equal to one of them means NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 default missing-value markers of pandas.read_csv, in the library's own listing order.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The same list as a DuckDB/Spark SQL literal list, for SQL written next to the jobs.
MISSING_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def is_missing_token(col: Column | str) -> Column:
    """True when the value is exactly one of the missing-value tokens (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(MISSING_TOKENS))


def null_if_missing(col: Column | str) -> Column:
    """The value, or NULL when it is exactly a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_missing_token(c), F.lit(None).cast("string")).otherwise(c)
