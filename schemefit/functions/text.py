"""Text expressions shared by cleaning, search and report jobs (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Unicode White_Space code points, plus the information separators U+001C..U+001F that
# Python's str.strip() also removes.  Written out so Java and RE2 regex engines agree.
WHITE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# Only the White_Space property (no information separators).
WHITE_SPACE_ONLY_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Chat turn markers of the generator's prompt format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def word_tokens(col: Column | str) -> Column:
    """All word tokens of the lower-cased text, in text order (NULL text gives NULL)."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(WORD_PATTERN), 0)


def token_count(col: Column | str) -> Column:
    """Number of word tokens; 0 for NULL text."""
    return F.coalesce(F.size(word_tokens(col)), F.lit(0)).cast("long")


def has_word(col: Column | str) -> Column:
    """True when the text holds at least one Unicode letter or digit."""
    return _c(col).rlike(r"[\p{L}\p{N}]")


def strip_white_space(col: Column | str) -> Column:
    """Python-style ``str.strip()``: drop leading and trailing white space and separators."""
    return F.regexp_replace(
        _c(col), F.lit(rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"), F.lit("")
    )


def trim_white_space(col: Column | str) -> Column:
    """Drop leading and trailing Unicode White_Space (tabs and no-break spaces included)."""
    return F.regexp_replace(
        _c(col), F.lit(rf"^{WHITE_SPACE_ONLY_CLASS}+|{WHITE_SPACE_ONLY_CLASS}+\z"), F.lit("")
    )


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL, empty, or only Unicode White_Space."""
    c = _c(col)
    return c.isNull() | c.rlike(rf"^{WHITE_SPACE_ONLY_CLASS}*\z")


def is_padded(col: Column | str) -> Column:
    """True when a non-NULL value starts or ends with a Unicode White_Space character."""
    return _c(col).rlike(rf"^{WHITE_SPACE_ONLY_CLASS}|{WHITE_SPACE_ONLY_CLASS}\z")


def char_length(col: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(_c(col)).cast("long")


def tidy_code(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case: 'Web', ' web' and 'web' become 'web'."""
    return F.lower(trim_white_space(col))


def split_list(col: Column | str, lower: bool = False) -> Column:
    """Split a comma-separated list, trim each part of white space, drop empty parts."""
    parts = F.transform(F.split(_c(col), ",", -1), lambda p: trim_white_space(p))
    if lower:
        parts = F.transform(parts, lambda p: F.lower(p))
    return F.filter(parts, lambda p: F.length(p) > 0)


def remove_turn_markers(col: Column | str) -> Column:
    """Replace each chat turn marker inside an inserted value by one space."""
    return F.replace(F.replace(_c(col), F.lit(TURN_START), F.lit(" ")), F.lit(TURN_END), F.lit(" "))
