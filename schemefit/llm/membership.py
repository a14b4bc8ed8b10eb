"""Joins that keep or drop rows by a list of keys without shuffling the rows they can decide at once.

A bitmap of fixed size holds one bit per hashed key.  A row whose bit is unset is surely not listed;
only the others meet the list itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap that travels to every task: 16 MB.
BITS = 1 << 27


def _marked(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Add ``_maybe``: false for rows whose key is surely not among those of ``listed``."""
    at = F.pmod(F.xxhash64(key), F.lit(BITS)) + 1
    bits = listed.groupBy(F.bitmap_bucket_number(at).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_bits"))
    position = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("_bucket", F.bitmap_bucket_number(at)).join(F.broadcast(bits), "_bucket", "left")
    return joined.withColumn("_maybe", F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False))).drop("_bucket", "_bits")


def rows_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``listed``.  Rows without a key are not."""
    return _marked(rows, listed, key).where("_maybe").drop("_maybe").join(listed.select(key), key, "left_semi")


def rows_not_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``listed``, those without a key included."""
    marked = _marked(rows, listed, key)
    open_rows = marked.where("_maybe").drop("_maybe").join(listed.select(key), key, "left_anti")
    return marked.where("NOT _maybe").drop("_maybe").unionByName(open_rows)
