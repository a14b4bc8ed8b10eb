"""Stable row identity for catalog entries.

A distributed table has no stable row position, so the catalog's identity is its natural key
(``slug``).  Where a numeric key is needed (vector stores, compact joins), it is a 64-bit hash
of the slug: it depends on the slug alone, so it survives reruns, repartitioning and catalog
growth.  64-bit hashes can collide in principle, so the assignment is verified and fails
loudly instead of silently merging two schemes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_id(col: str = "slug"):
    """xxHash64 of the key's UTF-8 bytes (seed fixed by Spark), as a signed bigint."""
    return F.xxhash64(F.col(col).cast("string"))


def with_item_ids(df: DataFrame, key: str = "slug", verify: bool = True) -> DataFrame:
    """Add ``item_id`` derived from ``key``; with ``verify`` fail when two keys share an id."""
    out = df.select(key, item_id(key).alias("item_id"))
    if verify:
        clash = (
            out.groupBy("item_id")
            .agg(F.count_distinct(key).alias("n"))
            .where(F.col("n") > 1)
            .limit(1)
            .collect()
        )
        if clash:
            raise ValueError(f"item id collision for id {clash[0]['item_id']}")
    return out
