"""Vector-table operators: registry lookups, validation, and one usable vector per key.

Stored embeddings can be NULL, mis-sized, hold NULL or non-finite elements, or name a model
the registry does not know.  Search uses only valid vectors of one model, one per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemefit.functions.vectors import is_valid_vector, vector_problem


def with_registry(vectors: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach each row's registered ``dim`` (NULL for an unknown model).

    The registry holds one row per embedding model -- a handful of rows by nature -- so it is
    broadcast and the vector table is never shuffled for this lookup.
    """
    reg = registry.select("model", F.col("dim").alias("_dim"), F.lit(True).alias("_known"))
    return vectors.join(F.broadcast(reg), "model", "left")


def problem_column():
    """'unknown_model', 'null_vector', 'wrong_length', 'null_element' or 'non_finite', else NULL."""
    return F.when(F.col("_known").isNull(), "unknown_model").otherwise(vector_problem("embedding", F.col("_dim")))


def valid_for_model(vectors: DataFrame, key: str, model: str, dim: int, time_col: str | None = None) -> DataFrame:
    """One valid vector per ``key`` of ``model``: (key, embedding).

    Exact copies collapse; if a key still has several valid vectors, the one with the latest
    ``time_col`` wins (then the largest vector, so the choice is deterministic).
    """
    rows = vectors.where((F.col("model") == model) & is_valid_vector("embedding", dim))
    order = [time_col, "embedding"] if time_col else ["embedding"]
    picked = rows.groupBy(key).agg(F.max(F.struct(*order)).alias("_v"))
    out = picked.select(key, F.col("_v.embedding").alias("embedding"))
    if time_col:
        out = picked.select(key, F.col("_v.embedding").alias("embedding"), F.col(f"_v.{time_col}").alias(time_col))
    return out
