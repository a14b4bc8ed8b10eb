"""Vector expressions: validity checks and exact squared L2 distance, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def all_finite(col: Column | str) -> Column:
    """True when no element is NULL, NaN or infinite."""
    inf = F.lit(float("inf"))
    return F.forall(
        _c(col), lambda x: x.isNotNull() & ~F.isnan(x) & (x != inf) & (x != -inf)
    )


def vector_problem(col: Column | str, dim: Column | int | None) -> Column:
    """The first problem of a vector, or NULL when it is usable for search.

    'null_vector', 'wrong_length' (element count differs from ``dim``), 'null_element',
    'non_finite' -- checked in that order.
    """
    v = _c(col)
    d = F.lit(dim) if isinstance(dim, int) or dim is None else dim
    inf = F.lit(float("inf"))
    return (
        F.when(v.isNull(), "null_vector")
        .when(d.isNull() | (F.size(v) != d), "wrong_length")
        .when(F.exists(v, lambda x: x.isNull()), "null_element")
        .when(F.exists(v, lambda x: F.isnan(x) | (x == inf) | (x == -inf)), "non_finite")
    )


def is_valid_vector(col: Column | str, dim: Column | int) -> Column:
    """Non-NULL, exactly ``dim`` elements, all non-NULL and finite."""
    return vector_problem(col, dim).isNull()


def squared_l2(a: Column | str, b: Column | str) -> Column:
    """Sum of (a_i - b_i)^2, elements widened to double and summed left to right in double."""
    sq = F.zip_with(
        _c(a),
        _c(b),
        lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")),
    )
    return F.aggregate(sq, F.lit(0.0).cast("double"), lambda s, x: s + x)
