"""Packing of number columns into binary values that compress well."""

from __future__ import annotations

import numpy as np


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as bytes: first all lowest bytes of a column, then the next ones.

    The high bytes of small or sorted numbers then form long runs, which any codec shortens.
    """
    return b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in map(np.ascontiguousarray, columns))


def unpack(packed: bytes, *types: str) -> list[np.ndarray]:
    """The columns of :func:`pack`, given their types."""
    widths = [np.dtype(t).itemsize for t in types]
    n, at, columns = len(packed) // sum(widths), 0, []
    for kind, width in zip(types, widths):
        planes = np.frombuffer(packed, np.uint8, n * width, at).reshape(width, n)
        columns.append(np.ascontiguousarray(planes.T).view(kind).reshape(n))
        at += n * width
    return columns
