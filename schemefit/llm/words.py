"""Array kernels that find and hash the words of many texts at once.

Texts arrive as Arrow string columns.  Their UTF-8 bytes are one array, so words are found by a
byte class and hashed with running sums instead of a Python loop per word.  Both word classes
used here are decided by single ASCII bytes, which never occur inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, so that the arrays stay small.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_class(separators: Iterable[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII digits, ASCII letters and characters outside ASCII.
ALPHANUMERIC = byte_class([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    tables = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


@dataclass
class Words:
    """The words of several texts: ``starts``/``ends`` are byte positions in ``data`` (lower-cased
    ASCII letters), and text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's lower-cased bytes."""
        size = 1 << max(16, int(len(self.data)).bit_length())
        power, inverse = powers(size)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * power[: len(self.data)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * inverse[self.starts])

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each ``size`` consecutive words within a text, in text order, and the index
        of each text's first window.  A text of fewer words, but not none, is one window."""
        n = np.diff(self.first)
        counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        at = np.repeat(self.first[:-1] - first[:-1], counts) + np.arange(first[-1])
        padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
        ends = np.repeat(self.first[1:], counts)
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            inside = at + k < ends
            total = total * np.uint64(_BASE) + np.where(inside, padded[at + k], np.uint64(k + 1))
        return mix(total), first


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``limit`` bytes: (first row, end row, bytes,
    row offsets into them).  NULL counts as an empty text; one long text is never cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Find the maximal runs of ``word_bytes`` within each text."""
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
