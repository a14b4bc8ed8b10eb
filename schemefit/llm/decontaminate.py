"""Search of documents for passages of benchmark items, by the Wu-Manber method over words.

The patterns are windows of consecutive item words.  While a scan moves through a text, the last
two words under it say how far it can jump without passing a match.  Only where they end some
pattern are the patterns with that ending compared word by word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemefit.llm.batches import map_texts
from schemefit.llm.storage import stored
from schemefit.llm.words import ALPHANUMERIC, find_words, mix, text_slices

WINDOW_WORDS = 10
#: Item text held in memory at once; more items are searched for in further passes.
PACK_BYTES = 16_000_000
#: Words of text that one scan covers; many scans advance side by side.
LANE_WORDS = 256
_SHIFT_BITS = 20


def _ending(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + last)


class PatternGroup:
    """Patterns of one length, given as rows of word hashes with the index of their item.

    Equal rows are one pattern; ``items_of`` gives the items of several patterns.
    """

    def __init__(self, patterns: np.ndarray, items: np.ndarray):
        whole = patterns[:, 0]
        for column in patterns.T[1:]:
            whole = _ending(whole, column)
        _, unique, pattern = np.unique(whole, return_index=True, return_inverse=True)
        patterns = patterns[unique]
        self.length = patterns.shape[1]
        self.block = min(2, self.length)
        endings = self._block(patterns.T, self.length - 1)
        order = np.argsort(endings)
        self.patterns, self.endings = patterns[order], endings[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        of, self.items = np.unique(np.stack([place[pattern], items]), axis=1)
        self.first_item = np.searchsorted(of, np.arange(len(order) + 1))
        self.shifts = np.full(1 << _SHIFT_BITS, self.length - self.block + 1, np.uint8)
        for at in range(self.block - 1, self.length):  # ascending, so that the last and least shift stays
            self.shifts[self._slot(self._block(patterns.T, at))] = self.length - 1 - at

    def _block(self, words: np.ndarray, at) -> np.ndarray:
        """The hash of the block that ends at ``at``."""
        return _ending(words[at - 1], words[at]) if self.block == 2 else mix(words[at])

    @staticmethod
    def _slot(block: np.ndarray) -> np.ndarray:
        return (block >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last word's position and the pattern of each occurrence within a text."""
        begin, end = first[:-1] + self.length - 1, first[1:]
        lanes = np.maximum(0, -(-(end - begin) // LANE_WORDS))
        nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(begin, lanes) + nth * LANE_WORDS
        stop = np.minimum(at + LANE_WORDS, np.repeat(end, lanes))
        possible = []
        while len(at):
            shift = self.shifts[self._slot(self._block(words, at))]
            possible.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        at = np.concatenate(possible) if possible else np.zeros(0, np.int64)
        ending = self._block(words, at)
        low, high = (np.searchsorted(self.endings, ending, side) for side in ("left", "right"))
        n = high - low
        pattern = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        at = np.repeat(at, n)
        for k in range(self.length):
            same = words[at - k] == self.patterns[pattern, self.length - 1 - k]
            at, pattern = at[same], pattern[same]
        return at, pattern

    def items_of(self, pattern: int) -> list[int]:
        return self.items[self.first_item[pattern] : self.first_item[pattern + 1]].tolist()


def pattern_groups(texts: list[str | None]) -> list[PatternGroup]:
    """The patterns of all items, by length: each window of an item, or its words if fewer."""
    rows: dict[int, tuple[list, list]] = {}
    item = 0
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        words = find_words(data, offsets, ALPHANUMERIC)
        hashes = words.hashes()
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b > a:
                windows = np.lib.stride_tricks.sliding_window_view(hashes[a:b], min(WINDOW_WORDS, b - a))
                patterns, items = rows.setdefault(windows.shape[1], ([], []))
                patterns.append(windows)
                items.append(np.full(len(windows), item))
            item += 1
    return [PatternGroup(np.concatenate(p), np.concatenate(i)) for _, (p, i) in sorted(rows.items())]


def _search_texts(groups: list[PatternGroup], ids: list[str | None]):
    """Search a batch, adding to the words (packed bits) and items that earlier packs have hit."""

    def search(texts: pa.Array, earlier_hits: pa.Array, earlier_items: pa.Array) -> list[pa.Array]:
        counts, n_hits, hits, items = [], [], [], []
        for row, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets, ALPHANUMERIC)
            hashes, first = words.hashes(), words.first
            steps = np.zeros(len(hashes) + 1, np.int64)
            found: dict[int, set[str]] = {}
            for group in groups:
                at, pattern = group.search(hashes, first)
                np.add.at(steps, at - group.length + 1, 1)
                np.add.at(steps, at + 1, -1)
                doc = np.searchsorted(first, at, side="right") - 1
                for d, p in np.unique(np.stack([doc, pattern]), axis=1).T.tolist():
                    found.setdefault(d, set()).update(ids[i] for i in group.items_of(p))
            hit = np.cumsum(steps)[:-1] > 0
            for d, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                counts.append(b - a)
                bits = np.packbits(hit[a:b])
                if before := earlier_hits[row + d].as_py():
                    bits |= np.frombuffer(before, np.uint8)
                n_hits.append(int(np.bitwise_count(bits).sum()))
                hits.append(bits.tobytes() if bits.any() else b"")
                known = earlier_items[row + d].as_py() or []
                items.append(sorted(found.get(d, set()).difference([None]).union(known)))
        return [pa.array(counts, pa.int64()), pa.array(n_hits, pa.int64()), pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))]

    return search


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to ``docs``.

    Words are runs of ASCII digits and letters (A-Z in lower case) and characters outside ASCII.
    A word is hit if it lies in an occurrence of ten consecutive words of an item, or of all words
    of a shorter one; ``items`` lists the ids of the items with occurrences, sorted.  NULL texts
    have no words; an item without an id hits words but is not listed; repeated items count once.
    Documents are never shuffled: items are searched for in packs of bounded size.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs = max(1, math.ceil(total / PACK_BYTES))
    items = stored(items.withColumn("pack", F.pmod(F.xxhash64("id", "text"), F.lit(packs))), "benchmark-items")
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    out = docs.select(*kept).withColumns({"hits": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<string>")})
    for pack in range(packs):
        rows = items.where(F.col("pack") == pack).select("id", "text").collect()  # about PACK_BYTES at most
        shared = docs.sparkSession.sparkContext.broadcast(([r.id for r in rows], [r.text for r in rows]))

        def per_task(shared=shared):
            ids, texts = shared.value
            return _search_texts(pattern_groups(texts), ids)

        inputs = [text_col, F.col("hits"), F.col("items")]
        out = map_texts(out, inputs, kept, "n_words long, n_hit long, hits binary, items array<string>", per_task)
    return out.withColumn("contaminated", F.col("n_hit") > 0).select(*kept, "n_words", "n_hit", "items", "contaminated")
