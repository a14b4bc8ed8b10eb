"""BPE merges of many short pieces side by side, as array steps."""

from __future__ import annotations

import numpy as np

_NONE = np.int64(1) << 40


class BulkMerger:
    """Applies a merge table to many pieces at once.

    ``pairs`` holds ``left << 32 | right`` for each pair of tokens that merges, ``ranks`` the order
    in which merges apply (lowest first) and ``merged`` the resulting tokens.
    """

    def __init__(self, byte_ids: np.ndarray, pairs: np.ndarray, ranks: np.ndarray, merged: np.ndarray):
        order = np.argsort(pairs)
        self.byte_ids = byte_ids.astype(np.int64)
        self.pairs, self.ranks, self.merged = (x[order].astype(np.int64) for x in (pairs, ranks, merged))

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> BulkMerger:
        """The table of a vocabulary in which every two tokens merge whose bytes form a token."""
        rows = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        pairs, merged = np.array(rows, np.int64).T
        return cls(np.array([ranks[bytes([b])] for b in range(256)]), pairs, merged, merged)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair (a high number if it does not merge) and its merged token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.ranks[at], _NONE), self.merged[at]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge non-empty pieces.  Returns an order of the pieces, the token ids of all pieces in
        that order, one after the other, and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(order), 4096):
            lot = order[at : at + 4096]
            tokens, alive = self._merge_lot([pieces[i] for i in lot.tolist()], sizes[lot])
            ids.append(tokens[alive])
            counts.append(alive.sum(1))
        return order, np.concatenate(ids), np.concatenate(counts)

    def _merge_lot(self, pieces: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of similar size as rows: in each step, every row merges its lowest-ranked pair."""
        n, width = len(pieces), int(sizes.max())
        column = np.arange(width)
        alive = column < sizes[:, None]
        tokens = np.full((n, width + 1), -1, np.int64)
        tokens[:, :-1][alive] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        ranks = np.full((n, width + 1), _NONE)
        result = np.zeros((n, width + 1), np.int64)
        pair = alive[:, 1:]
        ranks[:, : width - 1][pair], result[:, : width - 1][pair] = self._rank(
            tokens[:, : width - 1][pair], tokens[:, 1:width][pair]
        )
        rows = np.arange(n)
        while len(rows):
            at = ranks[rows].argmin(1)
            more = ranks[rows, at] < _NONE
            rows, at = rows[more], at[more]
            gone = after[rows, at]
            follow = after[rows, gone]
            tokens[rows, at] = result[rows, at]
            alive[rows, gone] = False
            ranks[rows, gone] = _NONE
            after[rows, at] = follow
            before[rows, np.minimum(follow, width)] = at
            self._update(tokens, ranks, result, rows, at, np.minimum(follow, width))
            ahead = before[rows, at]
            has = ahead >= 0
            self._update(tokens, ranks, result, rows[has], ahead[has], at[has])
        return tokens[:, :-1], alive

    def _update(self, tokens, ranks, result, rows, left, right) -> None:
        ranks[rows, left], result[rows, left] = self._rank(tokens[rows, left], tokens[rows, right])
