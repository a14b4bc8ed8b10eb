"""Byte-level BPE encoding and decoding by tree reduction.

Encodings of two neighbouring texts can be joined: only tokens near the boundary can change.  So
an encoding is built from halves, recursively, and a text without any split point costs little
more than one with many.  Decoding is plain concatenation of the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemefit.llm import pretokens
from schemefit.llm.batches import map_texts
from schemefit.llm.merges import BulkMerger

#: Up to this many bytes a piece is merged directly; longer ones are halved.
LEAF_BYTES = 32
#: Encoded pre-tokens a worker remembers before it starts afresh.
CACHE_ENTRIES = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ids of a vocabulary file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeBpe:
    """Encodes byte strings by merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = dict(zip(ranks.values(), ranks.keys()))
        self._stable: dict[tuple[int, int], bool] = {}

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked neighbouring pair until no pair is a token."""
        ranks = self.ranks
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [ranks.get(piece[i : i + 2], 1 << 60) for i in range(len(piece) - 1)]
        while pairs and (best := min(pairs)) < 1 << 60:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 60)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 60)
        return [ranks[part] for part in parts]

    def _stable_pair(self, left: int, right: int) -> bool:
        """Whether two tokens side by side encode as themselves.  A sequence of tokens is the
        encoding of its bytes exactly if this holds for every neighbouring pair."""
        key = (left, right)
        if key not in self._stable:
            if len(self._stable) >= CACHE_ENTRIES:
                self._stable.clear()
            self._stable[key] = self._merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        return self._stable[key]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring byte strings from their encodings."""
        if not left or not right or self._stable_pair(left[-1], right[0]):
            return left + right
        before, after = 1, 1
        while True:
            window = self._merge(b"".join(map(self.bytes_of.__getitem__, left[-before:] + right[:after])))
            left_stable = before == len(left) or self._stable_pair(left[-before - 1], window[0])
            right_stable = after == len(right) or self._stable_pair(window[-1], right[after])
            if left_stable and right_stable:
                return left[:-before] + window + right[after:]
            if not left_stable:
                before = min(2 * before, len(left))
            if not right_stable:
                after = min(2 * after, len(right))

    def reduce(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self._merge(piece)
        half = len(piece) // 2
        return self.join(self.reduce(piece[:half]), self.reduce(piece[half:]))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token; one that is a token itself is that token."""
        rank = self.ranks.get(piece)
        return self.reduce(piece) if rank is None else [rank]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence: those of its halves, one after the other."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


class PieceCache(dict):
    """Pre-tokens to their ids, packed as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.bpe = TreeBpe(ranks)
        self.leaves = BulkMerger.from_ranks(ranks)

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new pre-tokens: short ones are single leaves and merge side by side."""
        short = []
        for piece in pieces:
            encoded = piece.encode()
            if encoded in self.bpe.ranks or len(encoded) > LEAF_BYTES:
                self[piece] = np.array(self.bpe.encode_piece(encoded), "<u4").tobytes()
            else:
                short.append((piece, encoded))
        order, ids, counts = self.leaves.merge([encoded for _, encoded in short])
        packed, at = ids.astype("<u4").tobytes(), 0
        for i, size in zip(order.tolist(), (4 * counts).tolist()):
            self[short[i][0]] = packed[at : at + size]
            at += size

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text."""
        for lot in pretokens.lots(texts):
            if len(self) > CACHE_ENTRIES:
                self.clear()
            self.learn(set().union(*lot).difference(self))
            for pieces in lot:
                yield b"".join(map(self.__getitem__, pieces))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``n_tokens`` to ``docs``.

    Each pre-token is encoded separately and no special tokens are used.  A NULL text counts as
    empty and has no tokens; every other text is encoded whole, whatever its length.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or default_vocabulary()))

    def per_task():
        pieces = PieceCache(ranks.value)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = list(pieces.encode(texts))
            return [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]

        return encode

    return map_texts(docs, text_col, docs.columns, "token_ids binary, n_tokens long", per_task)


def round_trip_digests(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text") -> DataFrame:
    """Encode and decode each text in one pass and add ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes)."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or default_vocabulary()))

    def per_task():
        pieces = PieceCache(ranks.value)

        def digest(texts: pa.Array) -> list[pa.Array]:
            counts, encoded, decoded = [], [], []
            for packed in pieces.encode(texts):
                counts.append(len(packed) // 4)
                encoded.append(hashlib.sha256(packed).hexdigest())
                decoded.append(hashlib.sha256(pieces.bpe.decode(np.frombuffer(packed, "<u4").tolist())).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]

        return digest

    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, F.col(text_col), [c for c in docs.columns if c != text_col], added, per_task)
