"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizations of a text are intervals over the same bytes.  Sorted by start, with the running
maximum of their ends, they fall into groups where a start reaches that maximum; within a group
every token of the one is linked with every token of the other.  How often two tokens are linked
over all texts tells which token of the other vocabulary stands for which.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemefit.llm.batches import map_texts
from schemefit.llm.packing import pack, unpack
from schemefit.llm.pretokens import PATTERN
from schemefit.llm.storage import stored
from schemefit.llm.token_counts import bytes_to_letters
from schemefit.session import ship_package

#: Texts are aligned together in lots of about this many tokens, so that the arrays stay small.
LOT_TOKENS = 400_000
#: The most frequent links travel to every task, this many at most (about 16 bytes each).
SHARED_LINKS = 4_000_000
#: Separators before a token in the written form of the groups: none for a text's first token.
PAIR = (1 << 40) - 1
SEPARATORS = ("", ",", "|", ";")

COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


def byte_level_ranks(definition: str) -> dict[bytes, int]:
    """Token bytes to ids of a byte-level BPE tokenizer's JSON definition, without added tokens."""
    tokenizer = json.loads(definition)
    added = {token["content"] for token in tokenizer.get("added_tokens", [])}
    byte_of = {letter: byte for byte, letter in bytes_to_letters().items()}
    vocabulary = {t: i for t, i in tokenizer["model"]["vocab"].items() if t not in added}
    merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in tokenizer["model"]["merges"]]
    order = [vocabulary[m] for m in merges]
    if order != sorted(order):
        raise ValueError("the vocabulary is not in the order of its merges")
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items()}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for: a byte piece its byte, U+2581 a space."""
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]


def pack_links(pairs: np.ndarray, weights: np.ndarray) -> bytes:
    """A text's distinct links, sorted, and how often each occurs."""
    return pack(*(c.astype("<u4") for c in (np.diff(pairs >> 20, prepend=0), pairs & 0xFFFFF, weights)))


def unpack_links(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, b, weights = (c.astype(np.int64) for c in unpack(packed, "<u4", "<u4", "<u4"))
    return np.cumsum(steps) << 20 | b, weights


def interval_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of each token of two tokenizations of the same bytes, given by their ends."""
    ends = np.concatenate([ends_a, ends_b])
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])[: len(ends)] if len(ends_a) and len(ends_b) else ends
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.zeros(len(ends), np.int64)
    group[order[1:]] = np.cumsum(starts[order][1:] >= reach[:-1])
    return group[: len(ends_a)], group[len(ends_a) :]


def _linked(group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of an A and a B token in one group."""
    size = np.bincount(group_b, minlength=int(group_b[-1]) + 1 if len(group_b) else 0)
    first = np.cumsum(size) - size
    times = size[group_a]
    a = np.repeat(np.arange(len(group_a)), times)
    within = np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times)
    return a, first[group_a][a] + within


class GroupWriter:
    """Writes groups as ``a1,a2|b1;a3|b2,b3`` for many texts at once."""

    def __init__(self, size: int):
        width = len(str(size)) + 1
        rows = [f"{s}{i}".encode().ljust(width, b"\0") for s in SEPARATORS for i in range(size)]
        self.size, self.written = size, np.frombuffer(b"".join(rows), np.uint8).reshape(-1, width)

    def write(self, ids_a, group_a, ids_b, group_b, first_groups: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The text of all groups and where the text of each document starts; ``first_groups`` are
        the documents' first groups and the number of all groups."""
        opens_a, opens_b = (np.diff(g, prepend=-1) > 0 for g in (group_a, group_b))
        at_a = np.where(opens_a, 3, 1)
        at_a[np.searchsorted(group_a, first_groups[:-1])] = 0
        ids = np.concatenate([ids_a + at_a * self.size, ids_b + np.where(opens_b, 2, 1) * self.size])
        group = np.concatenate([group_a, group_b])
        order = np.argsort(group, kind="stable")
        rows = self.written[ids[order]]
        used = rows != 0
        ends = np.concatenate([[0], np.cumsum(used.sum(1))])
        return rows[used].tobytes(), ends[np.searchsorted(group[order], first_groups)]


@dataclass
class Aligner:
    """Two tokenizers, loaded once per task."""

    ranks: dict[bytes, int]
    piece_model: bytes
    digests: bool

    def __post_init__(self):
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)
        self.bytes_a = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = piece_bytes(self.b)
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        self.writer = GroupWriter(max(len(self.bytes_a), len(self.bytes_b)))

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizations; none if either does not give back the text."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return none
        whole = f" {text}".encode()
        a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != whole or b"".join(map(self.bytes_a.__getitem__, a)) != whole:
            return none
        return np.array(a, np.int64), np.array(b, np.int64)

    def align(self, texts: pa.Array) -> list[pa.Array]:
        lots, lot, size = [], [], 0
        for text in texts:
            lot.append(self.tokens(text.as_py()))
            size += len(lot[-1][0])
            if size >= LOT_TOKENS:
                lots.append(self._align_lot(lot))
                lot, size = [], 0
        lots.append(self._align_lot(lot))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        return [pa.array([x for part in column for x in part], kind) for column, kind in zip(zip(*lots), kinds)]

    def _align_lot(self, lot: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list, ...]:
        n_a, n_b = (np.array([len(tokens[k]) for tokens in lot], np.int64) for k in (0, 1))
        out = [n_a.tolist(), n_b.tolist(), *([0] * len(lot) for _ in range(2)), [""] * len(lot), [b""] * len(lot)]
        some = np.flatnonzero(n_a)
        if not len(some):
            return tuple(out)
        a, b = (np.concatenate([lot[i][k] for i in some]) for k in (0, 1))
        group_a, group_b = interval_groups(np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]))
        first = np.concatenate([group_a[np.cumsum(n_a[some]) - n_a[some]], group_a[-1:] + 1])
        written, at = self.writer.write(a, group_a, b, group_b, first)

        left, right = _linked(group_a, group_b)
        document = np.repeat(np.arange(len(some)), n_a[some])[left]
        key, weight = np.unique(document << 40 | a[left] << 20 | b[right], return_counts=True)
        cut = np.searchsorted(key, np.arange(len(some) + 1) << 40)
        total = np.concatenate([[0], np.cumsum(weight)])
        for k, i in enumerate(some.tolist()):
            own = slice(cut[k], cut[k + 1])
            groups = written[at[k] : at[k + 1]]
            out[2][i] = int(first[k + 1] - first[k])
            out[3][i] = int(total[cut[k + 1]] - total[cut[k]])
            out[4][i] = hashlib.sha256(groups).hexdigest() if self.digests else groups.decode()
            out[5][i] = pack_links(key[own] & PAIR, weight[own])
        return tuple(out)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``n_docs``, ``best``) for each pair of ids that some text links: how many
    texts do, and whether no other partner of ``a`` is linked in more of them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found = [unpack_links(x)[0] for x in batch.column(0).to_pylist()]
            new, times = np.unique(np.concatenate([pairs[:0], *found]), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
            if len(pairs) > SHARED_LINKS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    pairs = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n_docs"))
    pairs = stored(pairs.select(F.shiftright("pair", 20).alias("a"), (F.col("pair") % (1 << 20)).alias("b"), "n_docs"), "token-links")
    most = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))
    return stored(pairs.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")), "token-link-counts")


def _with_scores(aligned: DataFrame, counts: DataFrame, shared_links: int) -> DataFrame:
    """Replace the links of each text by ``n_best`` and ``count_sum``.

    The most frequent links are looked up in every task.  Rare ones, if there are more than that,
    meet their counts in a join; few of a text's links are rare.
    """
    total = counts.count()
    rare_up_to = counts.agg(F.percentile_approx("n_docs", 1 - shared_links / total, 10_000)).first()[0] if total > shared_links else 0
    pair = (F.shiftleft("a", 20) + F.col("b")).alias("pair")
    frequent = counts.where(F.col("n_docs") > rare_up_to).select(pair, "n_docs", "best").toPandas().sort_values("pair")
    table = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in frequent))

    def look_up(packed: bytes) -> tuple[np.ndarray, ...]:
        """A text's links, how often each occurs, and where it stands in the shared table (-1: nowhere)."""
        known = table.value[0]
        pairs, weights = unpack_links(packed)
        if not len(known):
            return pairs, weights, np.full(len(pairs), -1)
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        return pairs, weights, np.where(known[at] == pairs, at, -1)

    def sums(links: pa.Array) -> list[pa.Array]:
        _, n_docs, best = table.value
        rows = []
        for packed in links.to_pylist():
            _, weights, at = look_up(packed)
            weights, at = weights[at >= 0], at[at >= 0]
            rows.append((int(weights @ best[at]), int(weights @ n_docs[at])))
        return [pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], []))]

    scored = map_texts(aligned, F.col("links"), [c for c in aligned.columns if c != "links"], "n_best long, count_sum long", lambda: sums)
    if not rare_up_to:
        return scored

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pairs, weights, at = look_up(packed)
                columns = [np.full((at < 0).sum(), row), pairs[at < 0], weights[at < 0]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["_row", "pair", "weight"])

    missing = aligned.select("_row", "links").mapInArrow(rare, "_row long, pair long, weight long")
    added = missing.join(counts.select(pair, "n_docs", "best"), "pair").groupBy("_row").agg(
        F.sum(F.col("weight") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("weight") * F.col("n_docs")).alias("more_sum")
    )
    return scored.join(added, "_row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0)),
    })


def align_tokenizers(
    docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None, text_col: str = "text",
    digests: bool = False, shared_links: int = SHARED_LINKS,
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level BPE tokenizer (A, a JSON file) with those of a sentencepiece
    model (B) in every text.

    The first table is ``docs`` without its text, with

    * ``n_a``, ``n_b``, ``n_groups``: tokens of each kind and groups that cover the same bytes;
    * ``groups``: their ids as ``a1,a2|b1;a3|b2,b3``, or the SHA-256 of that with ``digests``;
    * ``n_links``: pairs of an A and a B token in one group;
    * ``n_best``: links to the partner that the A id has in most texts, ties included;
    * ``count_sum``: over all links, the number of texts that link the same two ids.

    The second table holds these numbers for each pair of ids, see :func:`link_counts`.  B puts a
    space before each text, so A reads one there too.  Special tokens' strings are plain text.  A
    text that is NULL, empty or not given back by both tokenizers has no tokens: its numbers are 0
    and ``groups`` is empty.  Columns of ``docs`` named like a result are replaced.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        ranks = byte_level_ranks(f.read())
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    ship_package(docs.sparkSession)
    results = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    keep = [c for c in docs.columns if c not in (text_col, *results)]
    aligned = map_texts(docs, F.col(text_col), keep, COLUMNS, lambda: Aligner(*shared.value, digests).align)
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "token-alignment", compression="zstd")
    counts = link_counts(aligned)
    return _with_scores(aligned, counts, shared_links).select(*keep, *results), counts
