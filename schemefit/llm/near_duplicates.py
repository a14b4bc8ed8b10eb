"""Near-duplicate documents: MinHash bands propose pairs, Bayesian bounds prune them, full sets confirm.

Documents with equal shingle sets form a class and only its first document is compared.  Pairs of
classes that share a band are compared signature batch by signature batch and dropped as soon as
a similarity at the threshold has become improbable.  Full shingle sets decide about the rest.
What is wanted are groups, so two documents already known to be in one group are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemefit.llm.batches import map_texts
from schemefit.llm.components import connected_components
from schemefit.llm.membership import rows_listed
from schemefit.llm.storage import stored
from schemefit.llm.words import SPACED, find_words, mix, text_slices
from schemefit.session import ship_package

SHINGLE_WORDS = 5
MIN_PERCENT = 75

#: 24 bands of 4 hashes: a pair at the threshold shares none once in 9,000 times.
BANDS, BAND_ROWS = 24, 4
SIGNATURE = 384
#: The hashes that make bands are kept with 16 bits each, the others with 8: a chance match of those
#: only lets a pair through to the next check, and signatures are most of what is shuffled.
BAND_BYTES = 2 * BANDS * BAND_ROWS
SIGNATURE_BYTES = BAND_BYTES + SIGNATURE - BANDS * BAND_ROWS
#: Signature hashes compared before each decision to go on.
BATCH = 32
#: Probability with which a pair at the threshold may be pruned at one decision.
MISS = 1e-4
#: Buckets are compared in blocks of about this many members.
BLOCK = 1024

_RNG = np.random.default_rng(20240607)
_FACTORS = _RNG.integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RNG.integers(0, 1 << 63, SIGNATURE, dtype=np.uint64)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty without words."""
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, SPACED)
        shingles, first = words.windows(words.hashes(), SHINGLE_WORDS)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(shingles[a:b])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, 16 bits of the smallest value over the set."""
    out = np.full(SIGNATURE, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(out, (shingles[at : at + 1024] * _FACTORS[:, None] + _OFFSETS[:, None]).min(1), out=out)
    return (mix(out) & np.uint64(0xFFFF)).astype(np.uint16)


def _summaries(texts: pa.Array) -> list[pa.Array]:
    """Set size, set digest, band keys and signature of each text."""
    sizes, digests, bands, signatures = [], [], [], []
    for shingles in _shingle_sets(texts):
        sizes.append(len(shingles))
        low = int(np.bitwise_xor.reduce(mix(shingles))) if len(shingles) else 0
        high = int(np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))))
        digests.append(low.to_bytes(8, "little") + high.to_bytes(8, "little"))
        if len(shingles):
            signature = _signature(shingles)
            bands.append(signature[: BANDS * BAND_ROWS].view(np.int64))  # four hashes make one key
            signatures.append(_pack(signature))
        else:
            bands.append([])
            signatures.append(b"")
    return [
        pa.array(sizes, pa.int64()),
        pa.array(digests, pa.binary()),
        pa.array(bands, pa.list_(pa.int64())),
        pa.array(signatures, pa.binary()),
    ]


def least_matches(threshold: float = MIN_PERCENT / 100, miss: float = MISS) -> list[int]:
    """For each batch, the fewest matches so far with which a pair is worth pursuing.

    With a uniform prior, the probability that a pair's similarity reaches the threshold after m
    matches in n hashes is the binomial probability of at most m successes in n + 1 trials.
    """
    bounds = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def _pack(signature: np.ndarray) -> bytes:
    """A signature in ``SIGNATURE_BYTES`` bytes."""
    return signature[: BANDS * BAND_ROWS].tobytes() + signature[BANDS * BAND_ROWS :].astype(np.uint8).tobytes()


def _unpack(packed: list[bytes]) -> np.ndarray:
    """Packed signatures as rows of 16-bit numbers."""
    rows = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, SIGNATURE_BYTES)
    wide = np.ascontiguousarray(rows[:, :BAND_BYTES]).view(np.uint16)
    return np.concatenate([wide, rows[:, BAND_BYTES:]], axis=1)


def _compare(signatures: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, bounds: list[int]):
    """The pairs that survive all batches, with their number of matching hashes."""
    low, high = np.minimum(sizes[i], sizes[j]), np.maximum(sizes[i], sizes[j])
    fits = 100 * low >= MIN_PERCENT * high
    i, j = i[fits], j[fits]
    matches = np.zeros(len(i), np.int64)
    for k, least in enumerate(bounds):
        batch = slice(k * BATCH, (k + 1) * BATCH)
        matches += (signatures[i, batch] == signatures[j, batch]).sum(1)
        on = matches >= least
        i, j, matches = i[on], j[on], matches[on]
    return i, j, matches


def _bucket_pairs(every: bool):
    """Pairs of documents from rows (bucket, band, side, doc, size, component, signature) sorted by bucket.

    All pairs of a bucket's members from different components are compared, side 0 with side 1 or,
    within a block, all with all.  With ``every`` all survivors come back; else only the best
    partner of each member and the best one before it, which is enough to join most groups.
    A pair that shares several bands is reported by the first of them.
    """
    bounds = least_matches()

    def pairs_of(bucket, band, side, doc, size, component, signatures) -> tuple[np.ndarray, np.ndarray]:
        n = len(doc)
        run_end = np.searchsorted(bucket, bucket, side="right")
        found_i, found_j, found_m = [], [], []
        at, step = np.arange(n), 1
        while len(at := at[at + step < run_end[at]]):
            j = at + step
            apart = (component[at] != component[j]) & ((side[at] != side[j]) | (side[at] == -1))
            i, j, m = _compare(signatures, size, at[apart], j[apart], bounds)
            found_i.append(i), found_j.append(j), found_m.append(m)
            step += 1
        if not found_i:
            return doc[:0], doc[:0]
        i, j, m = map(np.concatenate, (found_i, found_j, found_m))
        if every:
            keys = np.ascontiguousarray(signatures[:, : BANDS * BAND_ROWS]).view(np.int64)
            new = (keys[i] == keys[j]).argmax(1) == band[i]
            i, j = i[new], j[new]
        else:
            order = np.argsort(m, kind="stable")
            best, before = np.full(n, -1), np.full(n, -1)
            best[i[order]] = j[order]
            before[j[order]] = i[order]
            i = np.concatenate([np.flatnonzero(best >= 0), np.flatnonzero(before >= 0)])
            j = np.concatenate([best[best >= 0], before[before >= 0]])
        pairs = np.unique(np.stack([np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j])]), axis=1)
        return pairs[0], pairs[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: pa.Table) -> pa.RecordBatch:
            columns = [rows.column(i).to_numpy() for i in range(6)]
            signatures = _unpack(rows.column(6).to_pylist())
            a, b = pairs_of(*columns, signatures)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        rest: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = rows.column(0).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            if whole:
                yield flush(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None and len(rest):
            yield flush(rest)

    return run


def _proposals(members: DataFrame, buckets: DataFrame, every: bool) -> DataFrame:
    """Pairs (a, b) of similar signatures and different components, from all buckets.

    ``buckets`` has (band, bucket, blocks, doc).  A bucket of several blocks is compared within each
    block first; with ``every``, each pair of blocks meets too, in a task of its own.
    """
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    blocks = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")) if every else F.array(own)
    )
    dealt = (
        buckets.withColumn("own", own)
        .withColumn("other", F.explode(blocks))
        .select(
            F.xxhash64("band", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
            F.when(F.col("own") == F.col("other"), -1).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
            "band",
            "doc",
        )
    )
    rows = dealt.join(members, "doc").select("bucket", "band", "side", "doc", "size", "component", "signature")
    ship_package(members.sparkSession)
    return (
        rows.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_bucket_pairs(every), "a long, b long")
        .distinct()
    )


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def overlap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= MIN_PERCENT * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = (
        pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")
    )
    return with_sets.mapInArrow(overlap, "a long, b long")


def _pack_sets(texts: pa.Array) -> list[pa.Array]:
    return [pa.array([s.tobytes() for s in _shingle_sets(texts)], pa.binary())]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``n_shingles``, ``component_id``, ``kept``) for each document.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a document's set is
    its distinct five-word shingles, or its whole word sequence if shorter.  Documents are linked
    from 75 % overlap of their sets on; ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks the document that has it.  Without words (or with a NULL text) a document
    is linked with nothing.  Rows without an id are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    summaries = stored(
        map_texts(texts, F.col("text"), ["doc"], "size long, digest binary, bands array<long>, signature binary", lambda: _summaries),
        "near-duplicate-summaries",
    )
    classes = summaries.where(F.col("size") > 0).groupBy("size", "digest").agg(F.min("doc").alias("first"))
    classes = stored(classes, "near-duplicate-classes")
    members = summaries.join(classes.select(F.col("first").alias("doc")), "doc", "left_semi")

    keys = members.select(F.posexplode("bands").alias("band", "bucket"), "doc")
    shared = keys.groupBy("band", "bucket").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    blocks = F.ceil(F.col("n") / BLOCK).alias("blocks")
    buckets = stored(keys.join(shared.select("band", "bucket", blocks), ["band", "bucket"]), "near-duplicate-buckets")
    near = buckets.select("doc").distinct()
    signatures = stored(members.select("doc", "size", "signature").join(near, "doc"), "near-duplicate-members")

    pairs = stored(_proposals(signatures.withColumn("component", F.col("doc")), buckets, every=False), "near-duplicate-pairs")
    # Members of buckets with several blocks may meet their only partner in another block later.
    split = buckets.where(F.col("blocks") > 1).select("doc")
    needed = stored(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).union(split).distinct(), "near-duplicate-needed")
    sets = stored(map_texts(rows_listed(texts, needed, "doc"), F.col("text"), ["doc"], "shingles binary", lambda: _pack_sets), "near-duplicate-sets")
    links = stored(_confirm(pairs, sets), "near-duplicate-links")
    joined = connected_components(links)

    known = signatures.join(joined.withColumnRenamed("node", "doc"), "doc", "left").withColumn(
        "component", F.coalesce("component", "doc")
    )
    # Buckets whose members are all in one group by now have nothing left to say.
    spans = buckets.join(known.select("doc", "component"), "doc").groupBy("band", "bucket")
    open_buckets = spans.agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = buckets.join(open_buckets.select("band", "bucket"), ["band", "bucket"], "left_semi")
    left_over = _proposals(known, unsettled, every=True).join(pairs, ["a", "b"], "left_anti")
    more = stored(_confirm(left_over, sets), "near-duplicate-links")
    final = connected_components(links.union(more))

    groups = classes.join(final.select(F.col("node").alias("first"), "component"), "first", "left").select(
        "size", "digest", F.coalesce("component", "first").alias("component")
    )
    return (
        summaries.select("doc", "size", "digest")
        .join(groups, ["size", "digest"], "left")
        .select(
            F.col("doc").alias(id_col),
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc").alias("component_id"),
            (F.coalesce("component", "doc") == F.col("doc")).alias("kept"),
        )
    )


def grouped_rows(rows: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``key``, id, ``n_shingles``, ``group``) for each row; ``key`` is unique, ids may repeat or be missing."""
    groups = near_duplicate_groups(rows, key, text_col).select(key, "n_shingles", F.col("component_id").alias("group"))
    return stored(groups.join(rows.select(key, id_col), key), "near-duplicate-rows")


def first_rows(groups: DataFrame, key: str, id_col: str = "doc_id") -> DataFrame:
    """(``group``, ``first_key``, ``first_id``): the row to keep of each group, one with the smallest id."""
    first = F.min(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(key).alias("key")))
    return groups.groupBy("group").agg(first.alias("first")).select(
        "group", F.col("first.key").alias("first_key"), F.col("first.id").alias("first_id")
    )
