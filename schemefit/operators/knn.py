"""Exact k-nearest-neighbour search by squared L2 distance.

Distance is the sum of (q_i - v_i)^2 with float elements widened to double and summed left to
right in double, with no square root.  Ties at equal distance go to the smaller item key
(binary order); no padding when fewer than k items exist.

Plan (:func:`knn_join`): both sides are split into blocks by a hash of their key; each
(query block, item block) pair meets in one ``cogroup`` task, where a NumPy kernel shortlists
candidates in single precision with a proven error bound, re-scores the shortlist exactly with a
left-to-right sum, and keeps the block-local top k.  A per-query merge
of at most k rows per item block gives the answer.  Q x N distances are computed but never
shuffled; only Q*k*item_blocks candidates are.  Block counts come from the row counts, so a
small catalog becomes one item block replicated to every query block, and a large one is cut
into pieces that fit in a task's memory.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemefit.functions.vectors import squared_l2
from schemefit.session import cut_lineage, ship_package

# Python task memory does not spill: a query chunk's scores are QUERY_CHUNK x block items floats
# (256 x 44,000 x 4 B = 45 MB at the default 64 MB item blocks of 384-d vectors).
QUERY_CHUNK = 256
#: Candidates whose exact distances are computed at a time.
EXACT_ROWS = 8192


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float32) for v in series.to_numpy()]).astype(np.float64)


def arrow_matrix(col) -> np.ndarray:
    """A list<float> Arrow column of equal-length, NULL-free vectors as an (n, d) matrix of the same type."""
    arr = col.combine_chunks() if hasattr(col, "combine_chunks") else col
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    return arr.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def exact_sq_l2(q: np.ndarray, row: np.ndarray, x: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Distances of the pairs (``q[row]``, ``x[item]``), summed left to right in double."""
    parts = [np.zeros(0)]
    for s in range(0, len(row), EXACT_ROWS):
        difference = x[item[s:s + EXACT_ROWS]].astype(np.float64) - q[row[s:s + EXACT_ROWS]]
        parts.append(np.cumsum(difference * difference, axis=1)[:, -1])
    return np.concatenate(parts)


def _key_ranks(keys: np.ndarray) -> np.ndarray:
    """Rank of each key in binary (code point) order, for integer tie-breaks."""
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.arange(len(keys))
    return ranks


class ItemScores:
    """Scores q.x - |x|^2 / 2 of one block's items, highest for the nearest: one matrix product, in single precision.

    ``width`` is the item count rounded up to whole groups; the items that fill it up score minus infinity.
    """

    def __init__(self, q: np.ndarray, x: np.ndarray, width: int):
        n, dim = x.shape
        xx, qq = (np.einsum("ij,ij->i", m, m, dtype=np.float64) for m in (x, q))
        self.kind = np.float32 if max(xx.max(), qq.max()) < 1e30 else np.float64  # squares must not overflow
        self.items = np.zeros((dim + 1, width), self.kind)
        self.items[:dim, :n] = x.T
        self.items[dim] = -np.inf
        self.items[dim, :n] = -xx / 2
        #: No score is further from the true one than this, by query: the rounding of dim + 1 products and their sum.
        self.error = (dim + 8) * np.finfo(self.kind).eps * (np.sqrt(qq * xx.max()) + xx.max()) + 1e-30

    def of(self, q: np.ndarray) -> np.ndarray:
        return np.column_stack([q, np.ones(len(q))]).astype(self.kind) @ self.items


def block_top_k(qkeys, q: np.ndarray, ikeys, x: np.ndarray, k: int, exclude_self: bool = False, ruled_out=None,
                decimals: int | None = None):
    """Exact top-k items for every query row: arrays (query_keys, item_keys, distances).

    Items are scored in single precision and dealt into groups.  The k-th highest of the groups' best scores is
    one that k items reach, so only items that reach it too, within the rounding error, can be among the k nearest.
    Their distances are computed exactly, with a left-to-right sum.  Ties go to the smaller item key.
    ``ruled_out`` takes a range of query rows and says which items they may not get.  Distances are first rounded to
    ``decimals``, at most 9, if given.
    """
    qkeys = np.asarray(qkeys, dtype=object)
    ikeys = np.asarray(ikeys, dtype=object)
    n, kk = x.shape[0], min(k, x.shape[0])
    out_q, out_i, out_d = [np.array([], dtype=object)], [np.array([], dtype=object)], [np.array([], dtype=np.float64)]
    if kk == 0 or q.shape[0] == 0:
        return out_q[0], out_i[0], out_d[0]
    krank = _key_ranks(ikeys)
    position = {key: i for i, key in enumerate(ikeys)} if exclude_self else {}
    groups = min(n, max(256, 8 * kk))
    width = math.ceil(n / groups) * groups
    block = ItemScores(q, x, width)
    for s in range(0, q.shape[0], QUERY_CHUNK):
        qc, qk = q[s:s + QUERY_CHUNK], qkeys[s:s + QUERY_CHUNK]
        scores = block.of(qc)
        for r, key in enumerate(qk if exclude_self else ()):
            if key in position:
                scores[r, position[key]] = -np.inf
        if ruled_out is not None:
            np.copyto(scores[:, :n], -np.inf, where=ruled_out(slice(s, s + len(qc))))
        best = scores.reshape(len(qc), -1, groups).max(axis=1)
        reached = np.partition(best, groups - kk, axis=1)[:, groups - kk]
        least = np.maximum(reached - 2 * block.error[s:s + QUERY_CHUNK] - 1e-9, np.finfo(block.kind).min).astype(block.kind)
        row, item = np.divmod(np.flatnonzero(scores >= least[:, None]), width)
        distance = exact_sq_l2(qc, row, x, item)
        if decimals is not None:
            distance = np.round(distance, decimals)
        order = np.lexsort((krank[item], distance, row))
        ordered = row[order]
        top = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < kk]
        out_q.append(qk[row[top]])
        out_i.append(ikeys[item[top]])
        out_d.append(distance[top])
    return np.concatenate(out_q), np.concatenate(out_i), np.concatenate(out_d)


def fact_arrays(table, names, codes: dict[str, int]) -> dict[str, np.ndarray]:
    """Columns by name: numbers as doubles with NaN for NULL; texts as whole numbers, which ``codes`` collects,
    equal for equal texts and 0 for NULL and ''."""
    import pyarrow as pa
    import pyarrow.compute as pc

    arrays = {}
    for name in names:
        column = table.column(f"_f_{name}").combine_chunks()
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            texts = pc.fill_null(column, "").dictionary_encode()
            numbers = np.array([codes.setdefault(t, len(codes)) for t in texts.dictionary.to_pylist()], np.int32)
            arrays[name] = numbers[texts.indices.to_numpy()]
        else:
            arrays[name] = column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    return arrays


def arrow_top_k(qtable, xtable, k: int, exclude_self: bool, qtype, itype, ruled_out=None, query_facts=(), item_facts=(),
                decimals: int | None = None):
    """Cogroup kernel on Arrow tables (_qk, _v) and (_ik, _v) -> table (_qk, _ik, distance)."""
    import pyarrow as pa

    qkeys = qtable.column("_qk").to_numpy(zero_copy_only=False)
    ikeys = xtable.column("_ik").to_numpy(zero_copy_only=False)
    excluded = None
    if ruled_out is not None:
        codes = {"": 0}
        people, things = fact_arrays(qtable, query_facts, codes), fact_arrays(xtable, item_facts, codes)
        excluded = lambda rows: ruled_out({name: values[rows] for name, values in people.items()}, things)
    qk, ik, d = block_top_k(qkeys, arrow_matrix(qtable.column("_v")), ikeys, arrow_matrix(xtable.column("_v")),
                            k, exclude_self, excluded, decimals)
    return pa.table({"_qk": pa.array(list(qk), type=qtype), "_ik": pa.array(list(ik), type=itype),
                     "distance": pa.array(d, type=pa.float64())})


def _block_counts(n_queries: int, n_items: int, dim: int, parallelism: int,
                  max_block_bytes: int) -> tuple[int, int]:
    item_blocks = max(1, math.ceil(n_items * dim * 4 / max_block_bytes))
    query_blocks = max(1, math.ceil(n_queries * dim * 4 / max_block_bytes))
    # Enough block pairs to keep every core busy twice over.
    while query_blocks * item_blocks < 2 * parallelism and query_blocks < max(1, n_queries):
        query_blocks += 1
    return query_blocks, item_blocks


def knn_join(queries: DataFrame, items: DataFrame, k: int, query_key: str, item_key: str,
             vector: str = "embedding", exclude_self: bool = False,
             max_block_bytes: int = 64 << 20, dim: int | None = None,
             items_stored: bool = False, queries_stored: bool = False, ruled_out=None,
             query_facts: tuple[str, ...] = (), item_facts: tuple[str, ...] = (), decimals: int | None = None) -> DataFrame:
    """Exact k nearest items for every query: (query_key, rank, item_key, distance).

    ``queries`` and ``items`` hold one valid vector per key (see ``valid_for_model``).  With
    ``exclude_self`` a query never lists the item with its own key (self-joins).  ``dim``, when
    known, saves a look at the data for block sizing.  ``items_stored`` / ``queries_stored`` say a side is
    already materialized (a fixed index, or an input the caller reuses) and need not be stored
    again.

    ``ruled_out`` bars items from queries: it gets the columns ``query_facts`` and ``item_facts`` as arrays
    by name (see :func:`fact_arrays`) and returns a matrix of booleans, queries by items.  The search
    goes on past barred items.  ``decimals`` rounds distances before they are ranked.
    """
    spark = queries.sparkSession
    ship_package(spark)
    # Both inputs are stored once: block sizing needs their row counts, and upstream work
    # (de-duplication, embedding) must not run again for the join itself.
    q = queries.select(F.col(query_key).alias("_qk"), F.col(vector).alias("_v"),
                       *[F.col(f).alias(f"_f_{f}") for f in query_facts])
    if not queries_stored:
        q = cut_lineage(q)
    x = items.select(F.col(item_key).alias("_ik"), F.col(vector).alias("_v"), *[F.col(f).alias(f"_f_{f}") for f in item_facts])
    if not items_stored:
        x = cut_lineage(x)
    n_q, n_x = q.count(), x.count()
    if n_q == 0 or n_x == 0:
        qt = queries.schema[query_key].dataType
        it = items.schema[item_key].dataType
        schema = T.StructType([T.StructField(query_key, qt), T.StructField("rank", T.LongType()),
                               T.StructField(item_key, it), T.StructField("distance", T.DoubleType())])
        return spark.createDataFrame([], schema)
    if dim is None:
        dim = len(x.select("_v").first()[0])
    parallelism = spark.sparkContext.defaultParallelism
    qb, ib = _block_counts(n_q, n_x, dim, parallelism, max_block_bytes)

    # Block ids are ints on both sides: the cogroup keys must have identical types to meet.
    qrep = q.withColumn("_qb", F.pmod(F.xxhash64("_qk"), F.lit(qb)).cast("int")).withColumn(
        "_ib", F.explode(F.sequence(F.lit(0), F.lit(ib - 1)))
    )
    xrep = x.withColumn("_ib", F.pmod(F.xxhash64("_ik"), F.lit(ib)).cast("int")).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))
    )
    qt = queries.schema[query_key].dataType
    it = items.schema[item_key].dataType
    out_schema = T.StructType([T.StructField("_qk", qt), T.StructField("_ik", it),
                               T.StructField("distance", T.DoubleType())])

    from pyspark.sql.pandas.types import to_arrow_type

    qa, ia = to_arrow_type(qt), to_arrow_type(it)

    def pair(qtable, xtable):
        return arrow_top_k(qtable, xtable, k, exclude_self, qa, ia, ruled_out, query_facts, item_facts, decimals)

    cands = (
        qrep.groupBy("_qb", "_ib")
        .cogroup(xrep.groupBy("_qb", "_ib"))
        .applyInArrow(pair, out_schema)
    )
    w = Window.partitionBy("_qk").orderBy("distance", "_ik")
    return (
        cands.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select(F.col("_qk").alias(query_key), "rank", F.col("_ik").alias(item_key), "distance")
    )


def knn_search(items: DataFrame, query_vector, k: int, item_key: str, vector: str = "embedding") -> DataFrame:
    """Exact top-k items for one query vector, nearest first: (rank, item_key, distance).

    The single query vector is a literal in the plan; each task keeps its partition's top k
    and only those rows are merged (``TakeOrderedAndProject``).
    """
    qv = F.array(*[F.lit(float(v)).cast("float") for v in query_vector])
    scored = items.select(item_key, squared_l2(vector, qv).alias("distance"))
    top = scored.orderBy("distance", item_key).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy("distance", item_key)).cast("long").alias("rank"),
        item_key,
        "distance",
    )
