"""A text encoder learned from a table of texts by factorizing which words occur together.

Texts become rows of word weights (term frequency times inverse document frequency).  Subspace
iteration finds the directions along which these rows differ most: every step is one pass over the
rows, in which tasks add up a matrix of fixed size.  Scaling all directions to equal spread keeps
frequent themes from hiding what tells two texts apart.  What is learned is one vector per word; a
text's vector is the weighted sum of its words' vectors, centred and of unit length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemefit.functions.text import word_tokens
from schemefit.operators.embed import spread
from schemefit.session import cut_lineage, ship_package

DIM = 384
#: The encoder knows this many words at most, the most widespread ones: 60 MB of vectors.
MAX_WORDS = 20_000
PASSES = 3
#: Directions with less than this share of the widest one's spread are not stretched further.
MIN_SPREAD = 1e-3
#: Matrix rows that travel together when tasks add up their parts.
BLOCK = 512


def _summed(rows: DataFrame, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None], shape: tuple[int, int]) -> np.ndarray:
    """The matrix that ``add`` builds up from all rows (``ids``, ``weights``), added up over all tasks."""

    def part(batches):
        total = np.zeros(shape)
        for batch in batches:
            for ids, weights in zip(batch.column(0), batch.column(1)):
                add(total, ids.values.to_numpy(), weights.values.to_numpy())
        blocks = range(0, shape[0], BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([total[b : b + BLOCK].tobytes() for b in blocks])], names=["block", "part"])

    def merge(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(packed.as_buffer())
                totals[block] = totals[block] + values if block in totals else values
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=["block", "part"])

    schema = "block int, part binary"
    parts = rows.select("ids", "weights").mapInArrow(part, schema).repartition("block").mapInArrow(merge, schema).collect()
    return np.concatenate([np.frombuffer(r.part) for r in sorted(parts)]).reshape(shape) if parts else np.zeros(shape)


def _weights(words: list[str], known: dict[str, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The known words of a text, in order of their numbers, and their weights, of unit length."""
    counts = sorted((known[w], n) for w, n in Counter(words).items() if w in known)
    ids = np.array([i for i, _ in counts], np.int64)
    weights = np.array([1 + math.log(n) for _, n in counts]) * idf[ids]
    return ids, weights / np.sqrt((weights**2).sum()) if len(ids) else weights


@dataclass
class TrainedEncoder:
    """Word vectors and what a text without words would get (``centre``).  Used like the other embedders."""

    words: list[str]
    idf: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    name: str = "trained"
    max_tokens: int | None = None
    normalized: bool = True
    encoder: str = "trained on the catalog"

    @property
    def dim(self) -> int:
        return len(self.centre)

    def embed(self, df: DataFrame, text_col: str, out_col: str = "embedding") -> DataFrame:
        """Add ``out_col``; NULL for a NULL text and for one without any known word."""
        ship_package(df.sparkSession)
        shared = df.sparkSession.sparkContext.broadcast((self.words, self.idf, self.vectors, self.centre))
        columns = [c for c in df.columns if c != out_col]
        schema = T.StructType([f for f in df.schema if f.name != out_col] + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

        def run(batches):
            words, idf, vectors, centre = shared.value
            known = {word: i for i, word in enumerate(words)}
            for batch in batches:
                out = []
                for tokens in batch.column(len(columns)).to_pylist():
                    ids, weights = _weights(tokens or [], known, idf)
                    # Row by row, so that equal texts get equal vectors wherever they are.
                    vector = (weights[:, None] * vectors[ids]).sum(0) - centre
                    length = np.sqrt((vector**2).sum())
                    out.append((vector / length).astype(np.float32) if len(ids) and length else None)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.list_(pa.float32()))], names=schema.names)

        return spread(df).select(*columns, word_tokens(text_col).alias("_tokens")).mapInArrow(run, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per word, and one without a word for the centre."""
        rows = [(None, 0.0, self.centre.tolist()), *zip(self.words, self.idf.tolist(), self.vectors.tolist())]
        spark.createDataFrame(rows, "word string, idf double, vector array<double>").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, name: str = "trained") -> TrainedEncoder:
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: (r.word is not None, r.word))
        centre, words = np.array(rows[0].vector), rows[1:]
        return cls([r.word for r in words], np.array([r.idf for r in words]), np.array([r.vector for r in words]).reshape(len(words), len(centre)), centre, name)


def train_encoder(texts: DataFrame, text_col: str, dim: int = DIM, max_words: int = MAX_WORDS, name: str = "trained") -> TrainedEncoder:
    """Learn an encoder from all ``texts``.  Words beyond ``max_words`` stay unknown to it."""
    spark = texts.sparkSession
    ship_package(spark)
    tokens = cut_lineage(texts.select(word_tokens(text_col).alias("tokens")).where(F.size("tokens") > 0))
    found = tokens.select(F.explode(F.array_distinct("tokens")).alias("word")).groupBy("word").count()
    common = sorted(found.orderBy(F.desc("count"), "word").limit(max_words).collect())
    words, n_texts = [r[0] for r in common], tokens.count()
    idf = np.log1p(n_texts / np.array([r[1] for r in common], float))
    shared = spark.sparkContext.broadcast((words, idf))

    def weigh(batches):
        words, idf = shared.value
        known = {word: i for i, word in enumerate(words)}
        for batch in batches:
            ids, weights = zip(*(_weights(t, known, idf) for t in batch.column(0).to_pylist())) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int64())), pa.array(weights, pa.list_(pa.float64()))], names=["ids", "weights"])

    rows = cut_lineage(tokens.mapInArrow(weigh, "ids array<long>, weights array<double>"))
    basis = np.random.default_rng(0).normal(size=(len(words), dim))
    for _ in range(PASSES):
        current = spark.sparkContext.broadcast(basis)

        def spread_out(total, ids, weights, current=current):
            total[ids] += np.outer(weights, weights @ current.value[ids])

        basis = np.linalg.qr(_summed(rows, spread_out, (len(words), dim)))[0]
        basis = np.pad(basis, ((0, 0), (0, dim - basis.shape[1])))
    current = spark.sparkContext.broadcast(basis)

    def moments(total, ids, weights):
        point = weights @ current.value[ids]
        total[0] += point
        total[1:] += np.outer(point, point)

    sums = _summed(rows, moments, (dim + 1, dim)) / max(n_texts, 1)
    spreads, turn = np.linalg.eigh(sums[1:] - np.outer(sums[0], sums[0]))
    spreads = np.sqrt(np.maximum(spreads, 0))
    stretch = turn / (spreads + MIN_SPREAD * spreads.max() + 1e-12)
    return TrainedEncoder(words, idf, basis @ stretch, sums[0] @ stretch, name)
