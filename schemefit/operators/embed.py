"""Embedders: turning text columns into dense float vectors on the executors.

An embedder has a ``name``, a dimension ``dim``, an input limit ``max_tokens`` (None means
unlimited) and ``normalized`` (unit-length output).  Two kinds exist:

* :class:`HashingEmbedder` -- the built-in lexical feature-hashing embedder (Weinberger et al.,
  2009, unsigned).  Lower-cased word tokens, the first ``max_tokens`` of them, are counted in
  ``dim`` buckets chosen by MD5; the count vector is divided by its L2 norm.  It needs no model
  weights, is lexical rather than semantic, and gives NULL for text without a letter or digit.
* :class:`BatchModelEmbedder` -- any pretrained sentence encoder supplied as a picklable factory
  that returns ``list[str] -> ndarray[n, dim]``.  The factory is called once per task and the
  model is applied to Arrow batches (``mapInPandas``), never row by row.

The registry table ``embedders`` (model, dim, metric, normalized, max_tokens) names the models
a deployment may use; :func:`embedder_spec` reads one entry.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemefit.functions.text import has_word, word_tokens
from schemefit.session import ship_package


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small input over the cluster before CPU-heavy per-row work.

    Adaptive execution merges small shuffle outputs into few partitions by byte size, which
    leaves cores idle when the per-row work (hashing, model inference) dominates the bytes.
    Only inputs whose estimated size is below (work partitions x advisory partition size) are
    redistributed; larger inputs already arrive in enough partitions and are not shuffled
    again.
    """
    from schemefit.session import estimated_bytes, work_partitions

    spark = df.sparkSession
    n = work_partitions(spark)
    jvm = spark.sparkContext._jvm
    advisory = jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"))
    if estimated_bytes(df) >= n * advisory:
        return df
    return df.repartition(n)


@dataclass(frozen=True)
class EmbedderSpec:
    name: str
    dim: int
    metric: str = "l2"
    normalized: bool = True
    max_tokens: int | None = None


def embedder_spec(registry: DataFrame, model: str) -> EmbedderSpec:
    """Read one registered embedder (the registry is a handful of rows)."""
    rows = (
        registry.where(F.col("model") == model)
        .select("model", "dim", "metric", "normalized", "max_tokens")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"embedder {model!r} is not registered exactly once")
    r = rows[0]
    return EmbedderSpec(r["model"], int(r["dim"]), r["metric"], bool(r["normalized"]),
                        None if r["max_tokens"] is None else int(r["max_tokens"]))


def unit_bucket_vectors(buckets, dim: int):
    """Arrow list<long> bucket ids per row -> list<float> unit count vectors (NULL when empty).

    One ``bincount`` over the whole batch: row r's bucket b lands in cell r*dim + b; the norm is
    taken in double and the result rounded to float32.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    n = len(buckets)
    lengths = pc.fill_null(pc.list_value_length(buckets), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = buckets.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
    counts = np.bincount(rows * dim + flat, minlength=n * dim).reshape(n, dim).astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", counts, counts))
    empty = lengths == 0
    norms[empty] = 1.0
    unit = (counts / norms[:, None]).astype(np.float32)
    offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(unit.reshape(-1)), mask=pa.array(empty))


class HashingEmbedder:
    """Lexical feature-hashing embedder; runs on built-in functions plus one Arrow batch step."""

    encoder = "lexical hashing"

    def __init__(self, dim: int = 384, max_tokens: int | None = 256, name: str = "lexhash-384"):
        self.name, self.dim, self.max_tokens, self.normalized = name, dim, max_tokens, True

    @classmethod
    def from_spec(cls, spec: EmbedderSpec) -> "HashingEmbedder":
        """Sized from the registry, where no input limit means all tokens; only ``lexhash-384``
        itself is defined to read 256."""
        own = cls()
        return own if spec.name == own.name else cls(spec.dim, spec.max_tokens, spec.name)

    def buckets(self, text: Column) -> Column:
        toks = word_tokens(text)
        if self.max_tokens is not None:
            toks = F.slice(toks, 1, self.max_tokens)
        return F.transform(
            toks,
            lambda w: F.pmod(F.conv(F.substring(F.md5(w), 1, 8), 16, 10).cast("long"), F.lit(self.dim)),
        )

    def embed(self, df: DataFrame, text_col: str, out_col: str = "embedding") -> DataFrame:
        """Add ``out_col``: bucket ids come from built-in functions, counting and scaling run on
        whole Arrow batches (``mapInArrow``) with no per-row Python objects."""
        import pyarrow as pa

        ship_package(df.sparkSession)
        dim = self.dim
        cols = [c for c in df.columns if c != out_col]
        with_b = spread(df).select(*cols, self.buckets(F.col(text_col)).alias("_b"))
        schema = T.StructType([f for f in df.schema.fields if f.name != out_col]
                              + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

        def run(batches):
            for rb in batches:
                vec = unit_bucket_vectors(rb.column("_b"), dim)
                arrays = [rb.column(c) for c in cols] + [vec]
                yield pa.RecordBatch.from_arrays(arrays, names=cols + [out_col])

        return with_b.mapInArrow(run, schema)


class BatchModelEmbedder:
    """A pretrained encoder applied per Arrow batch; the model loads once per task.

    ``factory`` is a picklable zero-argument callable returning ``encode(list[str]) -> ndarray``
    of shape (n, dim).  Texts without a letter or digit are not sent to the model and get NULL.
    """

    encoder = "pretrained model"

    def __init__(self, spec: EmbedderSpec, factory: Callable[[], Callable[[list[str]], np.ndarray]],
                 batch_size: int = 256):
        self.spec, self.factory, self.batch_size = spec, factory, batch_size
        self.name, self.dim, self.max_tokens, self.normalized = spec.name, spec.dim, spec.max_tokens, spec.normalized

    def embed(self, df: DataFrame, text_col: str, out_col: str = "embedding") -> DataFrame:
        ship_package(df.sparkSession)
        factory, dim, bs, normalized = self.factory, self.dim, self.batch_size, self.normalized
        marked = spread(df).withColumn("_embeddable", F.coalesce(has_word(text_col), F.lit(False)))
        schema = T.StructType(
            [f for f in marked.schema.fields if f.name != "_embeddable"]
            + [T.StructField(out_col, T.ArrayType(T.FloatType()))]
        )

        def run(batches):
            encode = factory()
            for pdf in batches:
                vecs = [None] * len(pdf)
                idx = np.flatnonzero(pdf["_embeddable"].to_numpy(dtype=bool))
                for s in range(0, len(idx), bs):
                    part = idx[s:s + bs]
                    m = np.asarray(encode([pdf[text_col].iat[i] for i in part]), dtype=np.float64)
                    if m.shape != (len(part), dim) or not np.isfinite(m).all():
                        raise ValueError(f"embedder {self.name} returned shape {m.shape} or non-finite values")
                    if normalized:
                        m = m / np.linalg.norm(m, axis=1, keepdims=True)
                    for j, i in enumerate(part):
                        vecs[i] = m[j].astype(np.float32)
                out = pdf.drop(columns=["_embeddable"])
                out[out_col] = pd.Series(vecs, dtype=object, index=pdf.index)
                yield out

        return marked.mapInPandas(run, schema)


def embedder_for(spec: EmbedderSpec, factory=None):
    """The embedder to run for a registered model.

    With a ``factory`` the pretrained model is used.  Without one, the lexical hashing
    embedder sized from the registry entry (dimension, input limit) stands in, so the index,
    search and report jobs run end to end where no model weights are installed.
    """
    if factory is not None:
        return BatchModelEmbedder(spec, factory)
    return HashingEmbedder.from_spec(spec)
