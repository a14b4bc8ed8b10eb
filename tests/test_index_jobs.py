import numpy as np
import pytest
from pyspark.sql import functions as F

from schemefit.operators.embed import BatchModelEmbedder, EmbedderSpec
from schemefit.plans import match


def test_hash_embed_is_partition_independent(spark, sf001):
    a = {r["slug"]: r["embedding"] for r in match.hash_embed(spark, sf001).collect()}
    cur = match.curated(spark, sf001).repartition(7).orderBy(F.rand(3))
    b = {r["slug"]: r["embedding"] for r in match.hashing_embedder().embed(cur, "search_context").collect()}
    assert a == b


def test_model_embedder_runs_per_batch(spark):
    # A made-up encoder: character counts of three letters.
    def factory():
        def encode(texts):
            return np.array([[t.count("a") + 1, t.count("b"), t.count("c")] for t in texts], dtype=np.float64)
        return encode

    emb = BatchModelEmbedder(EmbedderSpec("toy", 3), factory, batch_size=2)
    df = spark.createDataFrame([(1, "aab"), (2, "   "), (3, None), (4, "cab")], "id long, t string")
    out = {r["id"]: r["embedding"] for r in emb.embed(df, "t").collect()}
    assert out[2] is None and out[3] is None
    v = np.asarray(out[1])
    assert abs(np.linalg.norm(v) - 1) < 1e-6 and v[2] == 0
