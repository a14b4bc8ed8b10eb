"""k-means clustering of vectors to a verified fixed point.

Spark ML's ``KMeans`` (k-means|| initialisation, distributed Lloyd iterations) does the heavy
work.  A short refinement loop then re-assigns every point to its nearest centroid in double
precision (an Arrow-batched kernel with the k centroids broadcast -- k x dim values, bounded
by the parameters), recomputes each centroid as the mean of its members with Spark ML's
``Summarizer`` (map-side partial sums, one buffer per task and cluster), reseeds empty clusters
with the points farthest from their centroid, and stops when no assignment changes.  The
result is a fixed point: every cluster has a member (given at least k distinct points), each
point's own centroid is its nearest, and ``distance`` is the squared L2 distance to it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schemefit.session import cut_lineage, ship_package

_ASSIGN_TYPE = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())])


def _assign_udf(centers_bc, keep_tol: float = 1e-12):
    @F.pandas_udf(_ASSIGN_TYPE)
    def assign(vecs: pd.Series, prev: pd.Series) -> pd.DataFrame:
        c = centers_bc.value
        if len(vecs) == 0:
            return pd.DataFrame({"cluster": pd.Series([], dtype="int32"), "distance": pd.Series([], dtype="float64")})
        x = np.stack([np.asarray(v, dtype=np.float32) for v in vecs.to_numpy()]).astype(np.float64)
        cc = np.einsum("ij,ij->i", c, c)
        approx = np.einsum("ij,ij->i", x, x)[:, None] + cc[None, :] - 2.0 * (x @ c.T)
        best = approx.argmin(axis=1)
        def exact(i, j):
            return float(np.cumsum((x[i] - c[j]) ** 2)[-1])

        out_c = np.empty(len(x), dtype=np.int32)
        out_d = np.empty(len(x), dtype=np.float64)
        p = prev.to_numpy()
        for i in range(len(x)):
            j = int(best[i])
            dj = exact(i, j)
            if p[i] is not None and not pd.isna(p[i]) and int(p[i]) != j and int(p[i]) < len(c):
                dp = exact(i, int(p[i]))
                if dp <= dj + keep_tol * max(1.0, dj):
                    j, dj = int(p[i]), dp
            out_c[i], out_d[i] = j, dj
        return pd.DataFrame({"cluster": out_c, "distance": out_d})

    return assign


def kmeans_fixed_point(points: DataFrame, key: str, k: int, vector: str = "embedding", seed: int = 7,
                       ml_iterations: int = 10) -> DataFrame:
    """Cluster one vector per ``key`` into ``k`` clusters: (key, cluster, distance).

    Rounds go on until no vector changes its cluster.  The total distance falls with every round;
    should it stop falling before that, the job fails instead of returning an unfinished result.
    """
    spark = points.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    pts = cut_lineage(points.select(key, F.col(vector).alias("_x")).withColumn("_mlv", array_to_vector("_x")))
    model = KMeans(k=k, seed=seed, maxIter=ml_iterations, tol=0.0, featuresCol="_mlv").fit(pts)
    centers = np.array(model.clusterCenters(), dtype=np.float64)
    if centers.shape[0] < k:
        extra = np.repeat(centers[:1], k - centers.shape[0], axis=0)
        centers = np.vstack([centers, extra])
    current = pts.withColumn("_prev", F.lit(None).cast("int"))
    assigned = None
    lowest, stalled = float("inf"), 0
    while True:
        bc = sc.broadcast(centers)
        nxt = cut_lineage(
            current.withColumn("_a", _assign_udf(bc)(F.col("_x"), F.col("_prev")))
            .select(key, "_x", "_mlv", "_prev", F.col("_a.cluster").alias("cluster"), F.col("_a.distance").alias("distance"))
        )
        changed = nxt.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("cluster"))).limit(1).count()
        stats = nxt.groupBy("cluster").agg(Summarizer.mean(F.col("_mlv")).alias("_mean"), F.count(F.lit(1)).alias("_n"))
        means = {r["cluster"]: r["_mean"].toArray() for r in stats.collect()}
        new_centers = centers.copy()
        for j, m in means.items():
            new_centers[j] = m
        empty = [j for j in range(k) if j not in means]
        if empty:
            far = nxt.where(F.col("distance") > 0).orderBy(F.col("distance").desc(), F.col(key)).limit(len(empty)).collect()
            for j, row in zip(empty, far):
                new_centers[j] = np.asarray(row["_x"], dtype=np.float32).astype(np.float64)
            if far:
                changed = 1
        assigned = nxt
        if changed == 0:
            break
        total = nxt.agg(F.sum("distance")).first()[0] or 0.0
        stalled = 0 if total < lowest else stalled + 1
        lowest = min(lowest, total)
        if stalled > 3:
            raise RuntimeError(f"clusters still change at a total distance of {total}, which no longer falls")
        centers = new_centers
        current = nxt.select(key, "_x", "_mlv", F.col("cluster").alias("_prev"))
    return assigned.select(key, "cluster", "distance")
