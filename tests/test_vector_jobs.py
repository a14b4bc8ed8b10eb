import numpy as np
import pytest

from schemefit.operators import knn
from schemefit.plans import vectors as plan
from tests.oracle import assert_same_rows

CASES = [
    (plan.validate_vectors, plan.VALIDATE_VECTORS_SQL),
    (plan.vector_dimension, plan.VECTOR_DIMENSION_SQL),
    (plan.count_index, plan.COUNT_INDEX_SQL),
    (plan.vectors_missing, plan.VECTORS_MISSING_SQL),
    (plan.stale_vectors, plan.STALE_VECTORS_SQL),
    (plan.l2_distance, plan.L2_DISTANCE_SQL),
    (plan.knn_join, plan.KNN_JOIN_SQL),
    (plan.knn_search, plan.KNN_SEARCH_SQL),
    (plan.scheme_neighbors, plan.SCHEME_NEIGHBORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, base), sql, base, tol=0.0) > 0


def _small(spark, rows, key="item_id"):
    return spark.createDataFrame(rows, f"{key} long, embedding array<float>")


def test_knn_hand_cases(spark):
    items = _small(spark, [(1, [0.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, 4.0]), (4, [1.0, 0.0])])
    queries = spark.createDataFrame(
        [(10, [0.0, 0.0]), (11, [3.0, 4.0]), (12, [0.5, 0.0])], "query_id long, embedding array<float>")
    got = {}
    for r in knn.knn_join(queries, items, 2, "query_id", "item_id").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["item_id"], r["distance"]))
    assert sorted(got[10]) == [(1, 1, 0.0), (2, 4, 1.0)]
    assert sorted(got[11]) == [(1, 2, 0.0), (2, 3, 0.0)]
    # a tie at the cut goes to the smaller key
    assert sorted(got[12]) == [(1, 1, 0.25), (2, 4, 0.25)]
    five = sorted((r["rank"], r["item_id"], r["distance"]) for r in
                  knn.knn_join(queries.where("query_id = 10"), items, 5, "query_id", "item_id").collect())
    assert five == [(1, 1, 0.0), (2, 4, 1.0), (3, 2, 25.0), (4, 3, 25.0)]


def test_knn_blocks_and_prefix_property(spark):
    rng = np.random.default_rng(7)
    xs = rng.normal(size=(300, 16)).astype(np.float32)
    qs = rng.normal(size=(40, 16)).astype(np.float32)
    items = _small(spark, [(i, xs[i].tolist()) for i in range(300)])
    queries = spark.createDataFrame([(i, qs[i].tolist()) for i in range(40)], "query_id long, embedding array<float>")
    # tiny blocks force many block pairs
    small = knn.knn_join(queries, items, 3, "query_id", "item_id", max_block_bytes=4096)
    big = knn.knn_join(queries, items, 4, "query_id", "item_id")
    a = {(r[0], r[1]): (r[2], r[3]) for r in small.collect()}
    b = {(r[0], r[1]): (r[2], r[3]) for r in big.collect()}
    for (q, rank), v in a.items():
        assert b[(q, rank)] == v
    for q in range(40):
        d = np.cumsum((xs.astype(np.float64) - qs[q].astype(np.float64)) ** 2, axis=1)[:, -1]
        order = sorted(range(300), key=lambda i: (d[i], i))[:3]
        assert [a[(q, r + 1)][0] for r in range(3)] == order
        assert [a[(q, r + 1)][1] for r in range(3)] == [d[i] for i in order]


def test_knn_without_adaptive_execution(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        test_knn_hand_cases(spark)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_vector_problem_precedence(spark):
    from schemefit.operators.vectors import problem_column, with_registry

    # Made-up vectors, one per problem, checked in order of precedence.
    nan, inf = float("nan"), float("inf")
    rows = [
        ("a", "ghost", [1.0, 0.0]),
        ("b", "m2", None),
        ("c", "m2", [1.0, 0.0, 0.0]),
        ("d", "m2", [None, nan]),
        ("e", "m2", [nan, 0.0]),
        ("f", "m2", [inf, 0.0]),
        ("g", "m2", [0.6, 0.8]),
        ("h", "ghost", None),
    ]
    vecs = spark.createDataFrame(rows, "slug string, model string, embedding array<float>")
    reg = spark.createDataFrame([("m2", 2)], "model string, dim int")
    got = {r["slug"]: r["problem"] for r in with_registry(vecs, reg).select("slug", problem_column().alias("problem")).collect()}
    assert got == {"a": "unknown_model", "b": "null_vector", "c": "wrong_length", "d": "null_element",
                   "e": "non_finite", "f": "non_finite", "g": None, "h": "unknown_model"}


@pytest.mark.parametrize("scale", [1.0, 1e-20, 1e25])
def test_block_search_equals_all_distances(scale):
    """Near ties, exact copies and vectors whose squares leave single precision are ranked by their exact distances."""
    rng = np.random.default_rng(11)
    items = (rng.integers(0, 3, (700, 12)) * scale).astype(np.float32)
    items[:50, 0] += np.float32(1e-6 * scale)
    queries = (rng.integers(0, 3, (300, 12)) * scale).astype(np.float32)
    keys = np.array([f"s{i:03}" for i in rng.permutation(700)], object)
    barred = rng.random((300, 700)) < 0.5
    got = list(zip(*knn.block_top_k(np.arange(300), queries, keys, items, 3, ruled_out=lambda rows: barred[rows])))
    want = []
    for i, q in enumerate(queries.astype(float)):
        distances = np.cumsum((items - q) ** 2, axis=1)[:, -1]
        want += [(i, key, d) for d, key in sorted((d, key) for d, key, out in zip(distances, keys, barred[i]) if not out)[:3]]
    assert got == want
