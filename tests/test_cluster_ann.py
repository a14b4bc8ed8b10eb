import numpy as np
import pytest

from schemefit.plans import vectors as plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kmeans_is_fixed_point(spark, request, which):
    base = request.getfixturevalue(which)
    idx = {r["slug"]: np.asarray(r["embedding"], dtype=np.float32).astype(np.float64)
           for r in plan.scheme_index(spark, base).collect()}
    out = plan.cluster_scheme_vectors(spark, base, k=16).collect()
    assert {r["slug"] for r in out} == set(idx)
    members = {}
    for r in out:
        members.setdefault(r["cluster"], []).append(r["slug"])
    assert set(members) == set(range(16))
    cents = {c: np.mean([idx[s] for s in m], axis=0) for c, m in members.items()}
    for r in out:
        x = idx[r["slug"]]
        d = {c: float(np.sum((x - v) ** 2)) for c, v in cents.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
        assert abs(r["distance"] - d[r["cluster"]]) <= 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_knn_recall(spark, request, which):
    base = request.getfixturevalue(which)
    approx = {}
    for r in plan.approx_knn_join(spark, base, k=10).collect():
        approx.setdefault(r["request_id"], {})[r["slug"]] = r["distance"]
    exact = {}
    for r in plan.knn_join(spark, base, k=10).collect():
        exact.setdefault(r["request_id"], {})[r["slug"]] = r["distance"]
    assert set(approx) == set(exact)
    recall = np.mean([len(set(approx[q]) & set(exact[q])) / len(exact[q]) for q in exact])
    assert recall >= 0.9, recall
    for q, hits in approx.items():
        assert len(hits) == len(exact[q])
        for s, d in hits.items():
            if s in exact[q]:
                assert d == exact[q][s]
