"""Property tests: parsing, search and ranking do not depend on layout, order or partitioning."""

import csv
import io

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from schemefit.operators import knn

FIELD = st.one_of(st.text(alphabet=list('ab ,"\n\r\t|é\\'), max_size=8), st.sampled_from(["NA", "null", ""]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=1, max_value=6), st.integers(0, 10_000))
def test_knn_independent_of_partitioning_and_prefix(spark, n_items, k, seed):
    rng = np.random.default_rng(seed)
    # small integer grids make exact ties common
    xs = rng.integers(-2, 3, size=(n_items, 4)).astype(np.float32)
    qs = rng.integers(-2, 3, size=(7, 4)).astype(np.float32)
    items = spark.createDataFrame([(f"s{i:03d}", xs[i].tolist()) for i in range(n_items)], "slug string, embedding array<float>")
    queries = spark.createDataFrame([(i, qs[i].tolist()) for i in range(7)], "qid long, embedding array<float>")
    a = sorted(map(tuple, knn.knn_join(queries, items, k, "qid", "slug").collect()))
    b = sorted(map(tuple, knn.knn_join(queries.repartition(3).orderBy(F.rand(seed)), items.repartition(5), k,
                                       "qid", "slug", max_block_bytes=64).collect()))
    c = sorted(map(tuple, knn.knn_join(queries, items, k + 1, "qid", "slug").collect()))
    assert a == b
    assert [r for r in c if r[1] <= k] == a
    assert len(a) == 7 * min(k, n_items)
    for q, rank, slug, dist in a:
        d = np.cumsum((xs.astype(np.float64) - qs[q].astype(np.float64)) ** 2, axis=1)[:, -1]
        order = sorted(range(n_items), key=lambda i: (d[i], f"s{i:03d}"))
        assert slug == f"s{order[rank - 1]:03d}" and dist == d[order[rank - 1]]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 5 * 24 * 60)), min_size=1, max_size=120),
       st.sampled_from([10, 30, 90]))
def test_sessionize_matches_brute_force(spark, events, gap_minutes):
    import datetime as dt

    from schemefit.operators.requests import sessionize

    t0 = dt.datetime(2026, 3, 1, 22, 0)
    rows = [(i, acct, t0 + dt.timedelta(minutes=m)) for i, (acct, m) in enumerate(events)]
    df = spark.createDataFrame(rows, "id long, acct long, ts timestamp")
    got = {r["id"]: (r["session_no"], r["session_start"]) for r in
           sessionize(df, "acct", "ts", "id", gap_minutes * 60).collect()}
    for acct in {a for _, a, _ in rows}:
        mine = sorted((ts, i) for i, a, ts in rows if a == acct)
        n, start, prev = 0, None, None
        for ts, i in mine:
            if prev is None or (ts - prev).total_seconds() > gap_minutes * 60:
                n, start = n + 1, ts
            assert got[i] == (n, start)
            prev = ts


def test_global_row_number_is_a_total_order(spark):
    from schemefit.operators.ranking import global_row_number

    rows = [(i, i % 17, f"k{i % 5}") for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score long, tag string").repartition(9)
    out = global_row_number(df, [F.col("score").desc(), F.col("id")], "n").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["n"], r["id"]) for r in out) == [(n + 1, r[0]) for n, r in enumerate(want)]
