import hashlib

import pytest
from schemefit.plans import match as plan
from tests.oracle import assert_same_rows

CASES = [
    (plan.hash_embed, plan.HASH_EMBED_SQL),
    (plan.match_top2, plan.MATCH_TOP2_SQL),
    (plan.attach_payload, plan.ATTACH_PAYLOAD_SQL),
    (plan.render_prompt, plan.RENDER_PROMPT_SQL),
    (plan.assemble_report, plan.ASSEMBLE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, base), sql, base, tol=0.0) > 0


def test_match_profiles_end_to_end(spark, sf001):
    out = plan.match_profiles(spark, sf001)
    rows = out.collect()
    ids = {r["request_id"] for r in rows}
    n_requests = spark.read.parquet(f"{sf001}/profile_requests.parquet").select("request_id").distinct().count()
    assert len(rows) == len(ids) == n_requests
    assert all(r["report"].startswith("## Matches\n\n") for r in rows)
    assert max(r["n_matches"] for r in rows) == 2


def test_retrieval_distance_by_rank(spark, sf001):
    from schemefit.plans import vectors

    out = {r["rank"]: r for r in plan.retrieval_distance_by_rank(spark, sf001).collect()}
    hits = vectors.knn_join(spark, sf001).collect()
    for rank in (1, 2):
        ds = [h["distance"] for h in hits if h["rank"] == rank]
        assert out[rank]["n_requests"] == len(ds)
        assert abs(out[rank]["mean_distance"] - sum(ds) / len(ds)) < 1e-9
    assert out[1]["p50_distance"] <= out[2]["p50_distance"]


def test_match_one_profile_text(spark, sf001):
    # A made-up profile typed by a user.
    text = "I am a 45 year old widowed farmer earning 50,000 a year and need financial help."
    report = plan.match_profile_text(spark, sf001, text).first()["report"]
    assert report.startswith("## Matches\n\n### ")
    assert report.count("**Analysis:** Profile terms found in the criteria: ") == 2
    blank = plan.match_profile_text(spark, sf001, "   ").first()["report"]
    assert blank == "## Matches\n\n"
