import pytest

from schemefit.plans import answers as plan
from tests.oracle import assert_same_rows

CASES = [
    (plan.generation_error_rate, plan.GENERATION_ERROR_RATE_SQL),
    (plan.token_usage_daily, plan.TOKEN_USAGE_DAILY_SQL),
    (plan.scheme_recommendation_counts, plan.SCHEME_RECOMMENDATION_COUNTS_SQL),
    (plan.never_recommended_schemes, plan.NEVER_RECOMMENDED_SCHEMES_SQL),
    (plan.orphan_completions, plan.ORPHAN_COMPLETIONS_SQL),
    (plan.account_scheme_history, plan.ACCOUNT_SCHEME_HISTORY_SQL),
    (plan.category_demand, plan.CATEGORY_DEMAND_SQL),
    (plan.request_match_coverage, plan.REQUEST_MATCH_COVERAGE_SQL),
    (plan.completion_latency, plan.COMPLETION_LATENCY_SQL),
    (plan.clean_completion, plan.CLEAN_COMPLETION_SQL),
    (plan.render_section, plan.RENDER_SECTION_SQL),
    (plan.report_from_completions, plan.REPORT_FROM_COMPLETIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, base), sql, base)
    # Every scheme has at least one logged answer in these tables.
    assert n > 0 or job is plan.never_recommended_schemes
