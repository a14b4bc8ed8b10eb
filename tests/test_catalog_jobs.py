import pytest

from schemefit.plans import catalog as plan
from tests.oracle import assert_same_rows

CASES = [
    (plan.latest_scheme_version, plan.LATEST_SCHEME_VERSION_SQL),
    (plan.duplicate_scheme_records, plan.DUPLICATE_SCHEME_RECORDS_SQL),
    (plan.catalog_quality_report, plan.CATALOG_QUALITY_REPORT_SQL),
    (plan.missing_token_census, plan.MISSING_TOKEN_CENSUS_SQL),
    (plan.null_missing_tokens, plan.NULL_MISSING_TOKENS_SQL),
    (plan.fill_text_nulls, plan.FILL_TEXT_NULLS_SQL),
    (plan.build_search_context, plan.BUILD_SEARCH_CONTEXT_SQL),
    (plan.upsert_catalog_rows, plan.CURATED_CATALOG_SQL),
    (plan.catalog_preview, plan.CATALOG_PREVIEW_SQL),
    (plan.schemes_by_category_level, plan.SCHEMES_BY_CATEGORY_LEVEL_SQL),
    (plan.tag_counts, plan.TAG_COUNTS_SQL),
    (plan.truncated_contexts, plan.TRUNCATED_CONTEXTS_SQL),
    (plan.scheme_change_log, plan.SCHEME_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, base), sql, base)
    assert n > 0


def test_item_ids_depend_only_on_slug(spark, sf001):
    from pyspark.sql import functions as F

    from schemefit.operators.ids import with_item_ids

    full = dict(plan.assign_item_ids(spark, sf001).collect())
    assert len(set(full.values())) == len(full) and None not in full.values()
    cur = plan.curated(spark, sf001).select("slug")
    part = dict(with_item_ids(cur.where(F.col("slug") > "m").repartition(5).orderBy(F.rand(1))).collect())
    assert part and all(full[s] == i for s, i in part.items())
