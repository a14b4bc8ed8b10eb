"""Plan shape: built-in expressions where Spark has them, and scans that read only what is used."""

import pytest

from schemefit.plans import catalog

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow",
                "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "FlatMapCoGroupsInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [catalog.latest_scheme_version, catalog.upsert_catalog_rows, catalog.scheme_change_log,
                                 catalog.catalog_quality_report
                                 ])
def test_cleaning_and_curation_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
