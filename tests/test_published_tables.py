"""Named tables in several formats keep every value, and can be reopened where names are not kept."""

import datetime as dt

import pytest
from schemefit.sources.published import publish_table, reopen_table

# Made-up texts that file formats tend to change.
TEXTS = [None, "", " ", " padded\t", 'a "quoted", text', "line\nbreak\r\n", "back\\slash \\n \\N", "日本語 é", "<b>&amp;</b>", "null", "'", "{}", "# x"]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv", "text", "XML"])
def test_every_value_survives(spark, tmp_path, fmt):
    old = spark.createDataFrame([("x", 1.5)], "other string, n double")
    publish_table(old, "published_ns", f"t_{fmt}", f"{tmp_path}/t", fmt)
    at = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    rows = [(2**62 + i, text, None, at) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, text string, nothing string, at timestamp")
    for _ in range(2):
        publish_table(df, "published_ns", f"t_{fmt}", f"{tmp_path}/t", fmt)
        later = spark.newSession()
        later.conf.set("spark.sql.session.timeZone", "UTC")
        table = later.table(f"published_ns.t_{fmt}")
        assert table.dtypes == df.dtypes and sorted(map(tuple, table.collect())) == rows
    reopened = reopen_table(spark, "published_ns", f"again_{fmt}", f"{tmp_path}/t")
    assert reopened.dtypes == df.dtypes and sorted(map(tuple, reopened.collect())) == rows
    assert reopen_table(spark, "published_ns", f"t_{fmt}", f"{tmp_path}/t").count() == len(rows)
