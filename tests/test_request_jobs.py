import math

import pytest
from pyspark.sql import functions as F


def test_sessionize_spans_bucket_borders(spark):
    # Made-up events: sessions that cross UTC midnight and one key holding most events.
    from schemefit.operators.requests import sessionize

    rows = [
        (1, 7, "2026-01-01 23:50:00"), (2, 7, "2026-01-02 00:10:00"), (3, 7, "2026-01-02 00:55:00"),
        (4, 7, "2026-01-02 00:55:00"), (5, 7, "2026-01-05 12:00:00"), (6, 8, "2026-01-02 00:00:00"),
        (7, 7, "2026-01-05 12:30:00"), (8, 7, "2026-01-05 13:00:01"),
    ]
    df = spark.createDataFrame(rows, "id long, acct long, ts string").withColumn("ts", F.to_timestamp("ts"))
    out = {r["id"]: (r["session_no"], str(r["session_start"])) for r in
           sessionize(df, "acct", "ts", "id", 1800).collect()}
    assert out[1] == (1, "2026-01-01 23:50:00")
    assert out[2] == (1, "2026-01-01 23:50:00")
    assert out[3] == (2, "2026-01-02 00:55:00")
    assert out[4] == (2, "2026-01-02 00:55:00")
    assert out[5] == (3, "2026-01-05 12:00:00")
    assert out[7] == (3, "2026-01-05 12:00:00")
    assert out[8] == (4, "2026-01-05 13:00:01")
    assert out[6] == (1, "2026-01-02 00:00:00")
