import csv
import io

import pytest

from schemefit.functions.missing import MISSING_TOKENS

REQUIRED = ["scheme_name", "details", "benefits", "eligibility", "schemecategory", "tags", "level"]


def _parse(body: str):
    if body.startswith("﻿"):
        body = body[1:]
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    return rows[0], rows[1:]


def _expected_cells(spark, base):
    out = []
    for e in spark.read.parquet(f"{base}/catalog_exports.parquet").collect():
        header, recs = _parse(e["body"])
        for rno, rec in enumerate(recs, start=1):
            for cno, h in enumerate(header, start=1):
                v = rec[cno - 1] if cno <= len(rec) else None
                if v is not None and v in MISSING_TOKENS:
                    v = None
                out.append((e["export_id"], rno, cno, h, v))
    return sorted(out, key=repr)


def test_merged_records_take_the_latest_real_value(spark):
    import datetime as dt

    from schemefit.operators.catalog import merge_records

    # Made-up records of both catalog sources.
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [("a", "x", "NA", new), ("a", "y", " t ", old), ("a", "z", None, None), ("b", None, "u", None), ("b", "", "v", None),
            ("NA", "q", "q", new), (None, "q", "q", new), ("a", "w", "N/A", new)]
    df = spark.createDataFrame(rows, "slug string, name string, tags string, seen_at timestamp")
    out = {tuple(r) for r in merge_records(df, ["name", "tags"]).collect()}
    assert out == {("a", "x", " t ", new), ("b", None, "v", None)}
