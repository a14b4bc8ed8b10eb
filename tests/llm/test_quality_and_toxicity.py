"""Counts of the quality rules against plain counting, their rejection rate, and toxicity without examples."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from schemefit.llm import quality_rules
from schemefit.llm.toxicity import fit_chain, score_toxicity


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    n, repeated = len(words), len(inside)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, n < 10 or 100 * repeated > 20 * n


def test_counts_equal_plain_counting(spark):
    rng = np.random.default_rng(4)
    parts = ["one", "zwei", "été", "#", "<b>", "\n", "\n", " ", "\t", "a b c d e f", "日本"]
    texts = [None, "", "\n\n", *(" ".join(rng.choice(parts, rng.integers(1, 80))) for _ in range(120))]
    docs = spark.createDataFrame([(i, t, "x", None, 7) for i, t in enumerate(texts * 2)], "doc_id long, text string, lang string, source string, n_words int")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in quality_rules.rate_quality(docs).collect()}
    assert got == {i: plain_statistics(t) for i, t in enumerate(texts * 2)}


def test_ordinary_data_is_rejected_at_the_stated_rate(spark):
    """Normally distributed statistics, far wider than the floors, in one group of 60,000."""
    d = len(quality_rules.FEATURE_FLOORS)
    spread = [F.randn(i + 1) * f * 20 for i, f in enumerate(quality_rules.FEATURE_FLOORS)]
    points = spark.range(60_000).select(F.lit("c").alias("cell"), (F.col("id") % quality_rules.GROUP_PARTS).cast("int").alias("part"), F.array(*spread).alias("x"))
    points = points.checkpoint() if spark.sparkContext._jsc.sc().getCheckpointDir().isDefined() else points.cache()
    estimate = quality_rules._concentrate(points).drop("cell")
    far = points.crossJoin(estimate).where(quality_rules._distance("x", "mean", "inverse") > quality_rules.MAX_DISTANCE).count()
    assert d == 5 and far <= 30  # six expected


@pytest.mark.parametrize("toxic", [None, 0])
def test_nothing_is_toxic_without_examples(spark, toxic):
    docs = spark.createDataFrame([(i, f"words of text {i % 3}") for i in range(60)] + [(99, None)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("junk"), F.lit(toxic).cast("int").alias("toxic"))
    scored = score_toxicity(docs, fit_chain(docs, labels, ("junk", "toxic"))).collect()
    assert {(r.p_toxic, r.is_toxic) for r in scored} == {(None, False)} and len(scored) == 61
    assert all((r.p_junk is None) == (toxic is None) for r in scored)
