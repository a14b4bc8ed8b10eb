"""Counts of admitted, excluded and open requests against a comparison of every person with every scheme."""

import numpy as np
import pandas as pd
import pytest
from schemefit.plans.reach import count_reach, scheme_reach

PEOPLE = "age long, income long, residence string"
RULES = "min_age long, max_age long, income_limit long, residence string"


def plain_counts(people, rule):
    """(admitted, excluded, open) of one rule; ``people`` is a pandas table."""
    low, high, limit, place = (None if pd.isna(v) else v for v in rule)
    broken, unknown = np.zeros(len(people), bool), np.zeros(len(people), bool)
    for stated, fact, breaks in (
        (low, people["age"], lambda v: (v < low) | (v > high)), (limit, people["income"], lambda v: v > limit),
        (place, people["residence"], lambda v: v != place),
    ):
        if stated is not None:
            unknown |= fact.isna().to_numpy()
            broken |= (fact.notna() & breaks(fact)).to_numpy()
    return int((~broken & ~unknown).sum()), int(broken.sum()), int((~broken & unknown).sum())


def test_counts_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    maybe = lambda value: None if rng.random() < 0.3 else value
    place = lambda: str(rng.choice(["any", "unknown", "goa", "é"]))
    income = lambda: int(rng.choice([0, 9_999, 10_000, 10_001, 250_000, int(rng.integers(0, 300_000))]))
    people = [(maybe(int(rng.integers(0, 1000) if rng.random() < 0.2 else rng.integers(0, 90))), maybe(income()), maybe(place())) for _ in range(1500)]
    rules = {(0, 999, None, None), (999, 999, None, None), (60, 18, None, None), (None, None, None, None), (0, 0, 0, "nowhere")}
    while len(rules) < 250:
        ages = sorted(int(a) for a in rng.integers(0, 100, 2)) if rng.random() < 0.7 else (None, None)
        rules.add((*ages, maybe(income()), maybe(place())))
    got = count_reach(spark.createDataFrame(people, PEOPLE), spark.createDataFrame(list(rules), RULES)).collect()
    table = pd.DataFrame(people, columns=["age", "income", "residence"])
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == {rule: plain_counts(table, rule) for rule in rules}


def test_nobody_and_no_rules(spark):
    nobody, rule = spark.createDataFrame([], PEOPLE), spark.createDataFrame([(1, 2, 3, "x")], RULES)
    assert [tuple(r)[4:] for r in count_reach(nobody, rule).collect()] == [(0, 0, 0)]
    assert count_reach(nobody, rule.limit(0)).count() == 0
