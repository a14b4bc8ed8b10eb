"""How many people each scheme's criteria let in, counted without comparing every person with every scheme.

People become a histogram over age, income and place, and schemes a list of distinct criteria.  A count over an
age range, up to an income and in one place is a sum of few running totals:

* An age range is cut into blocks whose length is a power of two and that start at a multiple of it, at most two
  a length.  Each histogram cell is entered under every block that holds its age, one a length.
* Under each (age block, place), cells and income limits are put in order of income, and running totals read.

So the work grows with the number of people plus the number of schemes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schemefit.plans.catalog import curated
from schemefit.plans.eligibility import CRITERIA, FACTS, distinct_profiles, read_criteria, read_facts
from schemefit.session import cut_lineage

AGE_BITS = 10  # ages have at most three digits
ANY, UNKNOWN = "any", "unknown"
# Incomes are totalled in spans of this length first, so that no task puts all incomes of a large group in order.
INCOME_SPAN = 10_000


def _block(bits: int, number: Column) -> Column:
    return F.concat(F.lit(f"{bits}:"), number.cast("string"))


def _blocks_holding(age: Column) -> Column:
    known = F.array(*[_block(bits, F.shiftright(age, bits)) for bits in range(AGE_BITS + 1)])
    return F.concat(F.array(F.lit(ANY)), F.when(age.isNull(), F.array(F.lit(UNKNOWN))).otherwise(known))


def _blocks_covering(low: Column, high: Column) -> Column:
    """The fewest blocks that make up the ages from ``low`` to ``high``; none if ``low`` is above ``high``."""
    def inside(bits, number):
        return (F.shiftleft(number, bits) >= low) & (F.shiftleft(number + 1, bits) - 1 <= high)

    ends = []
    for bits in range(AGE_BITS + 1):
        for number in (F.shiftright(low + (1 << bits) - 1, bits), F.shiftright(high + 1, bits) - 1):  # first and last inside
            ends.append(F.when(inside(bits, number) & ~inside(bits + 1, F.shiftright(number, 1)), _block(bits, number)))
    return F.array_distinct(F.array_compact(F.array(*ends)))


def _place(name: Column) -> Column:
    return F.concat(F.lit("in "), name)


def _running_totals(entries: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """``entries`` with each value totalled over the rows of equal keys up to its own place in the order, ties included."""
    spans = entries.fillna(0, values).withColumn("_span", F.floor(F.col(order) / INCOME_SPAN))
    within = Window.partitionBy(*keys, "_span").orderBy(order)
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    earlier = spans.groupBy(*keys, "_span").agg(*[F.sum(v).alias(v) for v in values]).select(
        *keys, "_span", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before{v}") for v in values])
    totals = {v: F.sum(v).over(within) for v in values}
    return spans.withColumns(totals).join(earlier, [*keys, "_span"]).withColumns(
        {v: F.col(v) + F.col(f"_before{v}") for v in values}).select(*entries.columns)


def count_reach(people: DataFrame, criteria: DataFrame) -> DataFrame:
    """``criteria`` (distinct rows) with ``n_admitted``, ``n_excluded`` and ``n_open`` of ``people``.

    A person is excluded if a known fact breaks a stated criterion, admitted if every stated criterion is met by
    a known fact, and open otherwise.  ``people`` has the columns age, income and residence, NULL where unknown.
    """
    cells = cut_lineage(people.groupBy(*FACTS).agg(F.count(F.lit(1)).alias("_n")))
    everyone = cells.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    entered = (
        cells.withColumn("_age", F.explode(_blocks_holding(F.col("age"))))
        .withColumn("_place", F.explode(F.array(F.lit(ANY), F.coalesce(_place(F.col("residence")), F.lit(UNKNOWN)))))
        .groupBy("_age", "_place", F.coalesce("income", F.lit(-1)).alias("_income"))  # unknown incomes come first
        .agg(F.sum(F.when(F.col("income").isNotNull(), F.col("_n")).otherwise(0)).alias("_known"),
             F.sum(F.when(F.col("income").isNull(), F.col("_n")).otherwise(0)).alias("_unknown"))
    )
    rules = cut_lineage(criteria.select(*CRITERIA).distinct().withColumn("_rule", F.monotonically_increasing_id()))
    states_age, states_income = F.col("min_age").isNotNull(), F.col("income_limit").isNotNull()
    ages = F.when(states_age, F.array_append(_blocks_covering(F.col("min_age"), F.col("max_age")), F.lit(UNKNOWN))).otherwise(F.array(F.lit(ANY)))
    places = F.when(F.col("residence").isNotNull(), F.array(_place(F.col("residence")), F.lit(UNKNOWN))).otherwise(F.array(F.lit(ANY)))
    looked_up = rules.select("_rule", states_income.alias("_states_income"), F.coalesce("income_limit", F.lit(2**62)).alias("_income"),
                             F.explode(ages).alias("_age"), places.alias("_places")).withColumn("_place", F.explode("_places")).drop("_places")
    totals = _running_totals(entered.unionByName(looked_up, allowMissingColumns=True), ["_age", "_place"], "_income", ["_known", "_unknown"])
    sure = (F.col("_age") != UNKNOWN) & (F.col("_place") != UNKNOWN)
    both = F.col("_known") + F.col("_unknown")
    met = F.when(F.col("_states_income"), F.col("_known")).otherwise(both)
    counts = totals.where(F.col("_rule").isNotNull()).groupBy("_rule").agg(
        F.sum(F.when(sure, met).otherwise(0)).alias("n_admitted"), F.sum(both).alias("_possible"))
    return rules.join(counts, "_rule").select(
        *CRITERIA, "n_admitted", (everyone - F.col("_possible")).alias("n_excluded"), (F.col("_possible") - F.col("n_admitted")).alias("n_open"))


def scheme_reach(spark: SparkSession, base: str) -> DataFrame:
    """For each current scheme, how many requests its stated criteria admit, rule out or leave open."""
    schemes = cut_lineage(curated(spark, base).select("slug", *[c.alias(n) for n, c in read_criteria(F.col("eligibility")).items()]))
    people = read_facts(distinct_profiles(spark, base), schemes.select("residence").distinct())
    counts = count_reach(people, schemes)
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in CRITERIA]
    return schemes.alias("s").join(counts.alias("c"), same).select("slug", "n_admitted", "n_excluded", "n_open")
