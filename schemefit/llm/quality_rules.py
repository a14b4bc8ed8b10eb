"""Quality rules: fixed limits, then robust outlier rejection per language and source.

Each document becomes a short vector of transformed text statistics.  Per group of documents, the
minimum-covariance-determinant estimate gives the centre and spread of its ordinary half, which
junk cannot pull away; documents far from it by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemefit.llm.batches import map_texts
from schemefit.llm.storage import stored
from schemefit.llm.words import SPACED, find_words, text_slices
from schemefit.session import ship_package

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

#: Statistics are ratios per word; this many ordinary words are added to each text, so that chance
#: moves short texts no further than long ones.
PRIOR_WORDS = 30
PRIOR_WORD_CHARS = 5.0

#: Smallest standard deviation of each feature: where nearly all texts agree exactly, tiny
#: differences must not count as outliers.
FEATURE_FLOORS = (0.08, 0.05, 0.10, 0.06, 0.06)
#: Squared Mahalanobis distance beyond which a document is rejected: among ordinary documents, one
#: in ten thousand lies beyond it (chi-squared distribution, 5 features).
MAX_DISTANCE = 25.7
#: Share of a group's documents that its estimate is fitted to.
CORE_SHARE = 0.5
#: Groups with fewer documents share the estimate of their language, and small languages one.
MIN_GROUP = 200
#: Parts into which each group's rows are dealt when they meet its estimate, as one group may hold
#: a large share of all rows.
GROUP_PARTS = 64
#: Estimates that may be broadcast: each takes about 300 bytes, so 15 MB.
BROADCAST_GROUPS = 50_000
#: The nearest half of normally distributed documents spreads less than all of them.  Its covariance
#: times this factor estimates theirs: CORE_SHARE / P(chi-squared with 7 degrees <= 4.351), where 4.351 is
#: the median of the chi-squared distribution with 5 degrees.
CONSISTENCY = 0.5 / 0.2615
#: Each concentration step lowers the determinant; a group is done when its own falls by less than this share.
STILL_FALLING = 0.01

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_repeated_next long"


def _repeated_words(windows: np.ndarray, n_words: int) -> int:
    """How many words lie in windows that occur twice or more."""
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    steps = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(steps, at, 1)
    np.add.at(steps, np.minimum(at + REPEAT_WINDOW, n_words), -1)
    return int((np.cumsum(steps)[:n_words] > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\f\r")]
    return len(lines) - len(set(lines))


def statistics(texts: pa.Array) -> list[pa.Array]:
    """Word, symbol and repetition counts of each text, in the order of ``STATISTICS``."""
    is_symbol = np.zeros(256, np.int64)
    is_symbol[list(SYMBOLS)] = 1
    out = []
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, SPACED, lower=False)
        first = words.first
        hashes = words.hashes()
        windows, window_first = words.windows(hashes, REPEAT_WINDOW)
        starts_char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = np.concatenate([[0], np.cumsum(starts_char[words.ends] - starts_char[words.starts])])
        symbols = np.concatenate([[0], np.cumsum(is_symbol[data])])
        again = np.zeros(len(hashes) + 1, np.int64)
        np.cumsum(hashes[1:] == hashes[:-1], out=again[1 : len(hashes)]) if len(hashes) > 1 else None
        n = np.diff(first)
        raw = data.tobytes()
        out.append(
            np.array(
                [
                    n,
                    chars[first[1:]] - chars[first[:-1]],
                    symbols[offsets[1:]] - symbols[offsets[:-1]],
                    [_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])],
                    [
                        _repeated_words(windows[a:b], k) if k > REPEAT_WINDOW else 0
                        for a, b, k in zip(window_first[:-1], window_first[1:], n.tolist())
                    ],
                    np.where(n > 1, again[np.maximum(first[1:] - 1, 0)] - again[first[:-1]], 0),
                ],
                np.int64,
            )
        )
    columns = np.concatenate(out, axis=1) if out else np.zeros((6, 0), np.int64)
    return [pa.array(c, pa.int64()) for c in columns]


def _features() -> Column:
    """Ratios per word, on a log scale where they are skewed."""
    words = F.col("n_words") + PRIOR_WORDS
    return F.array(
        F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_WORD_CHARS) / words),
        F.log1p(F.col("n_symbols") / words * 10),
        F.sqrt(F.col("n_dup_lines") / words),
        F.col("n_repeat_words") / words,
        F.sqrt(F.col("n_repeated_next") / words),
    )


def _moments() -> list[Column]:
    """Aggregates of the feature vector ``x``: means and mean products."""
    d = len(FEATURE_FLOORS)
    x = [F.get("x", F.lit(i)) for i in range(d)]
    return [
        F.array(*[F.avg(v) for v in x]).alias("mean"),
        F.array(*[F.avg(x[i] * x[j]) for i in range(d) for j in range(d)]).alias("products"),
    ]


def _estimates(moments: DataFrame) -> DataFrame:
    """One row per group: its centre, the inverse of its covariance and the logarithm of that one's
    determinant (``volume``)."""
    schema = moments.select("cell", "mean", F.col("products").alias("inverse"), F.lit(0.0).alias("volume")).schema

    def invert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = np.diag(np.square(FEATURE_FLOORS))
        for batch in batches:
            inverses, volumes = [], []
            for mean, products in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                mean = np.array(mean)
                covariance = np.array(products).reshape(len(mean), -1) - np.outer(mean, mean)
                covariance = CONSISTENCY * covariance + floors
                inverses.append(np.linalg.inv(covariance).ravel())
                volumes.append(np.linalg.slogdet(covariance)[1])
            columns = [batch.column(0), batch.column(1), pa.array(inverses, pa.list_(pa.float64())), pa.array(volumes, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    ship_package(moments.sparkSession)
    return moments.select("cell", "mean", "products").mapInArrow(invert, schema)


def _distance(x: str, mean: str, inverse: str) -> Column:
    """Squared Mahalanobis distance of column ``x`` from the estimate (``mean``, ``inverse``)."""
    d = len(FEATURE_FLOORS)
    off = [F.get(x, F.lit(i)) - F.get(mean, F.lit(i)) for i in range(d)]
    total = F.lit(0.0)
    for i in range(d):
        row = F.lit(0.0)
        for j in range(d):
            row = row + F.get(inverse, F.lit(i * d + j)) * off[j]
        total = total + off[i] * row
    return total


def group_estimates(stats: DataFrame) -> DataFrame:
    """What ordinary documents of each language and source look like: (``_group``, ``_estimate``).

    ``stats`` holds ``_group`` (a struct of ``lang`` and ``source``) and the columns of
    ``STATISTICS``.  The estimates start from medians and are concentrated on the nearest half.
    Small groups share the estimate of their language, small languages that of all documents.
    """
    groups = stats.groupBy("_group").count()
    by_lang = stats.groupBy(F.col("_group.lang").alias("_lang")).agg(F.count("*").alias("in_lang"))
    nothing = F.lit(None).cast("string")
    chosen = groups.join(by_lang, F.col("_group.lang").eqNullSafe(F.col("_lang"))).select(
        "_group",
        F.when(F.col("count") >= MIN_GROUP, F.to_json("_group"))
        .when(F.col("in_lang") >= MIN_GROUP, F.to_json(F.struct(F.col("_group.lang").alias("lang"), nothing.alias("source"))))
        .otherwise(F.to_json(F.struct(nothing.alias("lang"), nothing.alias("source"))))
        .alias("cell"),
    )
    part = F.pmod(F.monotonically_increasing_id(), F.lit(GROUP_PARTS)).cast("int")
    points = stats.select("_group", _features().alias("x"), part.alias("part")).join(_per_part(chosen), ["_group", "part"])
    estimates = _concentrate(stored(points.select("cell", "part", "x"), "quality-features"))
    return stored(
        chosen.join(estimates, "cell").select("_group", F.struct("mean", "inverse").alias("_estimate")), "quality-groups"
    )


def _per_part(groups: DataFrame, name: str = "part") -> DataFrame:
    """One copy of each group's row for every part of the group."""
    return groups.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))


def _concentrate(points: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each cell, by concentration steps until its
    determinant falls no more.  Cells that are done take no part in later steps."""
    d = len(FEATURE_FLOORS)
    x = [F.get("x", F.lit(i)) for i in range(d)]
    centre = points.groupBy("cell").agg(F.array(*[F.percentile_approx(v, 0.5) for v in x]).alias("mean"))
    spread = [F.lit(1.0 / f**2 if i == j else 0.0) for i, f in enumerate(FEATURE_FLOORS) for j in range(d)]
    estimate = centre.withColumn("inverse", F.array(*spread)).withColumn("volume", F.lit(float("inf")))
    done = []
    while True:
        distance = _distance("x", "mean", "inverse").alias("distance")
        distances = points.join(_per_part(estimate), ["cell", "part"]).select("cell", "part", "x", distance)
        cut = distances.groupBy("cell").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"))
        core = distances.join(_per_part(cut), ["cell", "part"]).where(F.col("distance") <= F.col("cut"))
        new = _estimates(core.groupBy("cell").agg(*_moments())).join(estimate.select("cell", F.col("volume").alias("before")), "cell")
        new = stored(new.withColumn("falling", F.col("before") - F.col("volume") > STILL_FALLING).drop("before"), "quality-estimate")
        done.append(new.where("NOT falling").drop("falling"))
        estimate = new.where("falling").drop("falling")
        if estimate.isEmpty():
            return reduce(DataFrame.union, done)


def _with_estimates(docs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``_estimate`` to each document.  Up to ``BROADCAST_GROUPS`` estimates travel to the
    documents, so no text moves; more of them meet the documents group by group, in parts."""
    if estimates.count() <= BROADCAST_GROUPS:
        return docs.join(F.broadcast(estimates), "_group", "left")
    part = F.pmod(F.monotonically_increasing_id(), F.lit(GROUP_PARTS)).cast("int")
    return docs.withColumn("_part", part).join(_per_part(estimates, "_part"), ["_group", "_part"], "left").drop("_part")


def rate_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Add the columns of ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` to ``docs``.

    ``base_failed`` marks texts of under 10 words or with over 20 % of their words in repeated
    five-word windows.  ``kept`` is false for those and for outliers of their language and source.
    A NULL text has no words; NULL is a language and a source of its own.  The texts are read twice,
    once for the estimates and once for the verdicts, and are neither stored nor shuffled.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    group = F.struct(F.col(lang_col).cast("string").alias("lang"), F.col(source_col).cast("string").alias("source"))

    def measured(columns: list[str]) -> DataFrame:
        grouped = docs.withColumn("_group", group)
        return map_texts(grouped, text_col, [*columns, "_group"], STATISTICS, lambda: statistics).withColumn("base_failed", failed)

    estimates = group_estimates(stored(measured([]).where(~F.col("base_failed")).drop("base_failed"), "quality-statistics"))
    return (
        _with_estimates(measured(docs.columns).withColumn("_x", _features()), estimates)
        .withColumn("distance", F.when(~F.col("base_failed"), _distance("_x", "_estimate.mean", "_estimate.inverse")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE))
        .drop("_group", "_estimate", "_x")
    )
