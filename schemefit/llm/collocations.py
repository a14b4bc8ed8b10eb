"""Phrases whose words belong together, mined from all texts of each language.

Every run of up to three words gets a Rabin-Karp fingerprint from prefix polynomials over its
words.  Tasks count fingerprints and send them, sorted and packed, to the task that adds up their
range; each carries a pointer to a document that holds it.  Only frequent ones are read back from
the text.  Fingerprints that stand for several phrases show by a second hash and are counted anew
by their text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemefit.llm.packing import pack, unpack
from schemefit.llm.storage import stored, with_row_keys
from schemefit.llm.words import Words, byte_class, find_words, mix, powers, text_slices
from schemefit.session import ship_package

MIN_COUNT = 10
MAX_WORDS = 3
TOP = 2000
#: A phrase is dropped if a longer one makes up this share of its occurrences.
CONTAINED_PERCENT = 50
UNKNOWN_LANGUAGE = "und"

#: Words end at these bytes and at spaces and tabs; phrases do not reach over them.
BREAKS = b".,;:!?\n\v\f\r"
WORD_BYTES = byte_class(BREAKS + b" \t")
#: Bytes of text whose phrases a task lists at once; each takes about 40 bytes of memory.
SLICE_BYTES = 500_000
#: Fingerprints a task gathers before it sends them on.
LOT = 700_000
#: Bytes of text whose fingerprints are added up together.
RANGE_BYTES = 16 << 20
#: Each language's phrases are ranked in this many parts first, as one language may hold most.
RANK_PARTS = 64

_IS_BREAK = np.zeros(256, np.int64)
_IS_BREAK[list(BREAKS)] = 1
_LETTERS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)
_PACKED = ("<u8", "<u4", "<i8", "<u2")


class Phrases:
    """All runs of up to ``max_words`` words within pieces of several texts.

    ``prints`` are their fingerprints, ``checks`` 16 bits of a second hash, ``starts`` their first
    words and ``sizes`` their numbers of words.  A run of no words stands for the text's language
    and counts all words of the text.
    """

    def __init__(self, words: Words, offsets: np.ndarray, languages: np.ndarray, max_words: int, bits: int):
        self.words = words
        hashes, n = words.hashes(), len(words.starts)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        piece = np.concatenate([[0], np.cumsum(_IS_BREAK[words.data])])[words.starts] + text
        letters = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[words.data], dtype=np.uint64)])
        second = mix(letters[words.ends] - letters[words.starts])
        power, inverse = (table[: n + 1] for table in powers(1 << max(16, n.bit_length())))
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * power[:n], dtype=np.uint64)]) for h in (hashes, second)]
        some = np.flatnonzero(np.diff(words.first))
        prints = [mix(languages[some]) >> np.uint64(64 - bits)]
        checks, starts, sizes = [np.zeros(len(some), np.uint16)], [words.first[some]], [np.zeros(len(some), np.int64)]
        for size in range(1, max_words + 1):
            at = np.arange(max(n - size + 1, 0))
            at = at[piece[at] == piece[at + size - 1]]
            first, other = (mix((total[at + size] - total[at]) * inverse[at] + np.uint64(size)) for total in sums)
            prints.append(mix(first ^ languages[text[at]]) >> np.uint64(64 - bits))
            checks.append((other & np.uint64(0xFFFF)).astype(np.uint16))
            starts.append(at)
            sizes.append(np.full(len(at), size))
        self.prints, self.checks, self.starts, self.sizes = map(np.concatenate, (prints, checks, starts, sizes))
        self.texts = text[self.starts]
        self.counts = np.where(self.sizes == 0, np.diff(words.first)[self.texts], 1)

    def written(self, i: int) -> str:
        """The words of phrase ``i``, joined by spaces."""
        w, at = self.words, self.starts[i]
        return b" ".join(w.data[w.starts[k] : w.ends[k]].tobytes() for k in range(at, at + self.sizes[i])).decode()


def _phrases(batch: pa.RecordBatch, max_words: int, bits: int) -> Iterator[tuple[int, Phrases]]:
    """The phrases of a batch (key, language hash, text), some texts at a time, with their first row."""
    languages = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    for row, end, data, offsets in text_slices(batch.column(2), SLICE_BYTES):
        yield row, Phrases(find_words(data, offsets, WORD_BYTES), offsets, languages[row:end], max_words, bits)


def _combine(prints, counts, keys, checks) -> tuple[np.ndarray, ...]:
    """One entry per fingerprint with its count and smallest key, and the range of its checks."""
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])) if len(prints) else order
    if not len(first):
        return prints, counts, keys, checks, checks
    return (
        prints[first], np.add.reduceat(counts[order].astype(np.int64), first), np.minimum.reduceat(keys[order], first),
        np.minimum.reduceat(checks[order], first), np.maximum.reduceat(checks[order], first),
    )


def _both_checks(prints, counts, keys, low, high) -> tuple[np.ndarray, ...]:
    """Entries with one check each: a fingerprint with two gets a second entry that counts none."""
    two = np.flatnonzero(low != high)
    return tuple(map(np.concatenate, ((prints, prints[two]), (counts, np.zeros(len(two), np.int64)), (keys, keys[two]), (low, high[two]))))


def _frequent(texts: DataFrame, ranges: int, min_count: int, max_words: int, bits: int) -> DataFrame:
    """(``print``, ``n``, ``_row``, ``mixed``) of each fingerprint that occurs often enough."""
    edges = [(r << bits) // ranges for r in range(1, ranges)]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(entries: list[tuple]) -> pa.RecordBatch:
            columns = list(map(np.concatenate, zip(*entries)))
            entries.clear()
            prints, counts, keys, checks = _both_checks(*_combine(*columns))
            del columns
            order = np.argsort(prints, kind="stable")
            prints, counts, keys, checks = (x[order] for x in (prints, counts, keys, checks))
            cuts = [0, *np.searchsorted(prints, np.array(edges, np.uint64)).tolist(), len(prints)]
            some = [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            packed = [
                pack(np.diff(prints[a:b], prepend=np.uint64(0)), counts[a:b].astype(np.uint32), keys[a:b], checks[a:b]) for _, a, b in some
            ]
            return pa.RecordBatch.from_arrays([pa.array([r for r, *_ in some], pa.int32()), pa.array(packed, pa.binary())], names=["range", "packed"])

        entries, size = [], 0
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for row, found in _phrases(batch, max_words, bits):
                keys = rows[row + found.texts]
                prints, counts, keys, low, high = _combine(found.prints, found.counts, keys, found.checks)
                entries.append(_both_checks(prints, counts, keys, low, high))
                size += len(entries[-1][0])
                if size >= LOT:
                    yield send(entries)
                    size = 0
        if entries:
            yield send(entries)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(entries: list[tuple]) -> pa.RecordBatch:
            prints, counts, keys, low, high = _combine(*map(np.concatenate, zip(*entries)))
            often = counts >= min_count
            columns = [prints.view(np.int64), counts, keys, low != high]
            return pa.RecordBatch.from_arrays([pa.array(c[often]) for c in columns], names=["print", "n", "_row", "mixed"])

        current, entries, size = None, [], 0
        for batch in batches:
            for at, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if at != current and entries:
                    yield done(entries)
                    entries, size = [], 0
                steps, counts, keys, checks = unpack(packed.as_buffer(), *_PACKED)
                entries.append((np.cumsum(steps, dtype=np.uint64), counts.astype(np.int64), keys, checks))
                current, size = at, size + len(steps)
                if size >= 2 * LOT:
                    entries = [_both_checks(*_combine(*map(np.concatenate, zip(*entries))))]
                    size = 0
        if entries:
            yield done(entries)

    sent = texts.mapInArrow(count, "range int, packed binary")
    return sent.repartition("range").sortWithinPartitions("range").mapInArrow(add, "print long, n long, _row long, mixed boolean")


def phrase_counts(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, bits: int = 64
) -> DataFrame:
    """(``lang``, ``size``, ``phrase``, ``n``): all phrases of 1 to ``max_words`` words with at least
    ``min_count`` occurrences in their language, and the number of all words as an empty phrase.

    A-Z are lower-cased; phrases do not reach over punctuation or line ends, and their words are
    joined by spaces.  A NULL language is ``und``, a NULL text has no words.  Fingerprints have
    ``bits`` bits; results are exact for any number.
    """
    spark = docs.sparkSession
    ship_package(spark)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    keyed = with_row_keys(docs, "_row")
    texts = keyed.select("_row", F.xxhash64(lang).alias("language"), F.col(text_col).alias("text"), lang.alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    frequent = stored(_frequent(texts.drop("lang"), ranges, min_count, max_words, bits), "phrase-fingerprints")

    def read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in _phrases(batch, max_words, bits):
                wanted = batch.column(4).slice(row, len(found.words.first) - 1)
                prints, first = np.unique(found.prints, return_index=True)
                own = wanted.flatten().to_numpy(zero_copy_only=False)
                at = first[np.searchsorted(prints, own.view(np.uint64))]
                langs = batch.column(3).take(pa.array(row + np.repeat(np.arange(len(wanted)), wanted.value_lengths())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), langs, pa.array(found.sizes[at]), pa.array(list(map(found.written, at)), pa.string())],
                    names=["print", "lang", "size", "phrase"],
                )

    pointers = frequent.where("NOT mixed").groupBy("_row").agg(F.collect_list("print").alias("prints"))
    written = texts.join(pointers, "_row").mapInArrow(read_back, "print long, lang string, size long, phrase string")
    phrases = written.join(frequent.select("print", "n"), "print").select("lang", "size", "phrase", "n")

    # Of N different phrases, about N**2 / 2**bits share a fingerprint: none up to billions of them.
    mixed = np.sort(frequent.where("mixed").select("print").toPandas()["print"].to_numpy(np.int64).view(np.uint64))
    if len(mixed):
        phrases = phrases.union(_count_written(texts, spark.sparkContext.broadcast(mixed), min_count, max_words, bits))
    return stored(phrases, "phrase-counts")


def _count_written(texts: DataFrame, mixed, min_count: int, max_words: int, bits: int) -> DataFrame:
    """Count phrases with one of the broadcast fingerprints by their text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, langs = Counter(), batch.column(3).to_pylist()
            for row, found in _phrases(batch, max_words, bits):
                for i in np.flatnonzero(np.isin(found.prints, mixed.value)).tolist():
                    counts[langs[row + found.texts[i]], int(found.sizes[i]), found.written(i)] += int(found.counts[i])
            columns = zip(*((*key, n) for key, n in counts.items())) if counts else ([],) * 4
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "size", "phrase", "n"])

    found = texts.mapInArrow(count, "lang string, size long, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _joined(start: Column | int, size: Column | int) -> Column:
    """A part of the column ``words``, joined by spaces."""
    return F.array_join(F.slice("words", start, size), " ")


def mine_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
    top: int = TOP, bits: int = 64,
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words that occur together far more often
    than their parts would by chance: (``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``).

    A phrase with ``a`` occurrences, cut into parts with ``l`` and ``r``, scores
    ``floor(1000000 a a / (l r))``; of its cuts the lowest counts, of equal ones the first.  Phrases
    of which a longer frequent one makes up half or more are left out.  ``n`` counts all words of the
    language.  Order: score, then ``a``, both descending, then the phrase in byte order.  Words and
    languages are read as in :func:`phrase_counts`.
    """
    counts = phrase_counts(docs, text_col, lang_col, min_count, max_words, bits)
    words = F.split("phrase", " ")
    longer = counts.where("size > 2").select("lang", "size", words.alias("words"), "n")
    inside = [
        longer.where(F.col("size") > size).select("lang", F.explode(F.transform(
            F.sequence(F.lit(1), (F.col("size") - size + 1).cast("int")), lambda i: _joined(i, size))).alias("phrase"), "n")
        for size in range(2, max_words)
    ]
    candidates = counts.where("size > 1").withColumnRenamed("n", "a")
    if inside:
        covered = inside[0]
        for more in inside[1:]:
            covered = covered.union(more)
        covered = covered.groupBy("lang", "phrase").agg(F.max("n").alias("covered"))
        candidates = candidates.join(covered, ["lang", "phrase"], "left").where(
            F.coalesce(100 * F.col("covered") < CONTAINED_PERCENT * F.col("a"), F.lit(True)))

    cuts = candidates.select(
        "lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), (F.col("size") - 1).cast("int"))).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(1, F.col("k")).alias("left"),
                       _joined(F.col("k") + 1, F.size("words")).alias("right"))
    parts = counts.where(F.col("size").between(1, max_words - 1))
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("1000000 * CAST(a AS DECIMAL(16)) * CAST(a AS DECIMAL(16)) DIV (CAST(l AS DECIMAL(16)) * CAST(r AS DECIMAL(16)))"))
        .groupBy("lang", "phrase").agg(F.min("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
