"""Phrase mining against plain counting of every phrase."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from schemefit.llm.collocations import _phrases, mine_collocations


def plain_collocations(rows, min_count, max_words, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    often = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count}
    found = []
    for (lang, words), a in often.items():
        holders = (n for (other, w), n in often.items() if other == lang and len(w) > len(words)
                   and any(w[i : i + len(words)] == words for i in range(len(w))))
        if any(100 * n >= 50 * a for n in holders):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    vocabulary = ["New", "york", "city", "ÉTÉ", "été", "of", "the", "a", "\x1c", "日本", "x-y", " "]
    texts = [
        "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n"]) for _ in range(rng.integers(0, 60)))
        for _ in range(150)
    ]
    odd = [None, "", " \t", ".", "lone", "new york city " * 40, "one key " * 5000]
    langs = ["en", "en", "en", None, "und", "de", ""]
    return [(langs[i % len(langs)], text) for i, text in enumerate(texts + odd + odd)]


@pytest.mark.parametrize(("bits", "max_words", "top"), [(64, 3, 2000), (64, 4, 5), (9, 3, 2000)])
def test_collocations_equal_plain_counts(spark, rows, bits, max_words, top):
    """With 9 bits nearly all phrases share their fingerprint with others."""
    docs = spark.createDataFrame([(lang, text, -1) for lang, text in rows], "lang string, text string, phrase int")
    got = mine_collocations(docs, min_count=10, max_words=max_words, top=top, bits=bits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_collocations(rows, 10, max_words, top)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) >= 10


def test_equal_phrases_have_equal_hashes():
    texts = pa.array(["one two three. " * 50, "ONE two\tthree"])
    batch = pa.record_batch([pa.array([0, 1]), pa.array([7, 7]), texts], names=["row", "language", "text"])
    (_, found), = _phrases(batch, 3, 64)
    hashes = {(found.written(i), int(found.prints[i]), int(found.checks[i])) for i in range(len(found.prints))}
    assert len(hashes) == len({phrase for phrase, *_ in hashes}) == 7


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
