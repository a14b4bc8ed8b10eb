"""Shared lines and secrets in random texts against plain versions that look at everything."""

import re
from collections import defaultdict

import numpy as np

from schemefit.llm.line_dedup import dedup_lines
from schemefit.llm.secret_scan import scan_secrets

SPACE = " \t\n\v\f\r"
UPPER = {i: i + 32 for i in range(65, 91)}
BASE = {
    "assign": re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
                         r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
}
SHORTEST = {"assign": 6, "access": 20, "hex": 24}


def plain_line_removal(docs):
    """Per document: the kept text, its lines and how many went."""
    lines = {key: (text or "").split("\n") for key, text in docs}
    keys = {key: [line.strip(SPACE).translate(UPPER) for line in own] for key, own in lines.items()}
    holders = defaultdict(set)
    for doc, own in keys.items():
        for key in own:
            holders[key].add(doc)
    stays = lambda doc, key: len(key) < 20 or len(holders[key]) < 3 or doc == max(holders[key])
    kept = {doc: [line for line, key in zip(own, keys[doc]) if stays(doc, key)] for doc, own in lines.items()}
    return {doc: ("\n".join(kept[doc]), len(own), len(own) - len(kept[doc])) for doc, own in lines.items()}


def test_line_removal_equals_a_plain_version(spark):
    rng = np.random.default_rng(8)
    pool = [f"{c} a line of some length {i}" for i, c in enumerate("aÉé\U0001f600xyz")]
    pool += ["exactly 20 chars long", "exactly 20 characters"[:20], "only 19 characters.", "", "é" * 20, "\x1cno white space here\x1c"]
    dress = (str, str.upper, lambda s: f" \t{s}\r", lambda s: f"\xa0{s}", lambda s: f"{s}\v\f")
    line = lambda: dress[rng.integers(len(dress))](pool[min(int(rng.zipf(1.4)), len(pool)) - 1])
    docs = [(int(i), "\n".join(line() for _ in range(rng.integers(0, 9)))) for i in rng.permutation(300)]
    docs += [(300, None), (301, "\n\n"), (302, docs[0][1]), (303, docs[0][1])]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    want = plain_line_removal(docs)
    assert got == want and sum(dropped for _, _, dropped in want.values()) > 300


def test_secrets_equal_plain_expressions(spark):
    """Made-up credentials, put together from random parts."""
    rng = np.random.default_rng(9)
    parts = ["password", "PassWd", "secret", "TOKEN", "apikey", "api_key", "api__key", '"', "'", " ", "=", ":", "\n", "é", "abc", "x-y/z", "K",
             "AKIA", "Q2" * 4, "Z" * 8, "0a" * 6, "9f" * 3, "A", "ſecret", "toKen", "\U0001f600"]
    texts = [None, "", *("".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(4000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: {(s.kind, s.start, s.end) for s in r.secrets if s.kind in BASE} for r in scan_secrets(docs).collect()}
    want = {i: {(kind, m.start(), m.end()) for kind, rule in BASE.items() for m in rule.finditer(text or "") if len(m[1]) >= SHORTEST[kind]}
            for i, text in enumerate(texts)}
    assert got == want and {kind for spans in want.values() for kind, *_ in spans} == set(BASE)
