"""Scan of texts for secrets: keywords first, anchored expressions near them, then checksums."""

from __future__ import annotations

import re
import zlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from schemefit.llm.batches import map_texts

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24

#: Tokens of 30 random characters followed by their CRC-32 in six base-62 digits.
CHECKED = re.compile(r"(gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_IS_HEX = np.zeros(256, bool)
_IS_HEX[list(b"0123456789abcdef")] = True
#: Every run of MIN_HEX hexadecimal characters covers this many probes in a row.
_PROBE = 8


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in ASSIGN_WORDS:
        automaton.add_word(word, ("assign", len(word)))
    automaton.add_word("akia", ("access", 4))
    for prefix in CHECKED_PREFIXES:
        automaton.add_word(prefix, ("checked", 4))
    automaton.make_automaton()
    return automaton


def checksum_holds(body: str, digits: str) -> bool:
    value = 0
    for digit in digits:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def _hex_spans(text: str) -> list[tuple[int, int, str]]:
    """Whole runs of hexadecimal characters, found by probing every eighth character."""
    codes = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
    hit = _IS_HEX[codes[::_PROBE]]
    spans, end = [], 0
    for at in np.flatnonzero(hit[:-1] & hit[1:]) * _PROBE:
        if at < end:
            continue
        start = int(at)
        while start > end and text[start - 1] in "0123456789abcdef":
            start -= 1
        end = HEX.match(text, start).end()
        if end - start >= MIN_HEX:
            spans.append((start, end, "hex"))
    return spans


def find_secrets(automaton: ahocorasick.Automaton, text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` are the leftmost non-overlapping matches of their
    expressions, without those that are too short; ``github`` and ``npm`` are tokens whose embedded
    checksum holds.
    """
    lower = text.lower() if text.isascii() else text.encode().lower().decode()  # A-Z only: positions stay
    spans = _hex_spans(text)
    last = {"assign": 0, "access": 0}
    hits = sorted((end - size + 1, kind) for end, (kind, size) in automaton.iter(lower))
    for start, kind in hits:
        if kind == "checked":
            if (m := CHECKED.match(text, start)) and checksum_holds(m[2], m[3]):
                spans.append((start, m.end(), "npm" if m[1] == "npm" else "github"))
        elif start >= last[kind] and (m := (ASSIGN if kind == "assign" else ACCESS).match(text, start)):
            last[kind] = m.end()
            if len(m[2]) >= MIN_ASSIGNED if kind == "assign" else m.end() - start >= MIN_ACCESS:
                spans.append((start, m.end(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of (start, end, kind) for each whole text.

    Positions count code points and ends are exclusive.  A NULL text has no secrets.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def per_task():
        automaton = keyword_automaton()

        def scan(texts: pa.Array) -> list[pa.Array]:
            found = [find_secrets(automaton, text.as_py() or "") for text in texts]
            return [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in found], pa.list_(span))]

        return scan

    return map_texts(docs, text_col, docs.columns, "secrets array<struct<start:long,end:long,kind:string>>", per_task)
