"""The split of a text into pre-tokens that byte-level BPE encodes one by one."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ANY = regex.compile(PATTERN)
#: The same split for ASCII texts, where plain character ranges do and match much faster.
_ASCII = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)


def split(text: str) -> list[str]:
    return _ASCII.findall(text) if text.isascii() else _ANY.findall(text)


def lots(texts: Iterable, chars: int = 1_000_000) -> Iterator[list[list[str]]]:
    """The pre-tokens of each text, in lots of texts with about ``chars`` characters together.

    Texts may be Arrow scalars; NULL counts as empty.
    """
    lot, size = [], 0
    for text in texts:
        text = (text if isinstance(text, str) else text.as_py()) or ""
        lot.append(split(text))
        size += len(text)
        if size >= chars:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot
