"""Token counts without tokenizing every word.

A vocabulary string that the tokenizer encodes alone as one token always counts one.  Which
strings these are is proved once, by encoding each; pre-tokens among them are only looked up, and
merges run for the rest.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from schemefit.llm import pretokens
from schemefit.llm.batches import map_texts
from schemefit.llm.merges import BulkMerger

CONTEXT_TOKENS = 1024
#: Merged pre-tokens a worker remembers before it starts afresh.
CACHE_ENTRIES = 600_000


def single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    texts = sorted({tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())})
    texts = [t for t in texts if "�" not in t and len(pretokens.split(t)) == 1]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1)


def merge_table(definition: str) -> BulkMerger:
    """The merges of a byte-level BPE tokenizer's JSON definition."""
    model = json.loads(definition)["model"]
    vocabulary = model["vocab"]
    pairs = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in model["merges"]]
    letters = bytes_to_letters()
    return BulkMerger(
        np.array([vocabulary[letters[b]] for b in range(256)]),
        np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs]),
        np.arange(len(pairs)),
        np.array([vocabulary[a + b] for a, b in pairs]),
    )


def bytes_to_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the rest as the
    letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class PieceCounts(dict):
    """Pre-tokens to their number of tokens."""

    def __init__(self, merger: BulkMerger, singles: frozenset[str]):
        super().__init__(dict.fromkeys(singles, 1))
        self.merger, self.singles = merger, singles

    def count(self, texts: Iterable[str]) -> Iterator[int]:
        for lot in pretokens.lots(texts):
            if len(self) > CACHE_ENTRIES + len(self.singles):
                self.clear()
                self.update(dict.fromkeys(self.singles, 1))
            new = list(set().union(*lot).difference(self))
            order, _, counts = self.merger.merge([piece.encode() for piece in new])
            self.update(zip(map(new.__getitem__, order.tolist()), counts.tolist()))
            for pieces in lot:
                yield sum(map(self.__getitem__, pieces))


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, text_col: str = "text", limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_file`` is the JSON of a byte-level BPE tokenizer.  Counts are those of the whole
    text without begin or end tokens; a special token's string inside a text counts as that token.
    A NULL text counts as empty.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    special = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
    shared = docs.sparkSession.sparkContext.broadcast((merge_table(definition), single_tokens(tokenizer), special))

    def per_task():
        merger, singles, special = shared.value
        counts = PieceCounts(merger, singles)
        splitter = re.compile(special or r"(?!)")

        def count(texts: pa.Array) -> list[pa.Array]:
            parts = [splitter.split(text.as_py() or "") for text in texts]
            counted = counts.count(chain.from_iterable(parts))
            return [pa.array([len(p) - 1 + sum(islice(counted, len(p))) for p in parts], pa.int64())]

        return count

    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))
    out = map_texts(sized, F.col(text_col), [c for c in sized.columns if c != text_col], "n_tokens long", per_task)
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
