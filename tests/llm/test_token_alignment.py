"""Alignment of two tokenizers, against a walk over both tokenizations of each text."""

import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from schemefit.llm.token_alignment import align_tokenizers, byte_level_ranks, interval_groups, pack_links, piece_bytes, unpack_links

TEXTS = [
    None, "", " ", "a", "The quick brown fox. The quick brown fox!", "naïve café — “déjà vu”", "日本語のテキスト and some English",
    "\U0001f600\U0001f600 ok", "a▁b keeps its mark", "  two  spaces \n\n and\ttabs ", "<|endoftext|> <s> </s> <0x41>", "x" * 3000,
    "word " * 2000, "The quick brown fox", " " * 5000 + "end", "q\x00z",
]


def plain_alignment(texts):
    """Groups, links and their corpus-wide counts, one token after the other."""
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    a_model = Tokenizer.from_file(path)
    a_model.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        a_bytes = {i: token for token, i in byte_level_ranks(f.read()).items()}
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    b_bytes = piece_bytes(b_model)
    found = []
    for text in texts:
        a, b = (a_model.encode(f" {text}", add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        joined = b"".join(a_bytes[i] for i in a), b"".join(b_bytes[i] for i in b)
        if text is None or set(joined) != {f" {text}".encode()}:
            a, b = [], []
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right, lead = [a[i]], [], len(a_bytes[a[i]])
            i += 1
            while lead:
                if lead > 0:
                    right.append(b[j])
                    lead, j = lead - len(b_bytes[b[j]]), j + 1
                else:
                    left.append(a[i])
                    lead, i = lead + len(a_bytes[a[i]]), i + 1
            groups.append((left, right))
        found.append((a, b, groups, Counter((x, y) for left, right in groups for x in left for y in right)))
    n_docs = Counter(pair for *_, links in found for pair in links)
    best = defaultdict(int)
    for (a, _), n in n_docs.items():
        best[a] = max(best[a], n)
    rows = [
        (
            len(a), len(b), len(groups), sum(links.values()),
            ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups),
            sum(n for pair, n in links.items() if n_docs[pair] == best[pair[0]]), sum(n * n_docs[pair] for pair, n in links.items()),
        )
        for a, b, groups, links in found
    ]
    return rows, n_docs, best


def test_alignment_equals_a_walk_over_both_tokenizations(spark):
    rows, n_docs, best = plain_alignment(TEXTS)
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    for shared_links in (4_000_000, 5):  # with a small shared table, most links are rare and meet their counts in a join
        aligned, counts = align_tokenizers(docs, shared_links=shared_links)
        assert aligned.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
        assert {r[0]: tuple(r[1:]) for r in aligned.collect()} == dict(enumerate(rows))
    assert {(r.a, r.b): (r.n_docs, r.best) for r in counts.collect()} == {p: (n, n == best[p[0]]) for p, n in n_docs.items()}
    assert sum(r[0] == 0 for r in rows) == 3  # NULL, empty, and the text that holds the piece model's own space mark


def test_no_texts(spark):
    aligned, counts = align_tokenizers(spark.createDataFrame([], "text string, doc_id long"))
    assert aligned.count() == counts.count() == 0


def test_groups_break_where_both_end():
    a, b = interval_groups(np.array([2, 5, 6, 9]), np.array([1, 2, 6, 7, 9]))
    assert a.tolist() == [0, 1, 1, 2] and b.tolist() == [0, 0, 1, 2, 2]


def test_links_survive_packing():
    pairs, weights = np.array([5, 7 << 20 | 1, 7 << 20 | 1_048_575, 90_000 << 20]), np.array([1, 300, 70_000, 2])
    got = unpack_links(pack_links(pairs, weights))
    assert got[0].tolist() == pairs.tolist() and got[1].tolist() == weights.tolist()
