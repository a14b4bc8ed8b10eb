"""Each operator on small rows made up here, against a plain brute-force version where there is one."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from schemefit.llm import byte_bpe, html_text, license_scan, pretokens, quality_rules, secret_scan, toxicity
from schemefit.llm.components import connected_components
from schemefit.llm.decontaminate import find_contamination
from schemefit.llm.jobs import near_duplicate_census
from schemefit.llm.line_dedup import dedup_lines
from schemefit.llm.near_duplicates import near_duplicate_groups
from schemefit.llm.quality_rules import rate_quality
from schemefit.llm.storage import read_table
from schemefit.llm.token_counts import count_tokens

LONG = "word " * 30_000
SHARED = "This line stands in several documents, Word for word."
ODD = [None, "", " \n\t", "a", "é" * 700 + " x\x1c y", "x" * 5000, "'s 12 ½  \u0085!? <|endoftext|>\r\n  z", "\U0001f600 ok", LONG]


def lower_ascii(text):
    return (text or "").encode().lower().decode()


@pytest.fixture
def odd_docs(spark):
    """Odd texts, each twice, with a column named like a result."""
    rows = [(i, text, "en", "s", -1) for i, text in enumerate(ODD + ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens int")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)


def test_shared_lines(spark):
    texts = {
        1: f"first\n {SHARED} \nlast", 2: f"{SHARED.upper()}\n{SHARED}", 3: None, 4: f"x\n{SHARED}\n{SHARED}\n",
        5: "This line stands in two documents only.", 6: "This line stands in two documents only.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(docs).collect()}
    assert got == {
        1: ("first\nlast", 3, 1), 2: ("", 2, 2), 3: ("", 1, 0), 4: (texts[4], 4, 0), 5: (texts[5], 1, 0), 6: (texts[6], 1, 0),
    }


def test_a_line_in_most_rows_is_split(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", f"concat('{SHARED}', '\n', id) AS text")
    kept = dedup_lines(docs).where("n_dropped = 0").collect()
    assert [r.doc_id for r in kept] == [2999]


def test_encoding_equals_the_library(spark, odd_docs):
    ranks = byte_bpe.read_ranks(byte_bpe.default_vocabulary())
    library = tiktoken.Encoding("own", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_documents(odd_docs).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(row.text or "") and row.n_tokens == len(ids)
        assert library.decode(ids) == (row.text or "")
    digests = byte_bpe.round_trip_digests(odd_docs).select("doc_id", "decoded_sha256").collect()
    assert all(d == hashlib.sha256((ODD[i % len(ODD)] or "").encode()).hexdigest() for i, d in digests)


def test_tree_reduction_equals_direct_merges():
    bpe = byte_bpe.TreeBpe(byte_bpe.read_ranks(byte_bpe.default_vocabulary()))
    rng = np.random.default_rng(5)
    for _ in range(300):
        piece = bytes(rng.choice(list(b"aeinrst-"), rng.integers(33, 400)))
        assert bpe.reduce(piece) == bpe._merge(piece)
        assert bpe.decode(bpe.reduce(piece)) == piece


def test_token_counts_equal_the_library(odd_docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in count_tokens(odd_docs).collect():
        text = ODD[row.doc_id % len(ODD)] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 1024)


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base), " ".join(base).upper(), None, "", "one two", "One  two", "one three"]
    for _ in range(150):
        words = list(base)
        for at in rng.integers(0, len(words), rng.integers(1, 9)):
            words[at] = f"v{rng.integers(1000)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"u{rng.integers(50)}" for _ in range(n)) for n in rng.integers(1, 40, 60)]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [
        (7, text("a")), (7, text("a")), (3, text("b")), (3, text("c")), (None, text("d")), (None, text("d")),
        (None, text("a")), (9, text("e")), (8, text("e") + " more"), (None, text("f")),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    expected = sorted([(7, text("a")), (3, text("b")), (3, text("c")), (None, text("d")), (8, text("e") + " more"), (None, text("f"))], key=str)
    for table in (docs, read_table(spark, str(tmp_path), "documents")):
        kept = corpus_pipeline.keep_one_of_each_group(spark, table, str(tmp_path)).collect()
        assert sorted(map(tuple, kept), key=str) == expected
    census = near_duplicate_census(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in census) == sorted([
        ("7", "7", True), ("7", "7", False), ("None", "7", False), ("3", "3", True), ("3", "3", True), ("None", "None", True),
        ("None", "None", False), ("8", "8", True), ("9", "8", False), ("None", "None", True),
    ])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_secrets():
    # Made-up credentials; the checksum is computed for them here.
    body = "abcdefghijKLMNOPQRST0123456789"
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secret_scan.BASE62[digit] + digits
    good, bad = f"ghp_{body}{digits}", f"ghp_{body}000000"
    key = "AKIA" + "Q2" * 8
    text = f"é PassWord = 'abc123' token:x secret=token=abcdef {key} {'0a' * 12} {good} {bad} {'0a' * 11}"
    found = secret_scan.find_secrets(secret_scan.keyword_automaton(), text)
    spans = [(kind, text[a:b]) for a, b, kind in found]
    assert spans == [
        ("assign", "PassWord = 'abc123"), ("assign", "secret=token=abcdef"), ("access", key), ("hex", "0a" * 12), ("github", good),
    ]


def test_contamination_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    word = lambda: "abcdefgh"[rng.integers(8)] * int(rng.integers(1, 3))
    items = [("q1", " ".join(word() for _ in range(14))), ("q2", "Zebra, über?"), ("q3", None), (None, "lone item words"), ("q1", "..")]
    texts = [None, "", "a zebra Über x", items[0][1].upper() + "! end", "lone-item words", "zebra"] + [
        " ".join(word() for _ in range(n)) for n in (9, 300, 5000)
    ]
    texts.append(texts[-1] + " " + items[0][1])
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(t))
    patterns = defaultdict(set)
    for item, text in items:
        words = find(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            patterns[tuple(words[i : i + 10])].add(item)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items + items, "item_id string, text string")
    for row in find_contamination(docs, benchmark).collect():
        words, hit, found = find(texts[row.doc_id]), set(), set()
        for pattern, ids in patterns.items():
            for i in range(len(words) - len(pattern) + 1):
                if tuple(words[i : i + len(pattern)]) == pattern:
                    hit |= set(range(i, i + len(pattern)))
                    found |= ids - {None}
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(words), len(hit), sorted(found), bool(hit))


def test_main_text():
    story = "The story of the town and of the river is one that all of us have heard in the long winter nights."
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body><header><h1>Site</h1></header>
      <nav><a href=x>Home</a></nav><div class="cookie-notice">We use the cookies of the site and of all the others in the world.</div>
      <article><h1>Head&amp;line</h1><p>{story}<p>Short   <b>bo</b>ld.<br>End.</p><script>"</p>"</script>
      <div class="comments"><p>{story}</p></div></article>
      <aside>{story}</aside><form>Name</form><!-- <p>{story}</p> --><footer>&copy; all of the rights</footer></body></html>"""
    assert html_text.extract(page) == f"Head&line {story} Short bold. End."
    plain = f"<div><a href=1>One</a> <a href=2>Two</a></div><div>{story}</div><div>So it was.</div>"
    assert html_text.extract(plain) == f"{story} So it was."
    assert [html_text.extract(p) for p in (None, "", "<p", "<p>")] == ["", "", "<p", ""]


def test_main_text_in_languages_without_stop_words():
    russian = "Старый город стоит на берегу широкой реки, и каждую зиму его жители рассказывают одну и ту же историю."
    chinese = "这座古老的城市坐落在一条宽阔的河流岸边，每年冬天居民们都会讲述同一个故事。"
    polish = "Stare miasto leży nad brzegiem szerokiej rzeki, gdzie każdej zimy mieszkańcy opowiadają tę samą historię."
    for story in (russian, chinese, polish):
        text = f"<p>{story}</p>" * 5
        whole = " ".join([story] * 5)
        assert html_text.extract(f"<article><h1><a href=x>Title</a></h1>{text}</article>") == whole
        assert html_text.extract(f"<div><a href=1>One</a> <a href=2>Two</a></div>{text}") == whole
    english = "The story of the town and of the river is one that all of us have heard in the long winter nights."
    code = "<pre>" + "total = total + value[index]; " * 4 + "</pre>"
    page = f"<article><h1><a href=x>Title</a></h1>{code * 3}<p>{english * 9}</p></article>"
    assert html_text.extract(page).count("total = total") == 12
    assert html_text.extract("<article><h2><a href=x>Title</a></h2><p>Short.</p><p>Also short.</p></article>") == "Short. Also short."


def test_class_names_that_only_resemble_boilerplate():
    story = "The story of the town and of the river is one that all of us have heard in the long winter nights."
    other = story.replace("town", "city")
    for opening, end in (
        ('<main class="content has-sidebar">', "</main>"), ('<article class="post comments-open">', "</article>"),
        ('<section id="related-work">', "</section>"), ('<main class="search">', "</main>"),
        ('<div class="page sidebar"><div id=banner><main>', "</main></div></div>"), ('<div class="widget"><article>', "</article></div>"),
    ):
        assert html_text.extract(f"{opening}<p>{story}</p>{end}") == story
    for name in ("sidebar", "post sidebar", "site-footer", "comments-area", "widget_3", "related-posts"):
        assert html_text.extract(f'<article><p>{story}</p></article><div class="{name}"><p>{other}</p></div>') == story
    answers = f'<div id="comments"><article class="comment"><p>{other}</p></article></div>'
    assert html_text.extract(f"<article><p>{story}</p></article>{answers}") == story
    assert html_text.extract(f"<main><article><p>{story}</p></article>{answers}</main>") == story
    assert html_text.extract(f"<main><p>{story}</p>{answers}</main>") == story


def test_licenses(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"
    texts = {
        1: "Some words\nReleased under the MIT License.\nMore", 2: None, 3: "no notice", 4: mit + ".",
        5: "Licensed under the Apache License, Version 2.0.\nThis work is licensed under CC BY-SA 4.0.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.licenses, r.license_sentences) for r in license_scan.scan_licenses(docs).collect()}
    assert got[1] == (["MIT"], ["name:MIT"]) and got[2] == got[3] == ([], []) and got[4] == ([], [])
    assert got[5] == (["Apache-2.0", "CC-BY-SA-4.0"], ["name:Apache-2.0", "name:CC-BY-SA-4.0"])


def test_licenses_in_their_usual_wrapping(spark):
    mit = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    endorse = """
3. Neither the name of Some Company Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    advertising = """
3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by the organization."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    cases = [
        (mit, ["MIT"]), (apache, ["Apache-2.0"]), (bsd, ["BSD-2-Clause"]), (bsd + endorse, ["BSD-3-Clause"]),
        (bsd + advertising + endorse, ["BSD-4-Clause"]), (isc, ["ISC"]), (isc.split(", provided")[0] + ".", ["0BSD"]), (mpl, ["MPL-2.0"]),
        (gpl.format("", 3), ["GPL-3.0-or-later"]), (gpl.format("Lesser ", 2.1), ["LGPL-2.1-or-later"]),
        (gpl.format("Affero ", 3), ["AGPL-3.0-or-later"]),
        ("This file is free software; you can redistribute it and/or modify it\nunder the terms of the GNU General Public License version 2 as\n"
         "published by the Free Software Foundation.", ["GPL-2.0"]),
        ("This is free and unencumbered software released into the public\ndomain.", ["Unlicense"]),
        ("This work is dedicated to the\nPublic Domain.", ["Public-Domain"]),
        ("This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("This project is licensed under the MIT License - see the LICENSE file.", ["MIT"]),
        ("Apache License\n   Version 2.0, January 2004", ["Apache-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["GPL-3.0"]),
        ("This project is not licensed under the MIT License.", []),
        ("SPDX-License-Identifier: (MIT OR apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0", ["Apache-2.0", "GPL-2.0", "MIT"]),
        ("SPDX-License-Identifier: Zlib\nSome text", ["Zlib"]),
    ]
    wrappings = [
        lambda text: text,
        lambda text: text.replace("\n", "\r\n"),
        lambda text: "/*\n" + "\n".join(f" * {line}".rstrip() for line in text.split("\n")) + "\n */\nint x;",
        lambda text: "\n".join(f"# {line}".rstrip() for line in text.split("\n")) + "\n\nimport os",
        lambda text: "\n".join(f"// {line}" for line in text.split("\n")),
    ]
    rows = [(i, wrap(text)) for i, (text, _) in enumerate(cases) for wrap in wrappings]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    wrong = [(r.text, r.licenses, r.license_sentences) for r in found if r.licenses != cases[r.doc_id][1]]
    assert wrong == []


def test_toxicity_on_held_out_rows():
    rng = np.random.default_rng(4)
    insults = ["clod", "dolt", "oaf"]
    texts, labels = [], []
    for i in range(900):
        words = [f"w{rng.integers(400)}" for _ in range(60)]
        rude, junk = i % 5 == 0, i % 4 == 0
        words += list(rng.choice(insults, 2)) * rude + ["###x"] * junk
        texts.append(" ".join(rng.permutation(words)))
        labels.append((junk, rude))
    documents = toxicity.distinct_words(pa.array(texts))
    chain = toxicity.ClassifierChain.fit(documents[:600], np.array(labels[:600], int), ("junk", "rude"))
    p = chain.predict(documents[600:])
    verdicts = p >= [model.cut for model in chain.models]
    assert (verdicts == np.array(labels[600:])).mean(0).min() > 0.97


def test_quality_rules_reject_junk_only(spark):
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("aeinrst"), rng.integers(2, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.integers(12, 300))), "en", "s1" if i % 3 else None) for i in range(900)]
    junk = [(1000 + i, " ".join(word() + "&&&" for _ in range(80)), "en", "s1") for i in range(60)]
    few = [(2000, "too short", "en", "s1"), (2001, "a b c d e f " * 20, None, "s1"), (2002, None, None, None)]
    docs = spark.createDataFrame(rows + junk + few, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in rate_quality(docs).where("kept").collect()}
    assert not kept & {r[0] for r in junk + few} and len(kept & {r[0] for r in rows}) >= 895


def test_odd_and_empty_tables(odd_docs, no_docs):
    operators = [
        dedup_lines, byte_bpe.encode_documents, byte_bpe.round_trip_digests, count_tokens, near_duplicate_groups,
        secret_scan.scan_secrets, license_scan.scan_licenses, quality_rules.rate_quality,
        lambda docs: find_contamination(docs, docs.selectExpr("doc_id AS item_id", "text")),
    ]
    for operator in operators:
        assert operator(odd_docs).count() == 2 * len(ODD)
        assert operator(no_docs).count() == 0


def test_vocabulary_file_is_read(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(base64.b64encode(b"ab") + b" 7\n")
    assert byte_bpe.read_ranks(str(path)) == {b"ab": 7}
