"""Recognition of licence notices by their sentences, with built-in functions only.

A document is cut into sentences, across line breaks and comment marks.  Each known sentence of a
licence text or notice becomes an identifier, and ordered rules over the sequence of identifiers name
the licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Only texts and sentences with one of these can hold a known sentence.  Single words, as lines break between words.
ANCHORS = ("licen", "copyright", "warrant", "redistribut", "domain", "hereby", "advertising", "endorse")

#: Sentences of licence texts as expressions over normalised text: lower case, words only, one space between.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all "
    "copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and non ?infringement": "as-is",
    "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby "
    "granted(?! provided)": "0bsd-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledge?ment": "bsd-advertising",
    "may (?:not )?be used to endorse or promote products derived from this software without specific prior written "
    "permission": "bsd-endorse",
    "you may not use this file except in compliance with the license": "apache-comply",
    "this work is dedicated to the public domain": "public-domain",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved copyright": "reserved",
}

#: Other ways to write the names below, in the order in which they are replaced.
SYNONYMS = (
    ("licence", "license"),
    (r"(?:\bversion |\bv ?|(?<=gpl)v ?)(?=\d)", " "),
    (r"\b(?:gnu )?(?:lesser|library) general public license(?: lgpl)?\b", "lgpl"),
    (r"\b(?:gnu )?affero general public license(?: agpl)?\b", "agpl"),
    (r"\bgnu general public license(?: gpl)?\b|\bgnu gpl\b", "gpl"),
    (r"(?<=gpl) as published by the free software foundation(?: either)?(?= +\d)", " "),
    (r"(?<=gpl) +([123])(?: ([01]))?\b(?: as published by the free software foundation)?(?: of the license)?", " $1 $2 "),
    (r"(?<=gpl [123]) +([01]?) *(?:or at your option any later version|or any later version|or later)\b", " $1 or later"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\b(?:creative commons zero|cc0)(?: +cc0)?\b", "cc0"),
    (r"(?<=cc by) non ?commercial\b", " nc"),
    (r"(?<=cc by|cc by nc) share ?alike\b", " sa"),
    (r"(?<=cc by|cc by nc) no ?deriv(?:ative)?s\b", " nd"),
    (r" {2,}", " "),
)
#: Licences that notices name in one sentence: normalised name, identifier.
NAMES = {
    "mit license": "MIT",
    "isc license": "ISC",
    "unlicense": "Unlicense",
    **{f"{name} license": "BSD-2-Clause" for name in ("bsd 2 clause", "2 clause bsd", "simplified bsd")},
    **{f"{name} license": "BSD-3-Clause" for name in ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd")},
    **{f"apache {name}2 0": "Apache-2.0" for name in ("license ", "software license ", "")},
    "mozilla public license 2 0": "MPL-2.0",
    "mpl 2 0": "MPL-2.0",
    **{
        f"{name} {written}{' or later' * later}": f"{name.upper()}-{version}{'-or-later' * later}"
        for name, versions in (("gpl", "23"), ("lgpl", "23"), ("agpl", "3"))
        for written, version in [(w, f"{v}.0") for v in versions for w in (v, f"{v} 0")] + [("2 1", "2.1")] * (name == "lgpl")
        for later in (False, True)
    },
    "cc0 1 0": "CC0-1.0",
    **{
        f"cc {terms.replace('-', ' ')} {v[0]} {v[2]}": f"CC-{terms.upper()}-{v}"
        for terms in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
        for v in ("2.0", "2.5", "3.0", "4.0")
    },
}
NAME = rf"\b(?:{'|'.join(sorted(NAMES, key=len, reverse=True))})\b(?! \d\b)"
#: A notice names a licence right after such words at the start of a line or sentence.
OPENING = (
    r"(?:(?:this|these|all|the) (?:\w+ ){1,5}?(?:is|are) )?(?:(?:dual )?licensed under|(?:released|distributed|published|provided|"
    r"(?:made )?available) under|subject to|(?:you (?:can|may) )?redistribute it and or modify it under) "
    r"(?:either )?(?:the )?(?:terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"
)
#: A licence text has its name as its heading, with a date or a scope.
HEADING_END = (
    r" (?:(?:\d+ )?(?:january|february|march|april|may|june|july|august|september|october|november|december) \d{4}|"
    r"universal|international)\b"
)
NOTICE = rf"(?ms)^(?:{OPENING}{NAME}|{NAME}{HEADING_END}).*"

#: What stands before a licence expression, such as ``MIT OR Apache-2.0``, in a line of its own.
TAG = "spdx-license-identifier"
TAG_ID = r"[A-Za-z0-9](?:[\w.+-]*[\w+])?"
TAG_EXPRESSION = rf"(?i)^{TAG}=[\s(]*{TAG_ID}(?:[\s)]+(?:AND|OR|WITH)[\s(]+{TAG_ID})*"

#: Rules in the order in which they apply: a sequence of sentence identifiers and its licence.
#: What a rule has matched is not matched again.  Names that are left then stand for themselves.
RULES = (
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("isc-grant",), "ISC"),
    (("0bsd-grant",), "0BSD"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("name:Apache-2.0", "apache-comply"), "Apache-2.0"),
    (("public-domain",), "Public-Domain"),
    (("unlicense",), "Unlicense"),
)


def _has_anchor(lower_text: Column) -> Column:
    found = F.lit(False)
    for anchor in ANCHORS:
        found = found | F.contains(lower_text, F.lit(anchor))
    return found


def _sentences(text: Column) -> Column:
    """Sentences end at a stop, colon or semicolon before white space and at an empty line, also
    within comments, whose marks are taken off; a licence tag is a sentence up to the end of its line."""
    plain = F.regexp_replace(text, r"(?im)^(?:(?:rem|dnl)\b|[^\p{L}\p{N}\n])+", "")
    tagged = F.regexp_replace(plain, rf"(?i)\b({TAG}):[ \t]*([^\n]*)", "\u0001$1=$2\u0001")
    ends = r"(?i)(?<!\b(?:v|inc|ltd|co|corp))[.!?:;][\"')\]”’]*\s+|\n\s*\n"
    return F.split(F.regexp_replace(tagged, ends, "\u0001"), "\u0001")


def _normalised(sentence: Column) -> Column:
    """Words with one space between them, or a line break where the sentence has one; tags stay."""
    words = F.regexp_replace(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")
    return F.when(F.startswith(F.lower(sentence), F.lit(f"{TAG}=")), sentence).otherwise(F.btrim(words, F.lit(" \n")))


def _across_lines(pattern: str) -> str:
    """``pattern`` with each of its spaces also matching a line break."""
    return pattern.replace(" ", r"[ \n]")


def _tag_identifiers(tag: Column) -> Column:
    """``name:`` and the licence for each one in a tag's expression, without exceptions to it."""
    known = {name.lower(): name for name in [*NAMES.values(), *(name for _, name in RULES)]}
    expression = F.regexp_replace(F.regexp_extract(tag, TAG_EXPRESSION, 0), r"(?i)\sWITH[\s(]+[\w.+-]+", "")
    parts = F.regexp_extract_all(F.substring(expression, len(TAG) + 2, 1 << 30), F.lit(TAG_ID), F.lit(0))
    ids = F.filter(parts, lambda part: ~F.upper(part).isin("AND", "OR", "NONE", "NOASSERTION"))
    plain = F.transform(ids, lambda i: F.regexp_replace(F.regexp_replace(i, "(?i)-only$", ""), r"\+$", "-or-later"))
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(plain, lambda i: F.concat(F.lit("name:"), F.coalesce(F.try_element_at(table, F.lower(i)), i)))


def _identifiers(sentence: Column) -> Column:
    """The identifiers in a normalised sentence, ``unknown`` if it only mentions a licence."""
    marked = sentence
    for known, identifier in SENTENCES.items():
        marked = F.regexp_replace(marked, _across_lines(rf"\b{known}\b"), f"\u0002{identifier}\u0002")
    texts = F.regexp_extract_all(marked, F.lit("\u0002([^\u0002]+)\u0002"), F.lit(1))
    notice = sentence
    for written, name in SYNONYMS:
        notice = F.regexp_replace(notice, _across_lines(written), name)
    named = F.regexp_extract_all(F.regexp_extract(notice, _across_lines(NOTICE), 0), F.lit(_across_lines(NAME)), F.lit(0))
    names = F.create_map(*[F.lit(x) for name, known in NAMES.items() for x in (name, f"name:{known}")])
    found = F.concat(F.transform(named, lambda n: F.try_element_at(names, F.translate(n, "\n", " "))), texts)
    mention = F.when(F.contains(sentence, F.lit("licen")), F.array(F.lit("unknown"))).otherwise(F.array().cast("array<string>"))
    return F.when(F.startswith(F.lower(sentence), F.lit(f"{TAG}=")), _tag_identifiers(sentence)).otherwise(
        F.element_at(F.transform(F.array(found), lambda ids: F.when(F.size(ids) > 0, ids).otherwise(mention)), 1)
    )


def _apply_rules(sequence: Column) -> Column:
    """Match the rules in order against `` id id … `` and collect licences."""
    rules = F.array(*[F.struct(F.lit(f" {'  '.join(ids)} ").alias("ids"), F.lit(name).alias("license")) for ids, name in RULES])
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.replace(state["left"], rule["ids"], F.lit("")).alias("left"),
            F.when(hit, F.array_append(state["found"], rule["license"])).otherwise(state["found"]).alias("found"),
        )

    def finish(state: Column) -> Column:
        named = F.regexp_extract_all(state["left"], F.lit(" name:([^ ]+) "), F.lit(1))
        return F.array_sort(F.array_distinct(F.concat(state["found"], named)))

    return F.aggregate(rules, start, step, finish)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``license_sentences`` and ``licenses`` to ``docs``.

    ``license_sentences`` lists the identifiers of the licence sentences in text order, with
    ``unknown`` for sentences that mention a licence but are not known; ``licenses`` lists the
    licences that the rules find, sorted.  Both are empty for a NULL text.  No row moves.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    candidates = F.filter(_sentences(text), lambda s: _has_anchor(F.lower(s)))
    identifiers = F.flatten(F.transform(F.transform(candidates, _normalised), _identifiers))
    none = F.array().cast("array<string>")
    found = docs.withColumn("license_sentences", F.when(_has_anchor(F.lower(text)), identifiers).otherwise(none))
    sequence = F.array_join(F.transform("license_sentences", lambda i: F.concat(F.lit(" "), i, F.lit(" "))), "")
    return found.withColumn("licenses", F.when(F.size("license_sentences") > 0, _apply_rules(sequence)).otherwise(none))
