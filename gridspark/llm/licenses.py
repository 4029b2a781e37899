"""License scan: ordered signature rules over the words of a text.

A rule is a regular expression over lower-cased words joined by single
spaces, with a keyword that must occur before the expression is tried, a
priority and a confidence. Texts without any keyword are never split into
words. Where detections overlap, one that lies within another is dropped, and
of two that cover the same words the rule of higher priority stays.

Each text is scanned where it lies, with DataFrame expressions only: nothing
is shuffled or joined.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import lower_ascii

# What a lower-cased word consists of: digits, a-z and everything outside ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Exact phrases and the label that each gives.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label: (keyword, expression for the license's name).
LICENSES = {
    "0bsd": ("0bsd", "0bsd"),
    "afl-3": ("academic free", "academic free license( version)?( v ?| )3( 0)?"),
    "agpl-3": ("affero", "(gnu )?affero general public license( version)?( v ?| )3( 0)?"),
    "apache-1.1": ("apache", "apache (software )?license( version)?( v ?| )1 1"),
    "apache-2": ("apache", "apache (software )?license( version)?( v ?| )2( 0)?"),
    "artistic-2": ("artistic", "artistic license( version)?( v ?| )2( 0)?"),
    "bsd-2-clause": ("bsd", "(simplified bsd|bsd 2 clause|2 clause bsd|freebsd)( license)?"),
    "bsd-3-clause": ("bsd", "(new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)( license)?"),
    "bsd-4-clause": ("bsd", "(original bsd|bsd 4 clause|4 clause bsd)( license)?"),
    "bsl-1": ("boost", "boost software license(( version)?( v ?| )(1 0))?"),
    "cc-by": ("attribution", "(creative commons )?attribution( 2 0| 3 0| 4 0)( international| unported| generic)?"),
    "cc-by-4": ("cc by", "cc by( 2 0| 2 5| 3 0| 4 0)"),
    "cc-by-nc": ("cc by nc", "cc by nc( 2 0| 2 5| 3 0| 4 0)?"),
    "cc-by-nc-nd": ("cc by nc nd", "cc by nc nd( 2 0| 2 5| 3 0| 4 0)?"),
    "cc-by-nc-sa": ("cc by nc sa", "cc by nc sa( 2 0| 2 5| 3 0| 4 0)?"),
    "cc-by-nd": ("cc by nd", "cc by nd( 2 0| 2 5| 3 0| 4 0)?"),
    "cc-by-sa": ("cc by sa", "cc by sa( 2 0| 2 5| 3 0| 4 0)?"),
    "cc0-1": ("cc0", "cc0( 1 0)?( universal)?"),
    "cddl-1": ("common development", "common development and distribution license(( version)?( v ?| )(1 0|1 1))?"),
    "cecill-2": ("cecill", "cecill( free software)?( license)?(( version)?( v ?| )(2 0|2 1))?"),
    "cpl-1": ("common public", "common public license(( version)?( v ?| )(1 0))?"),
    "epl-1": ("eclipse", "eclipse public license( version)?( v ?| )1( 0)?"),
    "epl-2": ("eclipse", "eclipse public license( version)?( v ?| )2( 0)?"),
    "eupl-1.2": ("european union", "european union public licen[cs]e(( version)?( v ?| )(1 1|1 2))?"),
    "gfdl-1.3": ("free documentation", "(gnu )?free documentation license(( version)?( v ?| )(1 1|1 2|1 3))?"),
    "gpl-2": ("general public", "(gnu )?general public license( version)?( v ?| )2( 0)?"),
    "gpl-3": ("general public", "(gnu )?general public license( version)?( v ?| )3( 0)?"),
    "gpl": ("gpl", "(gnu )?gpl(( version)?( v ?| )(2|3))?( 0)?"),
    "isc": ("isc", "isc"),
    "lgpl-2.1": ("lesser general", "(gnu )?lesser general public license( version)?( v ?| )2( 1)?"),
    "lgpl-3": ("lesser general", "(gnu )?lesser general public license( version)?( v ?| )3( 0)?"),
    "lppl": ("latex", "latex project public license(( version)?( v ?| )(1 3c?))?"),
    "mit": ("mit", "(mit|expat)"),
    "mpl-1.1": ("mozilla", "mozilla public license( version)?( v ?| )1( 0| 1)"),
    "mpl-2": ("mozilla", "mozilla public license( version)?( v ?| )2( 0)?"),
    "ms-pl": ("microsoft", "microsoft public license"),
    "ms-rl": ("microsoft", "microsoft reciprocal license"),
    "odbl-1": ("open database", "open (data commons )?(open )?database license(( version)?( v ?| )(1 0))?"),
    "ofl-1.1": ("open font", "(sil )?open font license(( version)?( v ?| )(1 0|1 1))?"),
    "osl-3": ("open software", "open software license(( version)?( v ?| )(3 0))?"),
    "postgresql": ("postgresql", "postgresql"),
    "psf-2": ("python", "python software foundation( license)?(( version)?( v ?| )(2))?"),
    "public-domain": ("public domain", "public domain"),
    "ruby": ("ruby", "ruby"),
    "unlicense": ("unlicense", "unlicense"),
    "vim": ("vim", "vim"),
    "wtfpl": ("do what the", "do what the f[a-z]* you want to public license"),
    "zlib": ("zlib", "(zlib|libpng)"),
    "zpl-2": ("zope", "zope public license(( version)?( v ?| )(2 0|2 1))?"),
    "all-rights-reserved": ("rights reserved", "all rights reserved"),
}

# Short names with a version, which may be joined to it: (label, keyword, expression).
SHORT_NAMES = [(label, name, f"(gnu )?{name}( version)?( ?v ?| ){version}") for label, name, version in [
    ("agpl-3", "agpl", "3( 0)?"), ("lgpl-3", "lgpl", "3( 0)?"), ("lgpl-2.1", "lgpl", "2( 1)?"), ("gpl-3", "gpl", "3( 0)?"),
    ("gpl-2", "gpl", "2( 0)?"), ("apache-2", "apache", "2( 0)?"), ("apache-1.1", "apache", "1 1"), ("mpl-2", "mpl", "2( 0)?"),
    ("mpl-1.1", "mpl", "1 1"), ("epl-2", "epl", "2( 0)?"), ("epl-1", "epl", "1( 0)?"), ("eupl-1.2", "eupl", "1 2"),
    ("afl-3", "afl", "3( 0)?"), ("osl-3", "osl", "3( 0)?"), ("artistic-2", "artistic", "2( 0)?")]]

# Sentences of the licenses themselves: (label, keyword, expression).
_GNU = "modify it under the terms of the gnu {} as published by the free software foundation (either )?version {}"
WORDINGS = [
    ("mit", "associated documentation files", "to any person obtaining a copy of this software and associated documentation files"),
    ("bsd-3-clause", "endorse or promote products", "neither the name of .{1,200}? may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("isc", "with or without fee", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("zlib", "authors be held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("bsl-1", "accompanying documentation covered", "obtaining a copy of the software and accompanying documentation covered by this license"),
    ("agpl-3", "affero", _GNU.format("affero general public license", 3)),
    ("lgpl-3", "lesser general", _GNU.format("lesser general public license", 3)),
    ("lgpl-2.1", "lesser general", _GNU.format("lesser general public license", "2 1")),
    ("gpl-3", "general public", _GNU.format("general public license", 3)),
    ("gpl-2", "general public", _GNU.format("general public license", 2)),
]

# (confidence, expression around a name): earlier ones have priority.
NOTICES = [
    (0.95, "licen[cs]ed under (the )?(terms of )?(the )?{}( licen[cs]e)?"),
    (0.9, "(released|distributed|available|published) under (the )?(terms of )?(the )?{} licen[cs]e"),
    (0.8, "licen[cs]e {}"),
    (0.7, "{} licen[cs]ed?"),
]
# Names that say by themselves that a text is licensed.
_SPEAKING = r"licen\[?[cs]|^cc|rights|domain"
# Names that mean something else without the word license.
_NOT_ALONE = {"bsd-2-clause": ("|freebsd", ""), "psf-2": ("( license)?", " license")}


def signature_rules() -> list[tuple[str, str, int, str, float]]:
    """All rules: (keyword, expression, priority, label, confidence)."""
    rules = [("spdx", "spdx license identifier " + re.sub("[-.]", " ", label) + "( 0)?( only| or later)?", label, 1.0)
             for label in LICENSES]
    rules += [(word, text, label, 0.95) for label, word, text in WORDINGS]
    names = [*SHORT_NAMES, *((label, word, name) for label, (word, name) in LICENSES.items())]
    rules += [(word, notice.format(f"({name})"), label, sure) for sure, notice in NOTICES for label, word, name in names]
    rules += [(word, name.replace(*_NOT_ALONE.get(label, ("", ""))), label, 0.6) for label, (word, name) in LICENSES.items()
              if re.search(_SPEAKING, name)]
    return [(word, f"(?<= ){text}(?= )", i, label, sure) for i, (word, text, label, sure) in enumerate(rules)]


def sign_of(keyword: str, expression: str) -> str:
    """What a text must contain for a rule to match: "licen" if the expression demands it outside all groups, else the keyword."""
    while (less := re.sub(r"\([^()]*\)", "", expression)) != expression:
        expression = less
    return "licen" if "licen" in expression else keyword


def _may_contain(low: Column, sign: str) -> Column:
    """Whether the words of ``sign`` follow each other in ``low`` with anything but letters and digits between."""
    words = sign.split()
    found = F.contains(low, F.lit(max(words, key=len)))
    return found & low.rlike(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+".join(words)) if len(words) > 1 else found


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _detections(line: Column, rules: Column) -> Column:
    """Where the rules match in ``line``: an array of (start, before_end, priority, label, sure).

    Every match is marked in the line, which is then cut into words once for each rule that matches.
    """
    def places(rule: Column) -> Column:
        marked = F.split(F.regexp_replace(line, rule["pattern"], F.lit("\x01$0")), F.lit(" "), F.lit(-1))
        starts = F.filter(F.transform(marked, lambda word, i: F.when(F.startswith(word, F.lit("\x01")), i - 1)),
                          lambda i: i.isNotNull())

        def place(start: Column, text: Column) -> Column:
            # Ends are negative so that of two detections with one start the longer sorts first.
            return F.struct(start.alias("start"), (-start - _spaces(text) - 1).alias("minus_end"),
                            rule["priority"].alias("priority"), rule["label"].alias("label"), rule["sure"].alias("sure"))

        return F.zip_with(starts, F.regexp_extract_all(line, rule["pattern"], F.lit(0)), place)

    tried = F.filter(rules, lambda r: F.contains(line, r["keyword"]) & F.rlike(line, r["pattern"]))
    return F.flatten(F.transform(tried, places))


def _outermost(detections: Column) -> Column:
    """``detections`` without those that lie within another."""
    kind = "array<struct<start:int,minus_end:int,priority:int,label:string,sure:double>>"
    start = F.struct(F.lit(1).alias("minus_end"), F.array().cast(kind).alias("kept"))

    def step(state: Column, d: Column) -> Column:
        within = d["minus_end"] >= state["minus_end"]
        return F.when(within, state).otherwise(
            F.struct(d["minus_end"].alias("minus_end"), F.concat(state["kept"], F.array(d)).alias("kept")))

    return F.aggregate(F.array_sort(detections), start, step, lambda s: s["kept"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """For each row of ``docs``, the licenses that its whole text names.

    Returns doc_id, n_words, n_base (places where one of ``phrases`` stands),
    first_word and last_word (their smallest and largest first word, counted
    from 0, else null), base_labels, labels (those of the rules too), score
    (the confidence of the surest detection, 0 without one) and detections. A
    null or empty text has no words and no labels.
    """
    rules = signature_rules()
    table = F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(p).alias("pattern"), F.lit(i).alias("priority"),
                               F.lit(n).alias("label"), F.lit(s).alias("sure")) for k, p, i, n, s in rules])
    text = F.coalesce(F.col(text_col), F.lit(""))
    low = F.lower(text)
    gate = reduce(Column.__or__, [_may_contain(low, sign) for sign in sorted({sign_of(k, p) for k, p, *_ in rules} | {*phrases})])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.regexp_count(text, F.lit(_ANY_CASE_WORD)).cast("long").alias("n_words"),
                       F.when(gate, F.regexp_extract_all(lower_ascii(text), F.lit(_WORD), F.lit(0)))
                       .otherwise(F.array().cast("array<string>")).alias("words"))

    def stands(phrase: str):
        parts = phrase.split()

        def at(word: Column, i: Column) -> Column:
            here = word == parts[0]
            for k, part in enumerate(parts[1:], 1):
                here = here & (F.get(F.col("words"), i + k) == part)
            return F.when(here, F.struct(i.cast("long").alias("at"), F.lit(phrases[phrase]).alias("label")))

        return F.filter(F.transform(F.col("words"), at), lambda x: x.isNotNull())

    rows = rows.select("doc_id", "n_words", F.concat(*[stands(p) for p in phrases]).alias("base"),
                       F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("line"))
    rows = rows.select("doc_id", "n_words", "base", _outermost(_detections(F.col("line"), table)).alias("detections"))
    base = F.transform("base", lambda b: b["label"])
    found = F.transform("detections", lambda d: d["label"])
    sure = F.coalesce(F.array_max(F.transform("detections", lambda d: d["sure"])), F.lit(0.0))
    return rows.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["at"])).alias("first_word"),
        F.array_max(F.transform("base", lambda b: b["at"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, found))), ",").alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(sure).alias("score"), "detections")
