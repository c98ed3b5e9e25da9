"""Finding licence statements with an ordered set of signature rules.

A text is lower-cased and reduced to its words. Each rule is a regular expression over
words with a keyword that any match contains; a rule runs only on texts that have its
keyword. A detection that lies inside a longer one is suppressed, and of several over the
same words the one whose rule comes first stays: "apache license version 2.0" counts as
``apache-2.0``, not also as a mention of ``apache``. Everything is a column expression.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.store import table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that are always reported, with their labels.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Label, keyword, the licence's names, and its versions (words, so "2.0" is "2 0"), if it has any.
LICENSES = [
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e", ["3", "1"]),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public licen[cs]e", ["3", "2 1", "2"]),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e", ["3", "2", "1"]),
    ("apache", "apache", "apache(?: software)? licen[cs]e", ["2 0", "1 1", "1 0"]),
    ("mpl", "mozilla", "mozilla public licen[cs]e", ["2 0", "1 1", "1 0"]),
    ("epl", "eclipse", "eclipse public licen[cs]e", ["2 0", "1 0"]),
    ("cddl", "common development", "common development and distribution licen[cs]e", ["1 1", "1 0"]),
    ("eupl", "european union", "european union public licen[cs]e", ["1 2", "1 1", "1 0"]),
    ("osl", "open software", "open software licen[cs]e", ["3 0", "2 1", "2 0"]),
    ("afl", "academic free", "academic free licen[cs]e", ["3 0", "2 1", "2 0"]),
    ("artistic", "artistic", "artistic licen[cs]e", ["2 0", "1 0"]),
    ("bsl", "boost", "boost software licen[cs]e", ["1 0"]),
    ("cc-by-nc-sa", "cc by", "cc by nc sa", ["4 0", "3 0", "2 5", "2 0"]),
    ("cc-by-nc-nd", "cc by", "cc by nc nd", ["4 0", "3 0", "2 5", "2 0"]),
    ("cc-by-nc", "cc by", "cc by nc", ["4 0", "3 0", "2 5", "2 0"]),
    ("cc-by-nd", "cc by", "cc by nd", ["4 0", "3 0", "2 5", "2 0"]),
    ("cc-by-sa", "cc by", "cc by sa", ["4 0", "3 0", "2 5", "2 0"]),
    ("cc-by", "cc by", "cc by", ["4 0", "3 0", "2 5", "2 0"]),
    ("cc-by", "creative commons", "creative commons attribution", ["4 0", "3 0", "2 5", "2 0"]),
    ("cc0", "creative commons", "creative commons zero", ["1 0"]),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[cs]e", ["1 3", "1 2", "1 1"]),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e", ["1 1", "1 0"]),
    ("odbl", "open database", "open database licen[cs]e", ["1 0"]),
    ("psf", "python software", "python software foundation licen[cs]e", ["2"]),
    ("mit", "mit license", "mit license", []),
    ("mit", "expat", "expat licen[cs]e", []),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd(?: licen[cs]e)?", []),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd(?: licen[cs]e)?", []),
    ("bsd", "bsd", "bsd licen[cs]e", []),
    ("isc", "isc", "isc licen[cs]e", []),
    ("zlib", "zlib", "zlib licen[cs]e", []),
    ("wtfpl", "do what the", "do what the \\w+ you want to public licen[cs]e", []),
    ("unlicense", "unlicense", "(?:the )?unlicense", []),
]
# How a licence is granted or named, most certain first, with the certainty.
CONTEXTS = [("(?:is |are )?(?:released|distributed|licensed|available|published) under (?:the )?(?:terms of )?(?:the )?{}", 1.0),
            ("(?:see|read) the {}", 0.7), ("{}", 0.8)]
# What stands before an id in an SPDX line: the tag, or for later ids of an expression, the tag and other ids.
SPDX = "spdx license identifier"
TAGS = [f"{SPDX} ", f"(?<={SPDX} [a-z0-9 ]{{1,80}} (?:or|and) )"]
# Words of SPDX ids that are not those of the label.
SPDX_IDS = {"psf": "(?:psf|python)", "bsd": "0?bsd"}
# Passages of licence texts: label, keyword, words.
PASSAGES = [
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "source and binary", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2.0", "you may not use this file", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute it and or modify", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in)?to the public domain"),
    ("proprietary", "all rights", "all rights reserved"),
]


def rules() -> list[tuple[str, str, str, float]]:
    """``label, keyword, pattern, certainty`` of every rule, the most specific first."""
    out = [(label, keyword, words, 1.0) for label, keyword, words in PASSAGES]
    for tag in TAGS:
        for label, versions in {label: versions for label, _, _, versions in reversed(LICENSES)}.items():
            name = SPDX_IDS.get(label, label.replace("-", " "))
            out += [(f"{label}-{v.replace(' ', '.')}", SPDX, f"{tag}{name} {v}(?: 0)?(?: only| or later)?", 1.0) for v in versions]
            out.append((label, SPDX, f"{tag}{name}", 0.9))
        # Some write the licence's name instead of its id.
        for label, _, name, versions in LICENSES:
            out += [(f"{label}-{v.replace(' ', '.')}", SPDX, f"{tag}{name}(?: version| v)? v?{v}(?: 0)?", 1.0) for v in versions]
            out.append((label, SPDX, f"{tag}{name}", 0.9))
    for context, certainty in CONTEXTS:
        for label, keyword, name, versions in LICENSES:
            out += [(f"{label}-{v.replace(' ', '.')}", keyword, context.format(f"{name}(?: version| v)? v?{v}(?: 0)?"), certainty) for v in versions]
            out.append((label, keyword, context.format(name), certainty * 0.9))
    return out


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lower, NOT_WORD, " "))


def _spans(words: Column, pattern: Column) -> Column:
    """First and last word (from 0) of each match of ``pattern``, which begins and ends at word borders."""
    marked = F.split(F.regexp_replace(words, F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])")), F.lit("\x01$0\x02")), " ")
    places = F.transform(marked, lambda w, i: F.struct(i.cast("long").alias("i"), w.startswith("\x01").alias("a"), w.endswith("\x02").alias("b")))
    return F.arrays_zip(F.transform(F.filter(places, lambda p: p.a), lambda p: p.i).alias("a"),
                        F.transform(F.filter(places, lambda p: p.b), lambda p: p.i).alias("b"))


def detect(docs: DataFrame) -> DataFrame:
    """Licence statements of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words, base, detections``: the places of the base phrases and, after
    suppression, of all rules, each with label, first and last word and certainty. A null or
    empty text has none; repeated rows are kept; other columns are ignored.
    """
    every = rules()
    keywords = sorted({k for _, k, _, _ in every} | set(BASE))
    literal = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(label).alias("label"), F.lit(k).alias("keyword"), F.lit(p).alias("pattern"),
                                 F.lit(c).alias("certainty")) for n, (label, k, p, c) in enumerate(every)])
    base = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(p).alias("pattern")) for p, label in BASE.items()])
    gate = "(?<![^ ])(?:" + "|".join(map(re.escape, keywords)) + ")"
    text = docs.select("doc_id", _words(F.col("text")).alias("words"))
    gated = text.select("doc_id", "words", F.when(F.col("words") == "", 0).otherwise(
        F.length("words") - F.length(F.translate("words", " ", "")) + 1).cast("long").alias("n_words"), F.col("words").rlike(gate).alias("gated"))
    none = "array<struct<label:string,a:bigint,b:bigint>>"

    def found(rule: Column) -> Column:
        return F.transform(_spans(F.col("words"), rule.pattern), lambda s: F.struct(rule.label.alias("label"), s.a.alias("a"), s.b.alias("b")))

    bases = F.when(F.col("gated"), F.flatten(F.transform(F.filter(base, lambda r: F.col("words").contains(r.pattern)), found)))
    running = F.filter(literal, lambda r: F.col("words").contains(r.keyword))
    hits = F.when(F.col("gated"), F.flatten(F.transform(running, lambda r: F.transform(_spans(F.col("words"), r.pattern), lambda s: F.struct(
        s.a.alias("a"), (-s.b).alias("to"), r.rule.alias("rule"), r.label.alias("label"), r.certainty.alias("certainty"))))))
    # In order of start, longest first, then by rule: what ends no later than something before it lies inside that.
    ordered = F.array_sort(hits)
    reach = F.aggregate(ordered, F.struct(F.lit(-1).cast("long").alias("end"), F.array().cast("array<struct<label:string,a:bigint,b:bigint,certainty:double>>").alias("kept")),
                        lambda s, d: F.when(-d.to <= s.end, s).otherwise(F.struct((-d.to).alias("end"), F.concat(s.kept, F.array(F.struct(
                            d.label.alias("label"), d.a.alias("a"), (-d.to).alias("b"), d.certainty.alias("certainty")))).alias("kept"))), lambda s: s.kept)
    return gated.select("doc_id", "n_words", F.coalesce(bases, F.array().cast(none)).alias("base"),
                        F.coalesce(reach, F.array().cast("array<struct<label:string,a:bigint,b:bigint,certainty:double>>")).alias("detections"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names, where, and how certain the strongest statement is."""
    found = detect(table(spark, tables_dir, "documents"))
    starts = F.transform("base", lambda b: b.a)
    base = F.array_distinct(F.transform("base", lambda b: b.label))
    labels = F.array_union(base, F.transform("detections", lambda d: d.label))
    certainty = F.array_max(F.transform("detections", lambda d: d.certainty))
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), F.concat_ws(",", F.array_sort(base)).alias("base_labels"),
                        F.concat_ws(",", F.array_sort(labels)).alias("labels"),
                        F.coalesce(F.greatest(certainty, F.when(F.size("base") > 0, 0.8)), F.lit(0.0)).alias("score"))
