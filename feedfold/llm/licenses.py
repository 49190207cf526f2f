"""License detection with ordered signature rules, in built-in functions alone.

A text becomes its words with one space between.  A license family's rules are tried only where
one of the family's keywords stands in the text.  Each match is an interval of words.  Where intervals
overlap, one inside another goes, and of two that cross the one with the higher priority stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose places are always reported, whatever else matches there.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

#: Label, keywords, and pattern of the license's name.  Each text that fits the pattern has one of the
#: keywords as whole words, or as the beginning of a word where it ends in ``*``.
FAMILIES = (
    ("mit", "mit", r"mit(?: x11)?"),
    ("x11", "x11", r"x11"),
    ("isc", "isc", r"isc"),
    ("0bsd", "bsd|0bsd", r"(?:0bsd|0 clause bsd|bsd zero clause|zero clause bsd)"),
    ("bsd-2-clause", "bsd", r"(?:(?:2 clause|two clause|simplified|freebsd) bsd|bsd (?:2|two) clause)"),
    ("bsd-3-clause", "bsd", r"(?:(?:3 clause|three clause|new|modified|revised) bsd|bsd (?:3|three) clause)"),
    ("bsd-4-clause", "bsd", r"(?:(?:4 clause|four clause|original) bsd|bsd (?:4|four) clause)"),
    ("bsd", "bsd", r"bsd(?: style)?"),
    ("mit-0", "mit", r"mit 0"),
    ("apache", "apache", r"apache(?: software)?"),
    ("apache-1.1", "apache", r"apache (?:software )?(?:license )?(?:version |v ?)?1 1"),
    ("apache-2", "apache|asl", r"(?:asl|apache) (?:software )?(?:license )?(?:version |v)?2(?: 0)?"),
    ("gpl-2", "gpl*", r"(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl*", r"(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    ("gpl", "general public|gpl", r"(?:gnu )?(?:general public|gpl)"),
    ("lgpl-2", "lgpl*", r"(?:gnu )?lgpl ?(?:version |v ?)?2(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl*", r"(?:gnu )?lgpl ?(?:version |v ?)?2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl*", r"(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lesser general public|lgpl", r"(?:gnu )?(?:lesser general public|lgpl)"),
    ("agpl-3", "agpl*", r"(?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    ("agpl", "affero|agpl", r"(?:gnu )?(?:affero general public|agpl)"),
    ("fdl", "free documentation|gfdl", r"(?:gnu )?(?:free documentation|gfdl)(?: 1 [123])?(?: only| or later)?"),
    ("mpl-1.1", "mpl*", r"mpl ?(?:version |v ?)?1 1"),
    ("mpl-2", "mpl*", r"mpl ?(?:version |v ?)?2(?: 0)?"),
    ("mpl", "mozilla|mpl", r"(?:mozilla public|mpl)"),
    ("epl-1", "epl*", r"epl ?(?:version |v ?)?1(?: 0)?"),
    ("epl-2", "epl*", r"epl ?(?:version |v ?)?2(?: 0)?"),
    ("epl", "eclipse|epl", r"(?:eclipse public|epl)"),
    ("cddl", "cddl|common development", r"(?:common development and distribution|cddl)(?: 1 [01])?"),
    ("eupl", "european union|eupl", r"(?:european union public|eupl)(?: v?1 [12])?"),
    ("artistic-2", "artistic", r"artistic 2(?: 0)?"),
    ("artistic", "artistic", r"(?:perl )?artistic"),
    ("boost", "bsl", r"bsl 1 0"),
    ("boost", "boost", r"boost software(?: license (?:version )?1 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python", "python|psf", r"(?:psf|python software foundation|python)(?: 2 0)?"),
    ("php", "php", r"php(?: 3 01)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: 2)?"),
    ("openssl", "openssl", r"openssl"),
    ("sil-ofl", "ofl", r"(?:sil )?ofl(?: 1 1)?"),
    ("cc0", "cc0|creative commons zero", r"(?:creative commons zero|cc0)(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", r"cc by(?! (?:nc|sa|nd))(?: [1234] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1234] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1234] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?! (?:sa|nd))(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1234] [05])?"),
    ("cc-by", "attribution", r"creative commons attribution(?! (?:non|share|no))(?: [1234] [05])?(?: international)?"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike(?: [1234] [05])?(?: international)?"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial(?: [1234] [05])?(?: international)?"),
)

#: Label, keywords, name and version of licenses whose version follows the word license.
VERSIONS = (
    ("apache-1.1", "apache", r"apache(?: software)?", r"1 1"),
    ("apache-2", "apache", r"apache(?: software)?", r"2(?: 0)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public", r"2(?: 0)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public", r"3(?: 0)?"),
    ("lgpl-2", "lesser general public", r"(?:gnu )?lesser general public", r"2(?: 0)?"),
    ("lgpl-2.1", "lesser general public", r"(?:gnu )?lesser general public", r"2 1"),
    ("lgpl-3", "lesser general public", r"(?:gnu )?lesser general public", r"3(?: 0)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public", r"3(?: 0)?"),
    ("fdl", "free documentation", r"(?:gnu )?free documentation", r"1 [123]"),
    ("mpl-1.1", "mozilla", r"mozilla public", r"1 1"),
    ("mpl-2", "mozilla", r"mozilla public", r"2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public", r"1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public", r"2(?: 0)?"),
    ("eupl", "european union", r"european union public", r"1 [12]"),
    ("artistic-2", "artistic", r"artistic", r"2(?: 0)?"),
)

#: Phrasings around a name (marked NAME), their priority and confidence, the surest first.
PHRASINGS = (
    (r"spdx license identifier NAME", 5, 1.0),
    (r"(?:licensed|released|distributed|published|provided|available) under (?:the )?(?:terms of (?:the )?)?NAME"
     r"(?: licen[cs]e)?", 4, 0.95),
    (r"(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?NAME(?: licen[cs]e)?", 3, 0.9),
    (r"NAME licen[cs]e", 2, 0.8),
    (r"licen[cs]e(?: is)? (?:the )?NAME", 1, 0.6),
)

#: Phrasings around a name with its version, which also stands alone.
VERSIONED_PHRASINGS = (
    (r"(?:licensed|released|distributed|published|provided|available) under (?:the )?(?:terms of (?:the )?)?NAME", 4, 0.95),
    (r"(?:subject to|governed by|covered by) (?:the )?(?:terms of (?:the )?)?NAME", 3, 0.9),
    (r"NAME", 2, 0.8),
)

#: Label, keywords, sentence of the license's own text, priority and confidence.
SENTENCES = (
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy", 5, 0.95),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee", 5, 0.95),
    ("bsd", "binary forms", r"redistribution and use in source and binary forms with or without modification are permitted", 5, 0.9),
    ("gpl", "free software", r"this (?:program|library) is free software you can redistribute it and or modify it", 5, 0.85),
    ("public-domain", "public domain", r"(?:released into|dedicated to|placed in|in) the public domain", 2, 0.8),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved", 1, 0.5),
)


def plain_words(text: Column) -> Column:
    """The words with one space before, between and after them; null counts as empty."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), NOT_WORD, " ")


def _gates(keywords: str) -> list[str]:
    """What to look for in plain words: each keyword with the spaces around it."""
    return [f" {k[:-1]}" if k.endswith("*") else f" {k} " for k in keywords.split("|")]


def _rules() -> Column:
    """All names as one constant, each with its rules, grouped by the keywords that gate them."""
    gated: dict[str, list[tuple[str, list[tuple[str, str, int, float]]]]] = {}
    later = "(?: only| or (?:any )?later(?: version)?)?"
    named = [(label, keywords, name, PHRASINGS) for label, keywords, name in FAMILIES]
    named += [(label, keywords, f"{name} licen[cs]e (?:version |v ?)?{version}{later}", VERSIONED_PHRASINGS)
              for label, keywords, name, version in VERSIONS]
    named += [(label, keywords, sentence, (("NAME", priority, sure),)) for label, keywords, sentence, priority, sure in SENTENCES]
    for label, keywords, name, phrasings in named:
        rules = [(label, phrasing.replace("NAME", name), priority, sure) for phrasing, priority, sure in phrasings]
        gated.setdefault(keywords, []).append((name, rules))
    return F.array(*(
        F.struct(F.array(*map(F.lit, _gates(keywords))).alias("keywords"), F.array(*(
            F.struct(F.lit(f"(?i) (?:{name}) ").alias("name"), F.array(*(
                F.struct(F.lit(label).alias("label"), F.lit(f"(?i)(?<= )(?:{pattern})(?= )").alias("pattern"),
                         F.lit(priority).alias("priority"), F.lit(sure).alias("sure"))
                for label, pattern, priority, sure in rules)).alias("rules"))
            for name, rules in names)).alias("names"))
        for keywords, names in gated.items()))


def _places(words: Column, pattern: Column) -> Column:
    """First and last word, counted from 0, of each match of a pattern in plain words."""
    marked = F.split(F.regexp_replace(words, pattern, F.lit("\x01$0\x02")), " ")
    numbered = F.transform(marked, lambda w, i: F.struct((i - 1).alias("at"), w.alias("w")))
    starts = F.transform(F.filter(numbered, lambda x: x["w"].startswith("\x01")), lambda x: x["at"])
    ends = F.transform(F.filter(numbered, lambda x: x["w"].endswith("\x02")), lambda x: x["at"])
    return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def _detections(words: Column) -> Column:
    """All matches of the rules whose keyword, and then whose name, stands in the text."""
    folded = F.lower(words)
    tried = F.filter(_rules(), lambda g: F.exists(g["keywords"], lambda k: F.contains(folded, k)))
    names = F.filter(F.flatten(F.transform(tried, lambda g: g["names"])), lambda n: F.rlike(words, n["name"]))
    rules = F.flatten(F.transform(names, lambda n: n["rules"]))
    hit = F.filter(rules, lambda r: F.rlike(words, r["pattern"]))
    return F.flatten(F.transform(hit, lambda r: F.transform(_places(words, r["pattern"]), lambda p: F.struct(
        p["first"].alias("first"), p["last"].alias("last"), r["priority"].alias("priority"),
        r["label"].alias("label"), r["sure"].alias("sure")))))


def _phrase_places(phrase: str, label: str) -> Column:
    """Where a phrase begins in ``words``, each place with its label."""
    return F.transform(_places(F.col("words"), F.lit(f"(?i)(?<= ){phrase}(?= )")), lambda p: F.struct(
        p["first"].cast("long").alias("first"), F.lit(label).alias("label")))


SPAN = "struct<first:int,last:int,priority:int,label:string,sure:double>"


def _resolved(found: Column) -> Column:
    """Detections left when contained ones, and the weaker of crossing ones, are suppressed."""
    ordered = F.array_sort(found, lambda a, b: F.coalesce(
        *(F.when(x < y, -1).when(x > y, 1) for x, y in (
            (a["first"], b["first"]), (b["last"], a["last"]), (b["priority"], a["priority"]), (a["label"], b["label"]))),
        F.lit(0)))
    start = F.struct(F.array().cast(f"array<{SPAN}>").alias("done"), F.lit(None).cast(SPAN).alias("open"))

    def step(state: Column, new: Column) -> Column:
        last = state["open"]
        passed = F.struct(F.concat(state["done"], F.array(last)).alias("done"), new.alias("open"))
        return (F.when(last.isNull(), F.struct(state["done"].alias("done"), new.alias("open")))
                .when(new["first"] > last["last"], passed)
                .when((new["last"] > last["last"]) & (new["priority"] > last["priority"]),
                      F.struct(state["done"].alias("done"), new.alias("open")))
                .otherwise(state))

    return F.aggregate(ordered, start, step, lambda s: F.when(
        s["open"].isNull(), s["done"]).otherwise(F.concat(s["done"], F.array(s["open"]))))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per row: ``n_words``, ``base`` (places of the fixed phrases) and ``detections`` (spans).

    Spans count words from 0.  A null or empty text has no words and no spans.  Repeated rows are
    searched each; there is no shuffle.
    """
    keywords = sorted({k[1:] for _, names, *_ in (*FAMILIES, *VERSIONS, *SENTENCES) for k in _gates(names)})
    gate = "(?i) (?:" + "|".join(keywords) + ")"
    base = F.concat(*(_phrase_places(phrase, label) for phrase, label in PHRASES))
    nothing = F.array().cast("array<struct<first:bigint,label:string>>")
    spaces = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit("")))
    return (docs.select("doc_id", plain_words(F.col("text")).alias("words"))
            .withColumn("gated", F.rlike("words", F.lit(gate)))
            .select("doc_id", (spaces - 1).cast("long").alias("n_words"),
                    F.when(F.col("gated"), base).otherwise(nothing).alias("base"),
                    F.when(F.col("gated"), _resolved(_detections(F.col("words"))))
                    .otherwise(F.array().cast(f"array<{SPAN}>")).alias("detections")))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that every document names, with the places of the fixed phrases."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    starts = F.transform("base", lambda b: b["first"])
    base_labels = F.transform("base", lambda b: b["label"])
    own_labels = F.transform("detections", lambda d: d["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    sure = F.array_max(F.concat(F.transform("detections", lambda d: d["sure"]), F.transform("base", lambda _: F.lit(0.9)),
                                F.array(F.lit(0.0))))
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        listed(base_labels).alias("base_labels"),
                        listed(F.concat(base_labels, own_labels)).alias("labels"), sure.alias("score"))
