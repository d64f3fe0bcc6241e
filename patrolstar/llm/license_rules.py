"""Detect licences in texts by ordered signature rules.

A rule has a label, a keyword, a pattern and a priority.  Only texts that hold
a keyword are normalised and matched, and only against the rules whose keyword
they hold.  Where a find lies inside the find of a better rule, it is dropped.
Everything runs as DataFrame expressions; the few texts with a keyword are
stored in between, so that each is normalised once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstar.llm.storage import stored

# The words of a text: runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases whose every place counts, and their labels.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# A text without any of these names no licence; "cc" counts before "by" only.
KEYWORDS = ("licen", "gpl", "cc by", "commons", "cc0", "bsd", "unencumbered", "hereby", "redistribution", "reserved",
            "domain", "gfdl")
# Identifiers such as MPL-2.0 also stand alone; all but two end in one of these pairs of letters before their version.
IDENTIFIER = "(?:apache|artistic|[dfps]l)"

# Texts are matched in pieces of `CORE` words, each with `MARGIN` words around it:
# no pattern is longer than the margin, and a piece bounds what one match can cost.
CORE, MARGIN = 128, 48

# Licence families by name, with the words that texts use for them and their versions.
GNU = (("agpl", "(?:gnu )?affero general public license|agpl", ("1", "3")),
       ("lgpl", "(?:gnu )?(?:lesser|library) general public license|lgpl", ("2", "2 1", "3")),
       ("gpl", "(?:gnu )?general public license|gpl", ("1", "2", "3")),
       ("gfdl", "gnu free documentation license|gfdl", ("1 1", "1 2", "1 3")))
CREATIVE = (("by", "attribution"), ("by-sa", "attribution share ?alike"), ("by-nd", "attribution no ?deriv(?:ative)?s"),
            ("by-nc", "attribution non ?commercial"), ("by-nc-sa", "attribution non ?commercial share ?alike"),
            ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s"))
CREATIVE_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
VERSIONED = (("apache", "apache(?: software)? license", ("1 0", "1 1", "2 0")),
             ("mpl", "mozilla public license", ("1 0", "1 1", "2 0")),
             ("epl", "eclipse public license", ("1 0", "2 0")),
             ("eupl", "european union public licen[cs]e", ("1 0", "1 1", "1 2")),
             ("cddl", "common development and distribution license", ("1 0", "1 1")),
             ("afl", "academic free license", ("1 1", "1 2", "2 0", "2 1", "3 0")),
             ("osl", "open software license", ("1 0", "1 1", "2 0", "2 1", "3 0")),
             ("artistic", "artistic license", ("1 0", "2 0")),
             ("lppl", "latex project public license", ("1 0", "1 1", "1 2", "1 3")),
             ("ofl", "sil open font license", ("1 0", "1 1")),
             ("bsl", "boost software license", ("1 0",)), ("python", "python license", ("2 0",)),
             ("zpl", "zope public license", ("1 1", "2 0", "2 1")), ("cpl", "common public license", ("1 0",)))
# Identifiers that are licences only behind "SPDX-License-Identifier:", alone or in an expression.
TAGGED = (("mit", "mit"), ("isc", "isc"), ("zlib", "zlib"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("python-2.0", "python 2 0"))
TAG = "spdx license identifier (?:(?:(?!(?:or|and) )[^ ]+ ){1,6}(?:or|and) ){0,6}"
SINGLE = (("isc", "isc license"), ("zlib", "zlib license"), ("unlicense", "this is free and unencumbered software"),
          ("wtfpl", "do what the fuck you want to public license"), ("cc0", "cc0|creative commons zero"),
          ("bsd-2-clause", "(?:2|two) clause bsd|bsd 2 clause|simplified bsd license"),
          ("bsd-3-clause", "(?:3|three) clause bsd|bsd 3 clause|new bsd license|modified bsd license"),
          ("bsd-4-clause", "(?:4|four) clause bsd|bsd 4 clause|original bsd license"), ("0bsd", "0bsd"), ("bsd", "bsd license"),
          ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
          ("mit", "mit license"), ("bsd", "redistribution and use in source and binary forms with or without modification"),
          ("proprietary", "all rights reserved"), ("public-domain", "(?:dedicated to|released into|in) the public domain"))


@dataclass(frozen=True)
class Rule:
    """`pattern` matches normalised words; a smaller `priority` wins."""

    label: str
    keyword: str
    pattern: str
    priority: int


def rules() -> list[Rule]:
    """All signature rules: for each family its versions, with "or later" and
    "only", before the bare name."""
    found = []

    def add(label: str, names: str, tail: str = "", keyword: str | None = None) -> None:
        for name in _alternatives(names):
            found.append(Rule(label, keyword or next(k for k in KEYWORDS if k in name), f" {name}{tail}(?= )", len(found)))

    for (label, names, versions), (suffix, tail) in product(
            GNU, (("-or-later", "(?: or(?: at your option)? any later version| or later|plus)"), ("-only", " only"), ("", ""))):
        for version in reversed(versions):
            add(f"{label}-{version.replace(' ', '.')}{suffix}", names, rf"(?: as published by the free software foundation)?(?: either)?(?: version | ?v?){version}{'' if ' ' in version else '(?: 0)?'}{tail}")
    for (label, words), version in product(reversed(CREATIVE), CREATIVE_VERSIONS):
        add(f"cc-{label}-{version.replace(' ', '.')}", f"creative commons {words}|cc {label.replace('-', ' ')}",
            f"(?: international| unported| generic)?(?: license)? {version}")
    for label, names, versions in VERSIONED:
        for version in reversed(versions):
            add(f"{label}-{version.replace(' ', '.')}", names, f" (?:version |v)?{version}")
            if label != "python":  # "Python 2.0" alone is no licence
                add(f"{label}-{version.replace(' ', '.')}", label, f" ?v?{version.replace(' 0', '(?: 0)?')}", label)
    for label, names in [*((f"cc-{x}", f"creative commons {w}|cc {x.replace('-', ' ')}") for x, w in reversed(CREATIVE)),
                         *((x[0], x[1]) for x in (*GNU, *VERSIONED)), *SINGLE]:
        add(label, names)
    for label, name in TAGGED:
        add(label, TAG + name, keyword="spdx")
    return found


def _alternatives(names: str) -> list[str]:
    """Split at bars outside parentheses."""
    parts, depth = [""], 0
    for character in names:
        depth += (character == "(") - (character == ")")
        if character == "|" and not depth:
            parts.append("")
        else:
            parts[-1] += character
    return parts


def _places(text: Column, pattern: Column) -> Column:
    """Start and end of each match, from the lengths of matches and of the
    text between them."""
    matches, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    step = F.zip_with(matches, F.slice(between, 1, F.size(matches)),
                      lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    return F.aggregate(step, start, lambda done, s: F.struct(
        (done.at + s.gap + s["size"]).alias("at"),
        F.array_append(done.found, F.struct((done.at + s.gap).alias("start"), (done.at + s.gap + s["size"]).alias("end"))).alias("found"),
    )).found


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def detect_licenses(docs: DataFrame) -> DataFrame:
    """Licences of each row of `docs` (doc_id and text; others are ignored).

    Returns doc_id, n_words, n_base (places of the fixed phrases), first_word
    and last_word (the smallest and largest word number where one starts),
    base_labels, labels (with those of the rules; both sorted and
    comma-joined) and score, from 0 without any find towards 1 with several.
    Letters A-Z are lower-cased; a null text is empty.
    """
    known = rules()
    hints = "(?i)" + "|".join(KEYWORDS).replace(" ", NO_WORD) + f"|{IDENTIFIER}(?:{NO_WORD})?v?[0-9]"
    # "GPL-2.0+" means "or later"; as part of its word the sign outlasts normalising.
    text = F.regexp_replace("text", r"(?i)(g(?:pl|fdl)[ -]?v?[0-9](?:\.[0-9])?)\+", "$1plus ")
    counted = stored(docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"),
                          F.when(F.col("text").rlike(hints), F.concat(
                              F.lit(" "), F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), NO_WORD, " ")), F.lit(" "))).alias("words")),
                     "licences")

    def spaces(words: Column) -> Column:
        return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))

    def phrase_places(words: str) -> Column:
        """How often the phrase stands in the text, and its first and last word number."""
        return F.when(F.contains("words", F.lit(f" {words} ")), _let(F.split("words", f" (?={words} )", -1), lambda parts: F.struct(
            (F.size(parts) - 1).alias("n"), spaces(parts[0]).alias("first"),
            (spaces(F.col("words")) - 1 - spaces(F.element_at(parts, -1))).alias("last"))))

    places = [F.col(f"at{i}") for i in range(len(PHRASES))]
    found = counted.select("*", *(phrase_places(words).alias(f"at{i}") for i, (words, _) in enumerate(PHRASES)))
    base = F.array_compact(F.array(*(F.when(at.isNotNull(), F.lit(label)) for at, (_, label) in zip(places, PHRASES, strict=True))))
    n_base = reduce(add, (F.coalesce(at.n, F.lit(0)) for at in places))

    table = F.array(*(F.struct(F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"),
                               F.lit(r.priority).alias("priority")) for r in known))

    def labels_in(piece: Column) -> Column:
        """Labels of the finds that begin in the piece's core, without those inside the find of a better rule."""
        wanted = F.filter(table, lambda r: F.contains(piece.text, r.keyword))
        spans = F.flatten(F.transform(wanted, lambda r: F.transform(_places(piece.text, r.pattern), lambda s: F.struct(
            r.label.alias("label"), r.priority.alias("priority"), s.start.alias("start"), s.end.alias("end")))))
        return _let(spans, lambda found: F.transform(F.filter(found, lambda s: (
            (s.start >= piece.start) & (s.start < piece.end) & ~F.exists(found, lambda o: (
                (o.priority < s.priority) & (o.start <= s.start) & (s.end <= o.end))))), lambda s: s.label))

    def pieces(words: Column) -> Column:
        """Pieces with a keyword: text, and where in it the core starts and ends."""
        def piece(i: Column) -> Column:
            low = F.greatest(i - MARGIN, F.lit(0))

            def until(word: Column) -> Column:
                return F.concat(F.lit(" "), F.array_join(F.slice(words, low + 1, word - low), " "))
            return F.struct(F.concat(until(i + CORE + MARGIN), F.lit(" ")).alias("text"),
                            F.when(i > low, F.length(until(i))).otherwise(0).alias("start"), F.length(until(i + CORE)).alias("end"))
        return F.filter(F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(CORE)), piece), lambda p: p.text.rlike(hints))

    left = _let(F.split(F.btrim("words"), " "), lambda words: F.flatten(F.transform(pieces(words), labels_in)))
    found = (found.withColumn("own", F.when(F.col("words").isNotNull(), left).otherwise(F.array().cast("array<string>")))
             .withColumn("base", F.array_sort(F.array_distinct(base))).withColumn("n_base", n_base.cast("bigint")))
    labels = F.array_sort(F.array_distinct(F.concat("base", "own")))
    evidence = F.col("n_base") + F.size("own")
    return found.select("doc_id", "n_words", "n_base", F.array_min(F.array(*(at.first for at in places))).cast("bigint").alias("first_word"),
                        F.array_max(F.array(*(at.last for at in places))).cast("bigint").alias("last_word"),
                        F.concat_ws(",", "base").alias("base_labels"), F.concat_ws(",", labels).alias("labels"),
                        (evidence / (evidence + 1.0)).alias("score"))
