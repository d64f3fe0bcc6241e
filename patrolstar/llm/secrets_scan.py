"""Find secrets in texts: by their patterns, and by how random they look.

Two character Markov models are trained, one on random strings and one on
ordinary identifiers.  A long token that no pattern explains is a secret when
it is far more likely under the first model than under the second.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Saying that a match begins where its run begins keeps long runs linear.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")

CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
PLACES = np.full(128, len(CHARACTERS))
PLACES[[*CHARACTERS.encode()]] = range(len(CHARACTERS))
RANDOM_ALPHABETS = ("0123456789abcdef", CHARACTERS[:62], CHARACTERS[:64], CHARACTERS[:36])


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class MarkovModels:
    """Log-likelihood ratio of each pair of neighbouring characters."""

    ratio: np.ndarray

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio per character: above 0 looks random."""
        at = PLACES[np.frombuffer(token.encode("ascii"), np.uint8)]
        return float(self.ratio[at[:-1], at[1:]].mean())


def train(samples: list[tuple[str, bool]]) -> MarkovModels:
    """Train both models on labelled samples: (string, is it random)."""
    counts = np.full((2, len(CHARACTERS) + 1, len(CHARACTERS) + 1), 0.5)
    for text, label in samples:
        at = PLACES[np.frombuffer(text.encode("ascii"), np.uint8)]
        np.add.at(counts[int(label)], (at[:-1], at[1:]), 1)
    logs = np.log(counts / counts.sum(2, keepdims=True))
    return MarkovModels(logs[1] - logs[0])


def labelled_samples(docs: DataFrame, rows: int = 2000, seed: int = 0, characters: int = 2000, words: int = 24) -> list[tuple[str, bool]]:
    """Identifiers built from the words of at most `rows` documents, joined as
    programmers join them, and as many random strings.

    The documents are those with the smallest hashed id, so the sample does
    not depend on how the table is stored.  Only ids are compared between
    tasks; the texts of the chosen ones are read afterwards.  Of each, the
    first `words` distinct words within its first `characters` characters are
    used, which bounds what is collected; larger values give more identifiers.
    """
    distinct = F.array_distinct(F.regexp_extract_all(F.substring("text", 1, characters), F.lit("[A-Za-z]{3,12}"), F.lit(0)))
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = (docs.join(F.broadcast(chosen), "doc_id", "left_semi")
              .select(F.slice(distinct, 1, words).alias("words")).limit(rows))
    draw, samples = random.Random(seed), []
    for row in sorted(sample.collect(), key=str):
        for i in range(0, len(row.words or []) - 3, 4):
            parts = [w.lower() for w in row.words[i:i + 4]]
            identifier = draw.choice(("_".join(parts), "-".join(parts), "".join(map(str.title, parts)), "/".join(parts)))
            samples.append((identifier + draw.choice(("", "", str(draw.randrange(10_000)))), False))
    return samples + [("".join(draw.choices(draw.choice(RANDOM_ALPHABETS), k=32)), True) for _ in range(max(1000, len(samples)))]


def pattern_spans(text: str) -> list[Span]:
    """Finds of the fixed patterns, leftmost first within a kind."""
    found, low = [], text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def secret_spans(text: str, models: MarkovModels, least: float = 0.2) -> list[Span]:
    """All finds by start, then kind.  A token of 20 or more characters with
    letters and digits is `random` when its score is at least `least` and it
    overlaps no other find."""
    found = pattern_spans(text)
    for m in TOKEN.finditer(text):
        if MIXED.match(m[0]) and models.score(m[0]) >= least and not any(s.start < m.end() and m.start() < s.end for s in found):
            found.append(Span("random", *m.span()))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(text: Column, models: MarkovModels) -> Column:
    """Spans of secrets in each whole text, in code points with exclusive
    ends; none in a null text."""
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array([[s._asdict() for s in secret_spans(t.as_py() or "", models)] for t in texts], pa.list_(kind))
    return F.arrow_udf(find, SPAN_TYPE)(text.cast("string"))
