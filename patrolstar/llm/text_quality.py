"""Judge text quality from many weak rules instead of one strict list.

Each rule votes good, votes bad or abstains.  Nobody says which rules to
trust: expectation-maximisation finds, from how the votes agree over the whole
corpus, how reliable each rule is and how common good texts are, and every
document then gets its probability of being good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstar.llm.words import gram_hashes, mix, span_hashes, text_slices

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# First bytes of letters; every character outside ASCII counts as a letter.
LETTERS = np.array([chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 for b in range(256)])
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_distinct_words", "n_letters", "n_letter_words")
MEASURE_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in MEASURES) + ">"


def _per_document(hits: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(hits)])[bounds])


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes within their documents: which equal an earlier one, and
    which occur more than once."""
    _, first, inverse, counts = np.unique(mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                          return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    return later, counts[inverse] > 1


def measure_texts(texts: pa.Array) -> pa.Array:
    """Counts on each whole text; a null text counts as empty.

    Symbols are the characters #*$%&|<>.  Repeated lines are lines with a word
    that equal an earlier line; repeated words lie in a three-word window that
    occurs at least twice.
    """
    columns = {name: [np.zeros(0, np.int64)] for name in MEASURES}
    for part in text_slices(texts):
        part.split()
        data, owner = part.data, np.repeat(np.arange(part.n), part.counts)
        hashes = part.word_hashes()
        characters = (data & 0xC0) != 0x80
        filled = np.zeros(len(data) + 1, np.int64)
        np.add.at(filled, part.starts, 1)
        np.add.at(filled, part.ends, -1)
        inside = np.cumsum(filled)[:-1] > 0

        breaks = np.flatnonzero(data == 0x0A)
        line_starts = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
        line_starts = line_starts[line_starts < len(data)]
        line_owner = np.searchsorted(part.offsets, line_starts, "right") - 1
        line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)],
                               part.offsets[line_owner + 1])
        written = np.searchsorted(part.starts, line_ends) > np.searchsorted(part.starts, line_starts)
        line_starts, line_ends, line_owner = line_starts[written], line_ends[written], line_owner[written]
        later_line = _repeats(span_hashes(data, line_starts, line_ends), line_owner)[0]

        grams, at = gram_hashes(hashes, part.word_offsets, 3)
        twice = at[_repeats(grams, owner[at])[1]]
        covered = np.zeros(len(hashes) + 2, bool)
        for k in range(3):
            covered[twice + k] = True

        letters = np.concatenate([[0], np.cumsum(LETTERS[data])])
        found = {
            "n_words": part.counts,
            "word_chars": _per_document(inside & characters, part.offsets),
            "n_symbols": _per_document(SYMBOLS[data], part.offsets),
            "n_dup_lines": np.bincount(line_owner[later_line], minlength=part.n),
            "n_repeat_words": _per_document(covered[:len(hashes)], part.word_offsets),
            "n_lines": np.bincount(line_owner, minlength=part.n),
            "n_distinct_words": np.bincount(owner[~_repeats(hashes, owner)[0]], minlength=part.n),
            "n_letters": np.diff(letters[part.offsets]),
            "n_letter_words": _per_document(letters[part.ends] > letters[part.starts], part.word_offsets),
        }
        for name, values in found.items():
            columns[name].append(values)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(columns[x]), pa.int64()) for x in MEASURES],
                                      names=list(MEASURES))


def measure(text: Column) -> Column:
    """`measure_texts` of a text column, as a struct."""
    return F.arrow_udf(measure_texts, MEASURE_TYPE)(text.cast("string"))


def rule_votes(m: Column) -> list[Column]:
    """One vote per rule: 1 good, -1 bad, 0 abstain."""
    words, lines = F.greatest(m.n_words, F.lit(1)), F.greatest(m.n_lines, F.lit(1))

    def vote(value: Column, good: tuple[float, float], bad_below: float, bad_above: float) -> Column:
        return (F.when(value.between(*good), 1).when((value < bad_below) | (value > bad_above), -1).otherwise(0))

    return [
        vote(m.n_words, (80, math.inf), 40, math.inf),
        vote(m.word_chars / words, (3, 9), 2.5, 11),
        vote(m.n_symbols / words, (0, 0.02), 0, 0.1),
        vote(m.n_dup_lines / lines, (0, 0.1), 0, 0.3),
        vote(m.n_repeat_words / words, (0, 0.1), 0, 0.3),
        F.when(m.n_words < 50, 0).otherwise(
            vote(m.n_distinct_words / F.sqrt(words), (4, math.inf), 2, math.inf)),
        vote(m.n_letters / F.greatest(m.word_chars, F.lit(1)), (0.93, math.inf), 0.88, math.inf),
        vote(m.n_letter_words / words, (0.9, math.inf), 0.8, math.inf),
    ]


@dataclass(frozen=True)
class RuleModel:
    """How often each rule votes bad on good and on bad texts, when it votes,
    and the share of good texts."""

    bad_on_good: tuple[float, ...]
    bad_on_bad: tuple[float, ...]
    good_share: float

    def probability(self, votes: list[Column]) -> Column:
        """Posterior probability that a text with these votes is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for vote, good, bad in zip(votes, self.bad_on_good, self.bad_on_bad, strict=True):
            odds = odds + F.when(vote == -1, math.log(good / bad)).when(
                vote == 1, math.log((1 - good) / (1 - bad))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(measured: DataFrame, measures: str, rounds: int = 200, prior: float = 0.05) -> RuleModel:
    """Estimate the model from all rows of `measured`.

    Only the count of each combination of votes reaches the driver: at most
    3 ** (number of rules) rows, whatever the corpus size.  The starting
    belief, that a rule votes bad on 1% of good and 40% of bad texts, weighs
    as much as `prior` times the corpus; bounds keep any rule from turning
    round.  Without rows the starting values remain.
    """
    votes = rule_votes(F.col(measures))
    counted = measured.groupBy(*[v.alias(f"v{i}") for i, v in enumerate(votes)]).count().collect()
    on_good, on_bad, share = np.full(len(votes), 0.01), np.full(len(votes), 0.4), 0.9
    if counted:
        table = np.array(sorted(map(tuple, counted)), float)
        cast, weight = table[:, :-1], table[:, -1]
        belief = prior * weight.sum()
        for _ in range(rounds):
            odds = (math.log(share / (1 - share)) + (cast == -1) @ np.log(on_good / on_bad)
                    + (cast == 1) @ np.log((1 - on_good) / (1 - on_bad)))
            good = weight / (1 + np.exp(-odds))
            bad = weight - good
            on_good = np.clip((good @ (cast == -1) + 0.01 * belief) / (good @ (cast != 0) + belief), 0.001, 0.2)
            on_bad = np.clip((bad @ (cast == -1) + 0.4 * belief) / (bad @ (cast != 0) + belief), 0.2, 0.95)
            share = float(np.clip(good.sum() / weight.sum(), 0.05, 0.95))
    return RuleModel(tuple(on_good.tolist()), tuple(on_bad.tolist()), share)


def base_failed(m: Column) -> Column:
    """Too short to judge, or mostly repeated phrases."""
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def score_quality(measured: DataFrame, measures: str, least: float = 0.05) -> DataFrame:
    """Add `good_probability`, `base_failed` and `kept` to measured rows.

    A text is kept when it passes the base rule and its probability of being
    good is at least `least`, which is low because a lost good text costs more
    than a kept poor one.
    """
    model = fit_rules(measured, measures)
    m = F.col(measures)
    return (measured.withColumn("good_probability", model.probability(rule_votes(m)))
            .withColumn("base_failed", base_failed(m))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= least)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose `text` is kept, with their columns unchanged.

    The texts are measured twice, once to fit the rules and once to filter,
    which is cheaper than storing them.  An empty table stays empty.
    """
    measured = docs.select(F.struct("*").alias("row"), measure(F.col("text")).alias("measures"))
    return score_quality(measured, "measures").where("kept").select("row.*")
