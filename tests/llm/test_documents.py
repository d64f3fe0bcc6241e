"""Document operators against plain Python on small odd tables.  All texts,
names and secrets are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patrolstar.llm import license_rules, personal_data, repeated_passages, secrets_scan, source_mix, text_quality
from patrolstar.llm.metric_join import MetricJoin
from patrolstar.llm.similar_documents import similar_documents

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, chunk int, keys string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    names = ["".join(draw.choices("abcdeé", k=4)) for _ in range(300)]
    texts = [None, "", "  \n ", "one", "One two", "one two", "a b c d", "x " * 400]
    shared = " ".join(draw.choices(names, k=30))
    for i in range(40):
        base = draw.choices(names, k=draw.choice((20, 60, 200)))
        texts.append(" ".join(base) + (f"\n{shared}" if i % 3 == 0 else ""))
        for _ in range(i % 4):
            copy = base[:]
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = draw.choice(names)
            texts.append(" ".join(copy))
    texts += texts[10:14] + [" ".join(draw.choices(names, k=30_000))]
    table = [(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t or ""), 1, "k", "z") for i, t in enumerate(texts)]
    return [*table, table[9], table[9], (None, texts[12], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("block", [4_000_000, 500])
def test_similar_documents(docs, rows, block):
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    expected = Counter((r[0], len(shingles(r[1])), root.get(r[0])) for r in rows)
    found = similar_documents(docs, chunk_bytes=20_000, block_shingles=block).collect()
    assert Counter(map(tuple, found)) == expected


def test_templated_documents(spark):
    """Many documents that are all equally far apart, and some copies among them."""
    draw = random.Random(4)
    template = [f"t{i}" for i in range(79)]
    texts = [" ".join(template + [f"w{draw.randrange(1 << 30)}" for _ in range(25)]) for _ in range(7_000)]
    copies = {7_000 + i: i * 40 for i in range(100)}
    table = [*enumerate(texts), *((i, f"{texts[j]} end") for i, j in copies.items())]
    found = similar_documents(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found if r.component_id != r.doc_id} == copies


@pytest.mark.parametrize("changes", [4, 12, 30])
def test_large_groups_match_brute_force(changes):
    """Sets around a few centres, joined by pivots and regions."""
    draw = np.random.default_rng(changes)
    sets = []
    for _ in range(12):
        centre = draw.integers(0, 3_000, 100)
        for _ in range(60):
            one = centre.copy()
            one[draw.integers(0, 100, draw.integers(0, changes))] = draw.integers(0, 3_000)
            sets.append(np.unique(np.append(one, draw.integers(0, 40))))
    join = MetricJoin(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), np.array([*map(len, sets)]), 75)
    join.join(np.arange(len(sets)))
    as_sets, root = [*map(set, sets)], list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(as_sets[a] & as_sets[b])
            if root[a] != root[b] and 100 * both >= 75 * (len(as_sets[a]) + len(as_sets[b]) - both):
                root = [root[b] if r == root[a] else r for r in root]
    assert len(set(zip(join.label.tolist(), root))) == len(set(root)) == len(set(join.label.tolist()))


def test_repeated_passages(docs, rows):
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        found = words(text)
        for i in range(len(found) - 12):
            first.setdefault(tuple(found[i:i + 13]), doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        found, gone = words(text), set()
        for i in range(len(found) - 12):
            if first[tuple(found[i:i + 13])] != doc_id:
                gone.update(range(i, i + 13))
        expected[doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)] += 1
    found = repeated_passages.remove_repeated_passages(docs, chunk_bytes=20_000).collect()
    assert Counter(map(tuple, found)) == expected


def test_mix_meets_its_targets(docs, rows):
    taken = source_mix.words_taken(*source_mix.mix_sources(docs)).collect()
    assert Counter((r.doc_id, r["size"]) for r in taken) == Counter((r[0], len(words(r[1]))) for r in rows)
    assert all(0 <= r.taken <= 3 * r["size"] for r in taken)
    total, by_source = sum(r["size"] for r in taken), {}
    for r in taken:
        by_source.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
    assert sum(target for target, *_ in by_source.values()) == pytest.approx(total)
    for target, size, got in by_source.values():
        assert target <= 3 * size + 1e-6 and abs(got - target) <= max(20, 0.01 * target)


def test_quality_keeps_prose_and_drops_junk(spark):
    draw = random.Random(2)
    names = ["".join(draw.choices("aeiourstln", k=draw.randrange(2, 9))) for _ in range(3000)]
    good = [(i, " ".join(draw.choices(names, k=150)), 7) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "%%%" for w in draw.choices(names, k=150)), 7) for i in range(40)]
    kept = text_quality.keep_good_documents(spark.createDataFrame(good + junk, "doc_id long, text string, measures int"))
    assert kept.columns == ["doc_id", "text", "measures"]
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in good]


@pytest.mark.parametrize(("text", "masked"), [
    ("mail ann.b@mail.example.com, or 10.0.0.255", "mail <email>, or <ip>"),
    ("not 10.0.0.256 nor 4111 1111 1111 1112", "not 10.0.0.256 nor 4111 1111 1111 1112"),
    ("card 4111-1111-1111-1111.", "card <card>."),
    ("ann (at) example [dot] com wrote", "<email> wrote"),
    ("ann at mail dot example dot org wrote", "<email> wrote"),
    ("call +1 five five five, one two three, four five six", "call <phone>"),
    ("call +1 555 one two three 4567 now", "call <phone> now"),
    ("call +1 (five five five) one two three-4567.", "call <phone>."),
    ("call +44 7700 900 one two three.", "call <phone>."),
    ("call +1 555 123 4567 two times", "call <phone> two times"),
    ("card 4111 1111 1111 one one one one ends", "card <card> ends"),
    ("use one 4111 1111 one one one one 1111 today", "use one <card> today"),
    ("not 4111 1111 1111 one one one two", "not 4111 1111 1111 one one one two"),
    ("in 2019 one of 12, two of 300", "in 2019 one of 12, two of 300"),
    ("one " * 5_000 + "4", "one " * 5_000 + "4"),
    ("аnn@еxample.com", "<email>"),
    ("look at the dot there", "look at the dot there"),
    ("a@b.co_x@d.e", "<email><email>"),
    ("9" * 50_000, "9" * 50_000),
    ("0" * 5_000 + ".1.1.1", "<ip>"),
    ("1" + "0" * 5_000 + ".1.1.1", "1" + "0" * 5_000 + ".1.1.1"),
    ("", ""),
])
def test_personal_data(text, masked):
    assert personal_data.mask_text(text) == masked
    for span in personal_data.personal_spans(text):
        assert 0 <= span.start < span.end <= len(text)


def test_secrets_held_out_accuracy():
    draw = random.Random(9)
    parts = ["user", "account", "number", "total", "invoice", "address", "request", "handler", "customer", "message"]

    def sample(n):
        return ([("_".join(draw.choices(parts, k=4)) + "1", False) for _ in range(n)]
                + [("".join(draw.choices(secrets_scan.CHARACTERS[:62], k=32)), True) for _ in range(n)])

    models = secrets_scan.train(sample(500))
    held_out = sample(200)
    assert sum((models.score(text) >= 0.2) == label for text, label in held_out) >= 0.97 * len(held_out)
    text = 'api_key = "abcdef12" then AKIA' + "B2" * 9 + " and " + "0f" * 12 + " password: x1"
    assert [(s.kind, text[s.start:s.end]) for s in secrets_scan.secret_spans(text, models)] == [
        ("assign", 'api_key = "abcdef12'), ("access", "AKIA" + "B2" * 9), ("hex", "0f" * 12)]
    for length in (19, 20, 200, 201, 5000):  # made-up keys on one line
        key = "".join(draw.choices(secrets_scan.CHARACTERS[:62], k=length - 2)) + "a1"
        found = secrets_scan.secret_spans(f"key {key}.", models)
        assert found == ([("random", 4, 4 + length)] if length >= 20 else [])
    assert secrets_scan.secret_spans("_".join(draw.choices(parts, k=100)) + "1", models) == []


def test_secret_samples_read_as_much_as_asked(spark):
    names = ["".join(random.Random(i).choices("abcdefgh", k=10)) for i in range(400)]
    docs = spark.createDataFrame([(1, " ".join(names))], "doc_id long, text string")

    def identifiers(**bounds):
        return sum(not label for _, label in secrets_scan.labelled_samples(docs, **bounds))

    assert identifiers() == 6
    assert identifiers(words=400) == 45
    assert identifiers(words=400, characters=10_000) == 100


def test_licenses(spark):
    texts = {
        1: "Under the MIT license; under the MIT License. Apache License, Version 2.0",
        2: "licensed under the GNU General Public License version 3 or later",
        3: None, 4: "", 5: "CC-BY-NC 4.0", 6: "the bsd license", 7: "prose without any",
    }
    found = {r.doc_id: tuple(r)[1:7] for r in license_rules.detect_licenses(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {
        1: (13, 3, 0, 8, "apache-2,mit", "apache-2,apache-2.0,mit"), 2: (11, 0, None, None, "", "gpl-3-or-later"),
        3: (0, 0, None, None, "", ""), 4: (0, 0, None, None, "", ""), 5: (5, 1, 0, 0, "cc-by-nc", "cc-by-nc,cc-by-nc-4.0"),
        6: (3, 0, None, None, "", "bsd"), 7: (3, 0, None, None, "", "")}


def test_licenses_of_long_texts(spark):
    texts = ["under the MIT license and " * 40_000, "GPL-2.0+under the MIT license", "w " * 120 + "GNU General Public License version 3 or later"]
    found = license_rules.detect_licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: tuple(r)[1:7] for r in found.collect()} == {
        0: (200_000, 40_000, 0, 199_995, "mit", "mit"), 1: (7, 1, 3, 3, "mit", "gpl-2-or-later,mit"),
        2: (128, 0, None, None, "", "gpl-3-or-later")}


def test_license_identifiers(spark):
    cases = [
        ("// SPDX-License-Identifier: MIT", "mit"), ("Apache-2.0", "apache-2.0"), ("MPL-2.0", "mpl-2.0"), ("MPL-1.1", "mpl-1.1"),
        ("BSD-3-Clause", "bsd-3-clause"), ("0BSD", "0bsd"), ("GPLv3", "gpl-3"), ("GPL-3.0-or-later", "gpl-3-or-later"),
        ("GPL-2.0+", "gpl-2-or-later"), ("LGPL-2.1-only", "lgpl-2.1-only"), ("AGPLv3", "agpl-3"), ("GFDL-1.3", "gfdl-1.3"),
        ("EPL-2.0", "epl-2.0"), ("BSL-1.0", "bsl-1.0"), ("CC-BY-SA-4.0", "cc-by-sa-4.0"), ("CC0-1.0", "cc0"),
        ("SPDX-License-Identifier: (GPL-2.0-only OR Apache-2.0 OR MIT)", "apache-2.0,gpl-2-only,mit"),
        ("SPDX-License-Identifier: ISC\nint main() at MIT", "isc"), ("Python 2.0, example 2, he studied at MIT", ""),
    ]
    found = license_rules.detect_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string"))
    labels = {r.doc_id: r.labels for r in found.collect()}
    assert [(t, labels[i]) for i, (t, _) in enumerate(cases)] == cases


def test_pipeline_stages(spark, docs, empty):
    for table in (docs, empty):
        current = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, "")
            assert current.columns == table.columns
        coded = corpus_pipeline.STAGES[-1][1](spark, current, "")
        assert coded.where(~F.col("decodes_exactly")).count() == 0


def test_empty_tables(spark, empty):
    assert similar_documents(empty).count() == 0
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert license_rules.detect_licenses(empty).count() == 0
    models = secrets_scan.train(secrets_scan.labelled_samples(empty))
    assert empty.select(secrets_scan.find_secrets(F.col("text"), models)).count() == 0
