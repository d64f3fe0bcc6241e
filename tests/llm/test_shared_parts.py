"""Common lines, aligned tokens and shared conversation beginnings against
plain Python.  All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from patrolstar.llm import byte_pairs, common_lines, conversation_trie, token_alignment, words
from patrolstar.llm.tree_totals import subtree_totals

DOCS = "doc_id bigint, text string, id string, key int, line string, chunk int, part int, dropped string, kept string"


def documents(spark, rows):
    """The rows with further columns that have the names of inner ones."""
    return spark.createDataFrame([(i, t, "x", 1, "y", 2, 3, "z", "k") for i, t in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    lines = [f"{i} " + "Ab é" * 12 for i in range(12)] + ["short line", "", " ", "x" * 39, "y" * 40]
    rows = [(i, "\n".join(draw.choice((" {}", "{}\t", "{}")).format(draw.choice((str, str.upper))(draw.choice(lines)))
                          for _ in range(draw.randrange(8)))) for i in range(40)]
    return [*rows, (40, None), (41, ""), (42, "\n" * 50), (43, "\n".join(lines * 300)), rows[7], (7, lines[0]), (None, lines[1]), (None, lines[2])]


@pytest.mark.parametrize("batches", [1, 12])
def test_common_lines(spark, texts, batches):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    def order(doc_id):
        return -1 if doc_id is None else doc_id

    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc_id))
    last = {k: max(found) for k, found in holders.items() if len(k) >= 40 and len(found) >= 5}
    assert last
    expected = Counter()
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), order(doc_id)) == order(doc_id)]
        expected[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    found = common_lines.remove_common_lines(documents(spark, texts), batches=batches).collect()
    assert Counter(map(tuple, found)) == expected


def test_aligned_tokens(spark):
    draw = random.Random(6)
    texts = [None, "", " ", "  two  spaces ", "a\tb\n\nc", "é 漢字🙂 <|endoftext|> <s> </s> <0x41> ▁x", "x" * 3_000, " " * 3_000, "\x00a\x7f"]
    texts += ["".join(draw.choices(" \n.,a \tB's1é 漢ing the", k=25)) for _ in range(300)]
    first = tokenizers.Tokenizer.from_str(byte_pairs.read_definition())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=token_alignment.read_model())
    characters = byte_pairs.byte_characters()

    def spelled(piece):
        return bytes([int(piece[3:-1], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()

    expected, pairs, links = {}, Counter(), {}
    for i, text in enumerate(texts):
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a = [bytes(characters[c] for c in first.id_to_token(x)) for x in a]
        bytes_b = [spelled(second.id_to_piece(x)) for x in b]
        if not a or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            expected[i], links[i] = (0, 0, 0, ""), []
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
        groups, low = [], 0
        for cut in sorted({*ends_a} & {*ends_b}):
            groups.append(([x for x, e in zip(a, ends_a) if low < e <= cut], [x for x, e in zip(b, ends_b) if low < e <= cut]))
            low = cut
        expected[i] = len(a), len(b), len(groups), ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        links[i] = [(x[-1], y[-1]) for x, y in groups]
        pairs.update(links[i])
    top = Counter()
    for (_, b), n in pairs.items():
        top[b] = max(top[b], n)
    expected = {i: (*e, len(links[i]), sum(pairs[p] == top[p[1]] for p in links[i]), sum(pairs[p] for p in links[i])) for i, e in expected.items()}
    rows = documents(spark, [*enumerate(texts)])
    found = token_alignment.align_tokens(rows, byte_pairs.read_definition(), token_alignment.read_model(), chunk_bytes=500)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected


@pytest.mark.parametrize("shape", ["chain", "star", "random", "comb"])
def test_subtree_totals(spark, shape):
    draw, n = random.Random(1), 300
    parent = {"chain": lambda i: i - 1, "star": lambda i: 0, "random": draw.randrange, "comb": lambda i: max(0, i - 1 - i % 2)}[shape]
    parents = [None, *(parent(i) for i in range(1, n))]
    totals = [1 + i % 7 for i in range(n)]
    rows = [(i, p, totals[i]) for i, p in enumerate(parents)]
    for i in range(n - 1, 0, -1):
        totals[parents[i]] += totals[i]
    found = subtree_totals(spark.createDataFrame(rows, "node long, parent long, v long"), ["v"]).collect()
    assert {r.node: r.v for r in found} == dict(enumerate(totals)) and len(found) == n


def trie(turns, members):
    """Nodes of the prefix trie as the operator returns them."""
    said = {c: [] for c in members}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            said.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(found)] for c, found in said.items()}
    convs, children = defaultdict(list), defaultdict(list)
    for c, found in said.items():
        for depth in range(len(found) + 1):
            convs[tuple(found[:depth])].append(c)
    totals, rows = {}, []
    for node in sorted(convs, key=len, reverse=True):
        below = children[node]
        if node:
            children[node[:-1]].append(node)
        saved = (len(convs[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(totals[x][0] for x in below) or 1, saved + sum(totals[x][1] for x in below)
        ends = sorted(c for c in convs[node] if len(said[c]) == len(node))
        rows.append((min(convs[node]), len(node), min(convs[node[:-1]]) if node else None, len(convs[node]), len(below), *totals[node],
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return Counter(rows)


def test_prefix_trie(spark):
    draw = random.Random(3)
    turns = [(c, t, draw.choice(("user", None)), draw.choice(("hi", "hé", None))) for c in range(90) for t in range(draw.randrange(1, 6))]
    long = [(c, t, "user", str(t % 5)) for c in (200, 201, 202) for t in range(120)]
    odd = [(90, None, "user", "b"), (90, None, "user", "a"), (90, 1, "user", "a"), (90, 1, "user", "a"), (None, 1, "user", "lost")]
    rows, members = turns + long + odd, [5, 300, 301]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit(1)).repartition(4)
    everyone = spark.createDataFrame([(m,) for m in members], "conv_id long")
    assert Counter(map(tuple, conversation_trie.prefix_trie(table, everyone).collect())) == trie(rows, members)


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert common_lines.remove_common_lines(empty).count() == 0
    assert token_alignment.align_tokens(empty, byte_pairs.read_definition(), token_alignment.read_model()).count() == 0
    assert conversation_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_hashing_words_takes_little_memory():
    data = np.frombuffer(b"seven42 " * (1 << 18), np.uint8)
    starts = np.arange(0, len(data), 8)
    tracemalloc.start()
    try:
        hashes = words.span_hashes(data, starts, starts + 7)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 6 * len(data)
    assert set(hashes.tolist()) == set(words.span_hashes(data[:7], np.array([0]), np.array([7])).tolist())
