"""Encoders against the tokenizers library, and neighbours against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import tokenizers

from patrolstar.llm import byte_pairs, neighbour_graph, token_files

# Two words whose hashes agree where only sums of powers are compared.
TWINS = ["".join("ab"[(bin(i).count("1") + twin) % 2] for i in range(1024)) for twin in (0, 1)]
ODD = [*TWINS, "a<|ENDOFTEXT|>b", " ", "\n", "a  b \n c", "it's 12 o'clock, isn't it.\nYes.", "x" * 3000, "a<|endoftext|>b", "", None, "  é ß 漢字 🙂"]


def odd_texts():
    draw = random.Random(3)
    return ODD + ["".join(draw.choices(" \n.,a \tB's1é 漢", k=12)) for _ in range(3000)]


def test_byte_pairs_equal_the_library():
    definition = byte_pairs.read_definition()
    ours, library = byte_pairs.tokenizer(definition), tokenizers.Tokenizer.from_str(definition)
    texts = odd_texts()
    for text, ids in zip(texts, ours.encode_all(pa.array(texts)), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert ours.decode(ids).decode() == (text or "")


def test_ranks_round_trip():
    for n in (0, 1, 5, 1000):
        ranks = np.random.default_rng(n).integers(0, 1 << np.arange(1, n + 1) % 32 + 1, n).astype(np.uint32)
        assert (token_files.unpack_ranks(*token_files.pack_ranks(ranks), n) == ranks).all()


def test_token_files_round_trip(spark, scratch):
    definition = byte_pairs.read_definition(name="word_bpe_49k.json")
    library, texts = tokenizers.Tokenizer.from_str(definition), odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, place int").repartition(4)
    token_files.write_token_files(docs, f"{scratch}/tokens", definition, end_id=1)
    start = 0
    for row in sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect()):
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", definition, end_id=1)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_neighbours_reach_brute_force(spark):
    random_vectors = np.random.default_rng(0).normal(size=(1500, 16)).astype(np.float32)
    random_vectors[100:400] = random_vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(random_vectors)]
    odd = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] * 16, 0), (9004, [None] * 16, 0), (None, [1.0] * 16, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, shard int")
    found = {}
    for r in neighbour_graph.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5, shard_rows=600).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    unit = random_vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    hits = 0
    for query, ranked in found.items():
        score = (unit @ unit[query]).round(12)
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != query][:5]
        hits += len(set(best) & {v for v, _ in ranked.values()})
        assert sorted(ranked) == [1, 2, 3, 4, 5]
        assert all(abs(s - unit[v] @ unit[query]) < 1e-9 for v, s in ranked.values())
    assert len(found) == 30 and hits >= 0.9 * 150
    assert neighbour_graph.nearest_neighbours(table.limit(0), table).count() == 0


def test_query_blocks_stay_small(spark):
    draw = np.random.default_rng(1)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw.normal(size=(900, 8)))], "vec_id long, embedding array<double>")
    for n in (300, 900):
        queries = table.where(f"vec_id < {n}").withColumnRenamed("embedding", "vector")
        sizes = [r.n_queries for r in neighbour_graph.query_blocks(queries, 50).collect()]
        assert sum(sizes) == n and max(sizes) <= 100
    whole, parted = (sorted(neighbour_graph.nearest_neighbours(table, table, k=3, shard_rows=300, query_rows=n).collect())
                     for n in (1000, 50))
    assert len(whole) == 2700
    assert [r[:3] for r in whole] == [r[:3] for r in parted]
