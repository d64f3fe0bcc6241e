"""Corpus jobs over a folder of tables: each takes (spark, folder) and applies
one operator to the whole of `documents` or `embeddings`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstar.llm import (
    byte_pairs,
    common_lines,
    license_rules,
    neighbour_graph,
    personal_data,
    repeated_passages,
    secrets_scan,
    similar_documents,
    source_mix,
    text_quality,
    token_alignment,
    token_files,
)
from patrolstar.llm.storage import new_folder, stored


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies: five-word shingles, similarity 0.75."""
    return similar_documents.similar_documents(_documents(spark, folder), n=5, percent=75)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 13 or more words of an earlier one,
    and the digest of what is left."""
    found = repeated_passages.remove_repeated_passages(_documents(spark, folder), n=13, digest=True)
    return found.withColumnRenamed("kept", "kept_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, the base rule and the weak-rule verdict per document."""
    measured = stored(_documents(spark, folder).select("doc_id", text_quality.measure(F.col("text")).alias("measures")),
                      "quality")
    scored = text_quality.score_quality(measured, "measures")
    return scored.select("doc_id", *(F.col(f"measures.{name}") for name in text_quality.MEASURES[:5]),
                         "base_failed", "kept", "good_probability")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = _documents(spark, folder).select("doc_id", personal_data.find_personal_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s.disguised)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with source weights 5, 2, 1."""
    taken = source_mix.words_taken(*source_mix.mix_sources(_documents(spark, folder)))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    coded = byte_pairs.token_digests(F.col("text"), byte_pairs.read_definition())
    return _documents(spark, folder).select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbour_graph.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, end id 1, and check them as read back."""
    path = new_folder(spark, "tokens")
    definition = byte_pairs.read_definition(name="word_bpe_49k.json")
    token_files.write_token_files(_documents(spark, folder), path, definition, end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names."""
    return license_rules.detect_licenses(_documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    docs = _documents(spark, folder)
    models = secrets_scan.train(secrets_scan.labelled_samples(docs))
    found = docs.select("doc_id", secrets_scan.find_secrets(F.col("text"), models).alias("found"))
    plain = F.filter("found", lambda s: s.kind != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets_scan.KINDS[:3]), F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document stand in five or more documents and go,
    and the digest of what is left."""
    found = common_lines.remove_common_lines(_documents(spark, folder), min_chars=40, min_docs=5)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    found = token_alignment.align_tokens(_documents(spark, folder), byte_pairs.read_definition(), token_alignment.read_model(), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
