"""Turn a table of documents into training tokens.

`STAGES` names the steps in order.  Each takes (spark, docs, folder) and
returns a table; each result is stored and read back before the next step, so
that a lost executor never repeats more than one step.  All but the last
return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstar.llm import byte_pairs, personal_data, similar_documents, source_mix, text_quality
from patrolstar.llm.storage import stored


def keep_good_texts(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Drop documents that the weak quality rules reject together."""
    return text_quality.keep_good_documents(docs)


def keep_one_copy(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return similar_documents.keep_first_of_group(docs)


def mask_personal_data(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Put placeholders in place of personal data and count characters again."""
    masked = docs.withColumn("text", personal_data.mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else masked


def mix_sources(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return source_mix.mixed_documents(docs)


def encode_tokens(_spark: SparkSession, docs: DataFrame, _folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text.  A null
    or empty text has no tokens and decodes exactly."""
    coded = docs.select("doc_id", "source", byte_pairs.encode_and_check(F.col("text"), byte_pairs.read_definition()).alias("coded"))
    return coded.select("doc_id", "source", F.size("coded.token_ids").alias("n_tokens"), "coded.*")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_copy),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("byte-pair tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
