"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` are the documents the stage before kept and
``folder`` holds the tables ``labels`` and ``benchmark``. Its result is stored before the next one
starts, so a stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm import bpe, decontaminate, quality, queries, secrets, simhash
from rxflow.llm.corpus import new_folder, read_table, stored

#: Near duplicates are told by shingles of so many words.
SHINGLE = 4


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = queries.quality_model(queries.quality_statistics(docs), read_table(spark, folder, "labels"))
    score = quality.score(quality.statistics(F.col("text")), model)
    return docs.where(score >= queries.QUALITY_THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the least id, or the least hash of its text.

    Rows without an id come last. Rows that repeat both id and text are one document.
    """
    no_id, text = F.col("doc_id").isNull(), F.coalesce("text", F.lit(""))
    own_id = F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType))
    rows = docs.withColumn("_row", F.struct(no_id, own_id, F.sha2(text, 256)))
    groups = simhash.near_duplicates(rows, SHINGLE, id_col="_row")
    least = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(least, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets cut out of their texts."""
    return secrets.redacted_documents(docs, new_folder(spark, "secret-ledger"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to it exactly."""
    pieces = queries.byte_bpe_pieces()
    encoded = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("ids", bpe.encode(F.col("text"), pieces))
    exact = bpe.decode(F.col("ids"), pieces) == F.col("text").cast("binary")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's rows."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
