"""The corpus operators applied to the tables of a data folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm import bpe, decontaminate, hilbert, katz, licenses, outliers, pieces, pii, quality, search, secrets, simhash
from rxflow.llm.corpus import fold, new_folder, read_table, stored, texts

#: Documents scoring less are rejected.
QUALITY_THRESHOLD = 0.7
#: Of so many folds of documents, one is kept out when the quality model learns.
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
#: The same for the language model.
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2


def joined_spans(spans: Column, kind: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x[kind], x["start"], x["end"])), ",")


def count_of(spans: str, kind: str, name: str) -> Column:
    """Number of spans of one kind, as ``n_<name>``."""
    return F.size(F.filter(spans, lambda x: x[kind] == name)).cast("long").alias(f"n_{name}")


def byte_bpe_pieces() -> list[bytes]:
    """The byte-level vocabulary in the folder of public tokenizers."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, through a ledger of its own for this run."""
    found = secrets.scan_documents(read_table(spark, folder, "documents"), new_folder(spark, "secret-ledger"))
    counts = [count_of("findings", "rule", rule.name) for rule in secrets.BASE_RULES]
    base = F.filter("findings", lambda x: x["rule"].isin([rule.name for rule in secrets.BASE_RULES]))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined_spans(base, "rule"), 256).alias("base_sha256"),
        joined_spans(F.col("findings"), "rule").alias("spans"),
    )


def quality_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` (from learning) and ``vector`` of each document, stored."""
    held_out = fold("doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT
    vector = quality.statistics(F.col("text"))
    return stored(texts(documents).select("doc_id", held_out.alias("held_out"), vector.alias("vector")), "statistics")


def quality_model(rows: DataFrame, labels: DataFrame) -> quality.Discriminant | None:
    """Model learned from the labelled rows that are not held out."""
    labelled = rows.where("not held_out").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return quality.fit(labelled, "vector", "label")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of each document, learned from the labels of the other folds."""
    rows = quality_statistics(documents)
    score = quality.score(F.col("vector"), quality_model(rows, labels))
    return rows.select("doc_id", "held_out", score.alias("score"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it passes."""
    scores = quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the least id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of what they decode to."""
    pieces = byte_bpe_pieces()
    encoded = texts(read_table(spark, folder, "documents")).select("doc_id", bpe.encode(F.col("text"), pieces).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), pieces))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under a SentencePiece model, with digests of its ids and of what they decode to."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = texts(read_table(spark, folder, "documents"))
    encoded = documents.select("doc_id", pieces.encode(F.col("text"), model, end_id=True).alias("ids"))
    return encoded.withColumn("decoded", pieces.decode(F.col("ids"), model)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hilbert_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, in runs along a curve through language, source and size."""
    documents = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    assigned = hilbert.assign_shards(stored(rows, "shard-rows"), ["lang", "source", "size"], shards, tie="doc_id")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, by notices and identifier tags."""
    base = licenses.BASE_PHRASES
    found = texts(read_table(spark, folder, "documents")).select(
        "doc_id", licenses.find_licenses(F.col("text")).alias("found")
    )
    notices = F.filter("found.notices", lambda x: x["phrase"].isin(list(base)))
    label = F.create_map(*(F.lit(x) for pair in base.items() for x in pair))
    return found.withColumn("base", notices).select(
        "doc_id",
        "found.n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("base.phrase", lambda x: label[x]))), ",").alias(
            "base_labels"
        ),
        F.array_join("found.labels", ",").alias("labels"),
        "found.score",
    )


def robust_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, whether it breaks a rule, and whether it is kept."""
    text = F.coalesce("text", F.lit("")).alias("text")
    documents = read_table(spark, folder, "documents").select("doc_id", text, "lang", "source")
    found = outliers.judged(documents, ["lang", "source"])
    return found.select(*(name for name in found.columns if name != "distance"), "distance")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = pii.find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda x: x["kind"].isin(list(pii.BASE_KINDS)))
    return found.select(
        "doc_id",
        *(count_of("spans", "kind", kind) for kind in pii.BASE_KINDS),
        F.sha2(joined_spans(base, "kind"), 256).alias("base_sha256"),
        joined_spans(F.col("spans"), "kind").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = fold("doc_id", MODEL_FOLDS) == MODEL_HELD_OUT
    scored = katz.score_documents(read_table(spark, folder, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
