"""Helpers shared by the corpus operators: document columns, folds, stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.sinks import work_root

#: A key is frequent if it has at least one part in so many of all rows; so no more can be frequent.
FREQUENT_KEYS = 1000

#: Characters that separate words: space, tab, newline, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just ``doc_id`` and ``text``, a null text as an empty one.

    Projecting first keeps other columns of the input, whatever their names, out of the
    operators' way and out of the scan.
    """
    return documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def fold(id_col: str | Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a new folder for one call, under the shared folder of ``spark.checkpoint.dir``."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    What follows starts from stored rows: a lost executor costs a reread, not the work before,
    and several consumers share one computation. The table stays as long as lazy results may
    need it; it goes with the checkpoint folder.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_by_key(df: DataFrame, label: str, key: str) -> DataFrame:
    """Like ``stored``, in buckets by ``key``: what is grouped or joined by the key need not be shuffled again."""
    spark = df.sparkSession
    name = f"{label}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", f"{work_root(spark)}/{name}").saveAsTable(name, format="parquet")
    return spark.table(name)


def frequent_keys(rows: DataFrame, key: str) -> list:
    """Values of ``key`` that hold at least one part in FREQUENT_KEYS of all rows; nulls aside."""
    counts = stored(rows.groupBy(key).agg(F.count("*").alias("_rows")), "key-counts")
    total = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    often = counts.where((F.col("_rows") * FREQUENT_KEYS >= total) & F.col(key).isNotNull())
    return [row[key] for row in often.select(key).collect()]


def join_by_key(rows: DataFrame, table: DataFrame, key: str, frequent: list, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which has one row at most for each value of ``key``.

    Rows with one of the ``frequent`` keys stay where they are, and those keys' few rows of
    ``table`` are sent to them. Only the others are shuffled, so no task gets a large group.
    """
    if not frequent:
        return rows.join(table, key, how)
    often = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    near = rows.where(often).join(F.broadcast(table.where(often)), key, how)
    return near.unionByName(rows.where(~often).join(table.where(~often), key, how))
