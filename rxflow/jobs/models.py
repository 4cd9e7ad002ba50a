"""Model-based queries: claim counts predicted by a trained model, prescriber peer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.jobs.cleaning import clean_fact, raw_fact
from rxflow.operators import models
from rxflow.sinks import work_root


def claim_count_model_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete raw rows with a model's claim-count prediction filling the missing counts."""
    return models.claim_count_model_impute(raw_fact(spark, data_dir))


def prescriber_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prescriber's peer group by drug mix and claim volume."""
    return models.prescriber_peer_groups(clean_fact(spark, data_dir))


def claim_model_accuracy(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Held-out error of the claim-count model and of the prescriber's mean.

    Each run's figures are added, with the data folder and the time, to the table in folder
    ``history``, to compare with later runs; by default one in the session's work folder.
    """
    history = history or f"{work_root(spark)}/claim-model-accuracy"
    figures = models.claim_model_accuracy(raw_fact(spark, data_dir))
    row = spark.createDataFrame(figures.collect(), figures.schema)  # one row, computed once
    row.select(F.current_timestamp().alias("run_at"), F.lit(data_dir).alias("data_dir"), "*").write.mode("append").parquet(history)
    return row
