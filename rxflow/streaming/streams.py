"""Streaming ingestion, file discovery and continuously maintained reports.

Sources are folders into which new files land (Parquet files of CSV lines, or of staging
listing rows). Spark's file source records which files each micro-batch took in its
checkpoint, so a restarted query resumes where the stopped one ended. Its ``maxFileAge`` is
lifted: by default the source ignores files whose modification time is more than a week older
than the newest file seen, which would drop late deliveries that keep their original time.

Sinks are of two kinds:

* row outputs (accepted rows, quarantined lines, data files) go to Spark's file
  sink, whose commit log makes every micro-batch visible exactly once, even when a batch is
  replayed after a stop;
* running aggregates (missing-value profile, city report) run in complete mode and each
  micro-batch publishes the current result as a new committed version (``rxflow.sinks``), so
  readers always see one whole, consistent snapshot.

Every ``start_*`` function returns the started ``StreamingQuery`` objects; ``trigger`` is
passed to ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` to process what
has arrived and stop, or ``{"processingTime": "1 minute"}`` to keep running).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxflow import sinks
from rxflow.functions import parse_years, round_half_up_int
from rxflow.operators import cleaning
from rxflow.operators.aggregates import missing_profile_aggregates, profile_rows
from rxflow.operators.joins import null_safe_keys
from rxflow.operators.ranking import dense_rank_window
from rxflow.plans.reports import join_city_activity, top_prescribers
from rxflow.schemas import CSV_LINES_SCHEMA, RAW_FACT_NAMES, STAGING_FILES_SCHEMA
from rxflow.sources import csv_lines, staging

# Files older than this, relative to the newest file seen, would be skipped by the source.
NEVER_TOO_OLD = "36500d"


def landing_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows of Parquet files arriving in ``folder``, late files included."""
    reader = spark.readStream.schema(schema).option("maxFileAge", NEVER_TOO_OLD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered CSV lines (file_name, line_no, line)."""
    return landing_stream(spark, folder, CSV_LINES_SCHEMA, max_files_per_trigger)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def start_fact_ingest(
    spark: SparkSession,
    landing: str,
    accepted_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    trigger: dict,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Parse arriving CSV lines; append accepted rows and quarantined lines to two tables.

    Each table has its own query and checkpoint, so each resumes independently after a stop;
    the file sinks make every line land exactly once in exactly one of the two.
    """
    parsed = csv_lines.parse_fact_lines(line_stream(spark, landing, max_files_per_trigger))
    return [
        _file_sink(csv_lines.accepted_rows(parsed), accepted_path, f"{checkpoint_root}/accepted", trigger),
        _file_sink(csv_lines.quarantined_lines(parsed), quarantine_path, f"{checkpoint_root}/quarantine", trigger),
    ]


def start_file_discovery(
    spark: SparkSession, landing: str, files_path: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Record each data file of arriving staging listings once, whatever its modification time.

    A file listed again later is dropped by path; the set of seen paths is kept in the query's
    state store, so it survives restarts. It grows with the number of files, not with data.
    """
    listing = landing_stream(spark, landing, STAGING_FILES_SCHEMA)
    files = staging.choose_data_files(listing).dropDuplicates(["path"])
    return _file_sink(files, files_path, checkpoint, trigger)


def start_missing_profile(
    spark: SparkSession, landing: str, output_root: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Running missing-value counts of the 22 raw columns over accepted streamed rows.

    The counts are one global aggregate kept in the state store; each micro-batch publishes
    the 22-row profile as a new version of ``missing_profile`` under ``output_root``.
    """
    rows = csv_lines.accepted_rows(csv_lines.parse_fact_lines(line_stream(spark, landing))).select(*RAW_FACT_NAMES)
    fields = rows.schema.fields
    totals = rows.agg(*missing_profile_aggregates(rows))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        profile = profile_rows(batch, fields).select("column_name", "missing_count", "row_count")
        sinks.publish(profile, output_root, "missing_profile", sinks.new_run_id())

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def kept_rows(accepted: DataFrame) -> DataFrame:
    """Cleaned fact rows before imputation: complete rows, renamed, years parsed."""
    renamed = cleaning.rename_fact_columns(cleaning.drop_incomplete_rows(accepted))
    return renamed.withColumn("year_exp", parse_years(F.col("year_exp")))


def claim_key_aggregates(rows: DataFrame) -> DataFrame:
    """Per (presc_id, presc_state, presc_city): known claim sum and count, rows lacking one.

    These few numbers per prescriber and city are all the city report needs, imputation
    included, so a stream can keep them in its state store instead of keeping rows.
    """
    return rows.groupBy("presc_id", "presc_state", "presc_city").agg(
        F.sum(F.col("trx_cnt").cast("bigint")).alias("known_sum"),
        F.count("trx_cnt").alias("known_rows"),
        F.count_if(F.col("trx_cnt").isNull()).alias("missing_rows"),
    )


def city_activity_from_aggregates(aggregates: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Claims and prescribers per (presc_state, presc_city), computed from ``claim_key_aggregates``.

    A row lacking a claim count takes its prescriber's rounded mean over all known counts (in
    every state and city), so a key contributes its known sum plus its missing rows times that
    mean; a key with neither contributes NULL, which the sum skips. ``cities`` (``_presc_state``,
    ``_presc_city``) restricts the result.
    """
    means = aggregates.groupBy("presc_id").agg(
        round_half_up_int(F.try_divide(F.sum("known_sum").cast("double"), F.sum("known_rows"))).alias("mean_trx")
    )
    if cities is not None:
        pairs = [("presc_state", "_presc_state"), ("presc_city", "_presc_city")]
        aggregates = aggregates.join(cities, null_safe_keys(aggregates, cities, pairs), "left_semi")
    keyed = aggregates.join(means, "presc_id", "left")
    imputed = F.when(F.col("missing_rows") > 0, F.col("missing_rows") * F.col("mean_trx").cast("bigint"))
    known = F.when(F.col("known_rows") > 0, F.col("known_sum"))
    contribution = F.when(known.isNull(), imputed).when(imputed.isNull(), known).otherwise(known + imputed)
    return keyed.groupBy("presc_state", "presc_city").agg(
        F.sum(contribution).alias("trx_counts"), F.count_distinct("presc_id").alias("presc_counts")
    )


def city_report_from_aggregates(clean_city: DataFrame, aggregates: DataFrame) -> DataFrame:
    """The city report computed from ``claim_key_aggregates``."""
    return join_city_activity(clean_city, city_activity_from_aggregates(aggregates))


def start_city_report(
    spark: SparkSession, landing: str, clean_city: DataFrame, output_root: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """City report kept current as CSV lines arrive.

    The stream keeps ``claim_key_aggregates`` in its state store (one entry per prescriber and
    city, not per row); each micro-batch turns the complete aggregate table into the report and
    publishes it as a new version of ``city_report``. Later rows of a prescriber change its
    mean, and the next published version reflects them.
    """
    rows = kept_rows(csv_lines.accepted_rows(csv_lines.parse_fact_lines(line_stream(spark, landing))))
    aggregates = claim_key_aggregates(rows)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with sinks.stored_for_now(batch, "city-aggregates") as aggregated:  # the report reads it twice
            report = city_report_from_aggregates(clean_city, aggregated)
            sinks.publish(report, output_root, "city_report", sinks.new_run_id())

    return (
        aggregates.writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def possible_top_rows(rows: DataFrame, k: int, lo: int, hi: int) -> DataFrame:
    """Of cleaned rows before imputation, those that can be in the top ``k`` now or later.

    These are the eligible rows among their state's ``k`` highest known counts, a mark that more
    rows only raise, and the eligible rows without a count, whose prescriber's mean can change.
    """
    eligible = cleaning.experience_filter(rows, lo, hi)
    known = dense_rank_window(eligible.where("trx_cnt is not null"), ["presc_state"], "trx_cnt", "__rank", k)
    return known.drop("__rank").unionByName(eligible.where("trx_cnt is null"))


def known_claims(rows: DataFrame) -> DataFrame:
    """Sum and number of each prescriber's known claim counts."""
    known = rows.where("trx_cnt is not null").groupBy("presc_id")
    return known.agg(F.sum(F.col("trx_cnt").cast("bigint")).alias("known_sum"), F.count("*").alias("known_rows"))


def top_prescribers_from_state(rows: DataFrame, claims: DataFrame, k: int, lo: int, hi: int) -> DataFrame:
    """The top-prescribers report from ``possible_top_rows`` and ``known_claims`` of all rows."""
    mean = round_half_up_int(F.col("known_sum").cast("double") / F.col("known_rows"))
    means = claims.select("presc_id", mean.alias("__mean"))
    missing = rows.where("trx_cnt is null").join(means, "presc_id", "left")
    filled = missing.withColumn("trx_cnt", F.col("__mean")).drop("__mean")
    return top_prescribers(rows.where("trx_cnt is not null").unionByName(filled), k, lo, hi)


def start_top_prescribers(
    spark: SparkSession,
    landing: str,
    output_root: str,
    checkpoint: str,
    trigger: dict,
    k: int = 5,
    lo: int = 20,
    hi: int = 50,
) -> StreamingQuery:
    """Top-prescribers report kept current as CSV lines arrive.

    Every micro-batch publishes the report as ``top_prescribers`` under ``output_root``. Between
    batches the rows that can still matter and each prescriber's claim sums are kept in the folder
    ``_top_state`` there, a folder for each batch. A batch builds on the last complete folder of an
    earlier batch, so one that is replayed after a stop counts nothing twice. Older folders are
    removed as the stream goes on; those of a stopped stream stay.
    """
    rows = kept_rows(csv_lines.accepted_rows(csv_lines.parse_fact_lines(line_stream(spark, landing))))
    state_root = f"{output_root.rstrip('/')}/_top_state"
    written: list[str] = []

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        before = last_complete_state(own, state_root, batch_id)
        folder = f"{state_root}/{batch_id:012d}-{sinks.new_run_id()}"
        with sinks.stored_for_now(batch, "cleaned-rows") as new:
            candidates, claims = possible_top_rows(new, k, lo, hi), known_claims(new)
            if before:
                candidates = possible_top_rows(candidates.unionByName(own.read.parquet(f"{before}/rows")), k, lo, hi)
                claims = claims.unionByName(own.read.parquet(f"{before}/claims")).groupBy("presc_id")
                claims = claims.agg(F.sum("known_sum").alias("known_sum"), F.sum("known_rows").alias("known_rows"))
            candidates.write.parquet(f"{folder}/rows")
            claims.write.parquet(f"{folder}/claims")  # written last: its marker completes the state
        kept = own.read.parquet(f"{folder}/rows"), own.read.parquet(f"{folder}/claims")
        sinks.publish(top_prescribers_from_state(*kept, k, lo, hi), output_root, "top_prescribers", sinks.new_run_id())
        written.append(folder)
        while len(written) > 2:  # the state before may be needed for a replay
            sinks.remove_own_folder(own, written.pop(0))

    return (
        rows.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def last_complete_state(spark: SparkSession, state_root: str, batch_id: int) -> str | None:
    """The newest complete state folder of the batches before ``batch_id``; None if there is none."""
    root, fs = sinks.hadoop_path(spark, state_root)
    if not fs.exists(root):
        return None
    names = sorted((status.getPath().getName() for status in fs.listStatus(root)), reverse=True)
    for name in names:
        if int(name.split("-")[0]) < batch_id:
            if fs.exists(sinks.hadoop_path(spark, f"{state_root}/{name}/claims/_SUCCESS")[0]):
                return f"{state_root}/{name}"
    return None
