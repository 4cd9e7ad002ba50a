"""New deliveries of the fact: how unusual they are, and merging them into the stored tables.

``start_tables`` stores the clean fact and both reports with what a merge needs to know of older rows;
``merge_delivery`` brings them up to date with newly delivered files. Only claim counts that were not
delivered can change later, since they are the mean of their prescriber's known ones. So the stored
clean fact has two parts: the rows of each delivery, which are written once and read where they have a
count, and the few others with filled counts, which a merge writes anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxflow import sinks
from rxflow.functions import is_missing, round_half_up_int
from rxflow.operators.joins import null_safe_keys
from rxflow.plans.reports import join_city_activity, normalize_key, top_prescribers
from rxflow.schemas import CLEAN_FACT_NAMES, RAW_FACT_COLUMNS, RAW_FACT_NAMES
from rxflow.sources import csv_lines
from rxflow.streaming.streams import (
    city_activity_from_aggregates,
    claim_key_aggregates,
    kept_rows,
    possible_top_rows,
)

TEXT_COLUMNS = [name for name, kind in RAW_FACT_COLUMNS if kind == "string"]
NUMBER_COLUMNS = [name for name, kind in RAW_FACT_COLUMNS if kind != "string"]


def value_counts(rows: DataFrame, columns: list[str], kind: str, *keys: str) -> DataFrame:
    """How often each value of each column occurs, for each combination of ``keys``; missing ones as NULL."""
    types = {field.name: field.dataType for field in rows.schema.fields}
    entries = [
        F.struct(F.lit(name).alias("column_name"), F.when(~is_missing(F.col(name), types[name]), F.col(name).cast(kind)).alias("value"))
        for name in columns
    ]
    long = rows.select(*keys, F.inline(F.array(*entries)))
    return long.groupBy(*keys, "column_name", "value").agg(F.count("*").alias("n"))


def stretch_of(value: Column) -> Column:
    """Number of the stretch of the number line that holds a value; it never falls as values rise."""
    return F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * 64)


def with_share_up_to(counts: DataFrame) -> DataFrame:
    """Value counts of number columns with ``total`` and ``upto``, the values of the column up to and including each.

    Running sums are taken within short stretches of the number line and start from the sum of the
    stretches before, so no task has to order a whole column.
    """
    marked = counts.withColumn("stretch", stretch_of(F.col("value")))
    sums = marked.groupBy("column_name", "stretch").agg(F.sum("n").alias("held"))
    earlier = Window.partitionBy("column_name").orderBy("stretch")
    before = F.sum("held").over(earlier) - F.col("held")
    sums = sums.select("column_name", "stretch", before.alias("before"), F.sum("held").over(Window.partitionBy("column_name")).alias("total"))
    within = Window.partitionBy("column_name", "stretch").orderBy("value")
    summed = marked.withColumn("within", F.sum("n").over(within))
    return summed.join(sums, ["column_name", "stretch"]).withColumn("upto", F.col("before") + F.col("within"))


def delivery_drift(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """How far each delivered file's values lie from the stored fact's, column by column.

    ``delivered`` has ``file_name`` beside the raw columns. Returns for each file and column its rows,
    the share of missing values in the file and in the stored fact, and ``distance`` between the
    distributions of the others, from 0 (the same) to 1 (nothing in common): half the summed
    difference of the shares of each text, or the largest difference between the shares of numbers up
    to any value. It is NULL if either side has no value.

    Each distinct value is counted before anything is joined. Only values that a file holds are
    compared one by one: the shares of all others sum up to what the file's values leave over, and
    between a file's numbers its own running share does not change.
    """
    delivered = sinks.stored(delivered.select("file_name", *RAW_FACT_NAMES), "delivered-rows")
    pair = ["file_name", "column_name"]

    def sides(columns: list[str], kind: str) -> tuple[DataFrame, DataFrame]:
        return (
            sinks.stored(value_counts(stored, columns, kind), "stored-values"),
            sinks.stored(value_counts(delivered, columns, kind, "file_name"), "delivered-values"),
        )

    def totals(counts: DataFrame, *keys: str) -> DataFrame:
        known = F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
        return counts.groupBy(*keys).agg(F.sum("n").alias("rows"), F.coalesce(known, F.lit(0)).alias("known"))

    old_text, new_text = sides(TEXT_COLUMNS, "string")
    old_total, new_total = totals(old_text, "column_name"), totals(new_text, *pair)
    old_sums = old_total.select("column_name", F.col("rows").alias("old_rows"), F.col("known").alias("old_known"))
    both = new_text.where("value is not null").join(
        old_text.where("value is not null").withColumnRenamed("n", "old_n"), ["column_name", "value"], "left"
    )
    both = both.join(new_total, pair).join(old_sums, "column_name", "left")
    share, old_share = F.col("n") / F.col("known"), F.coalesce(F.try_divide("old_n", "old_known"), F.lit(0.0))
    text = both.groupBy(*pair).agg(((F.sum(F.abs(share - old_share)) + 1 - F.sum(old_share)) / 2).alias("distance"))

    old_number, new_number = sides(NUMBER_COLUMNS, "double")
    number_total, new_number_total = totals(old_number, "column_name"), totals(new_number, *pair)
    known_old, known_new = old_number.where("value is not null"), new_number.where("value is not null")
    asked = known_new.select("column_name", "value").distinct().withColumn("n", F.lit(0).cast("long"))
    merged = known_old.unionByName(asked).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    old_upto = with_share_up_to(merged).select(
        "column_name", "value", F.col("n").alias("old_n"), F.col("upto").alias("old_upto"), F.col("total").alias("old_known")
    )
    files = known_new.withColumn("column_name", F.concat_ws("\n", "file_name", "column_name"))
    new_upto = with_share_up_to(files).select(
        F.substring_index("column_name", "\n", -1).alias("column_name"), "file_name", "value", "n", "upto", F.col("total").alias("known")
    )
    compared = new_upto.join(old_upto, ["column_name", "value"])
    at = F.abs(F.col("upto") / F.col("known") - F.try_divide("old_upto", "old_known"))
    below = F.abs((F.col("upto") - F.col("n")) / F.col("known") - F.try_divide(F.col("old_upto") - F.col("old_n"), "old_known"))
    number = compared.groupBy(*pair).agg(F.max(F.greatest(at, below)).alias("distance"))

    rows = new_total.unionByName(new_number_total)
    old_rows = old_total.unionByName(number_total).select("column_name", F.col("rows").alias("old_rows"), F.col("known").alias("old_known"))
    return (
        rows.join(old_rows, "column_name", "left")
        .join(text.unionByName(number), pair, "left")
        .select(
            *pair,
            F.col("rows").alias("file_rows"),
            (1 - F.col("known") / F.col("rows")).alias("missing_share"),
            (1 - F.try_divide("old_known", "old_rows")).alias("stored_missing_share"),
            F.when(F.col("old_known") > 0, F.col("distance")).alias("distance"),
        )
    )


def recover_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Raw rows lacking ``npi`` or ``drug_name``, filled where other rows leave one choice only.

    A missing ``npi`` is that of the rows with the same names, specialty, city and state (city and
    state regardless of case and outer spaces; NULL agrees with NULL), a missing ``drug_name`` that of
    the rows with the same ``generic_name``, if all that have one agree. ``npi_filled`` and
    ``drug_filled`` tell what was filled. Evidence is the delivered values only.
    """
    person = {
        "last": F.col("nppes_provider_last_org_name"),
        "first": F.col("nppes_provider_first_name"),
        "spclt": F.col("specialty_description"),
        "city": normalize_key("nppes_provider_city"),
        "state": normalize_key("nppes_provider_state"),
    }

    def sole(value: str) -> Column:
        return F.when(F.min(value) == F.max(value), F.min(value))

    people = raw.where("npi is not null").groupBy(*(column.alias(f"_{name}") for name, column in person.items()))
    people = people.agg(sole("npi").alias("_npi"))
    drugs = raw.where("drug_name is not null").groupBy(F.col("generic_name").alias("_generic")).agg(sole("drug_name").alias("_drug"))

    rows = raw.where("npi is null or drug_name is null").withColumns(person)
    found = rows.join(people, null_safe_keys(rows, people, [(name, f"_{name}") for name in person]), "left")
    found = found.join(drugs, found["generic_name"].eqNullSafe(drugs["_generic"]), "left")
    filled = {"npi": F.coalesce("npi", "_npi"), "drug_name": F.coalesce("drug_name", "_drug")}
    return found.select(
        *(filled.get(name, F.col(name)).alias(name) for name in RAW_FACT_NAMES),
        (F.col("npi").isNull() & F.col("_npi").isNotNull()).alias("npi_filled"),
        (F.col("drug_name").isNull() & F.col("_drug").isNotNull()).alias("drug_filled"),
    )


CITY = ["presc_state", "presc_city"]
CHANGED_TOTALS = ["trx_before", "presc_before", "trx_after", "presc_after"]
CHANGES = f"presc_state string, presc_city string, {', '.join(f'{name} bigint' for name in CHANGED_TOTALS)}"
#: The top-prescribers report: ranks, least and most years of experience.
TOP = (5, 20, 50)


def start_tables(raw: DataFrame, clean_city: DataFrame, root: str) -> None:
    """Store the clean fact and both reports over the raw rows, ready for merges, as the first release."""
    files = raw.sparkSession.createDataFrame([], "file_name string")
    _merge(kept_rows(raw), files, clean_city, root, sinks.new_run_id())


def merge_delivery(lines: DataFrame, clean_city: DataFrame, root: str) -> DataFrame:
    """Merge delivered CSV lines into the tables under ``root``; returns the cities whose totals changed.

    Lines of files that were merged before are passed over. Afterwards the stored tables are what they
    would be over all rows together: the clean fact (``read_clean_fact``) and the outputs
    ``city_report`` and ``top_prescribers``. Rejected lines are the output ``quarantine``, of the last
    merge. All of them change in one step; a stopped merge changes nothing.

    The result has claims and prescribers of each changed city before and after, as it is in the
    fact: no claims (NULL) and 0 prescribers before if it is new.
    """
    spark, run_id = lines.sparkSession, sinks.new_run_id()
    new = lines.join(sinks.read_output(spark, root, "merged_files"), "file_name", "left_anti")
    files = sinks.stored(new.select("file_name").distinct(), "new-files")
    if files.isEmpty():
        return spark.createDataFrame([], CHANGES)
    parsed = sinks.stored(csv_lines.parse_fact_lines(new), "parsed-delivery")
    sinks.stage(csv_lines.quarantined_lines(parsed), root, "quarantine", run_id)
    released = _merge(kept_rows(csv_lines.accepted_rows(parsed)), files, clean_city, root, run_id)
    return spark.read.parquet(released["changed_cities"])


def read_clean_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean fact."""
    parts = [row["folder"] for row in sinks.read_output(spark, root, "clean_fact_parts").collect()]
    known = spark.read.parquet(*parts).where("trx_cnt is not null")
    return known.unionByName(sinks.read_output(spark, root, "clean_fact_filled"))


def _merge(rows: DataFrame, files: DataFrame, clean_city: DataFrame, root: str, run_id: str) -> dict[str, str]:
    """Release the tables with the cleaned ``rows`` added, whose missing counts are not filled yet.

    The rows are written once, as a part of the clean fact, and all tables are made from that part.
    """
    spark, rows = rows.sparkSession, rows.select(*CLEAN_FACT_NAMES)
    part = f"{root.rstrip('/')}/clean_fact_rows/{run_id}"
    rows.write.parquet(part)
    rows = spark.read.schema(rows.schema).parquet(part)
    lacking = rows.where("trx_cnt is null")
    # The default is never taken. It tells Spark that no count is missing, so it looks for none.
    known = rows.where("trx_cnt is not null").withColumn("trx_cnt", F.coalesce("trx_cnt", F.lit(0)))

    def earlier(output: str, empty: DataFrame) -> DataFrame:
        folder = sinks.released(spark, root, output)
        return empty.limit(0) if folder is None else spark.read.parquet(folder)

    def written(table: DataFrame, output: str) -> DataFrame:
        return spark.read.parquet(sinks.stage(table, root, output, run_id))

    parts = spark.createDataFrame([(part,)], "folder string")
    written(earlier("clean_fact_parts", parts).union(parts), "clean_fact_parts")
    written(earlier("merged_files", files).union(files), "merged_files")

    added = claim_key_aggregates(rows)
    totals = [F.sum(name).alias(name) for name in added.columns[3:]]
    older = earlier("prescriber_places", added).withColumn("has_new_rows", F.lit(False))
    places = older.unionByName(added.withColumn("has_new_rows", F.lit(True))).groupBy("presc_id", *CITY)
    places = written(places.agg(*totals, F.bool_or("has_new_rows").alias("has_new_rows")), "prescriber_places")

    # Prescribers with new rows: their means can change, and with them older filled counts.
    touched = places.where("has_new_rows").select("presc_id").distinct()
    sums = places.join(touched, "presc_id", "left_semi").groupBy("presc_id")
    mean = round_half_up_int(F.try_divide(F.sum("known_sum").cast("double"), F.sum("known_rows")))
    means = sums.agg(mean.alias("_mean"), F.lit(True).alias("_touched"))
    filled = earlier("clean_fact_filled", lacking).unionByName(lacking).join(means, "presc_id", "left")
    filled = filled.withColumn("trx_cnt", F.when(F.col("_touched"), F.col("_mean")).otherwise(F.col("trx_cnt")))
    filled = written(filled.select(*CLEAN_FACT_NAMES), "clean_fact_filled")

    cities = places.join(touched, "presc_id", "left_semi").select(*(F.col(name).alias(f"_{name}") for name in CITY)).distinct()
    now = city_activity_from_aggregates(places, cities)
    before = earlier("city_activity", now).toDF(*CITY, "trx_before", "presc_before")
    both = before.unionByName(now.toDF(*CITY, "trx_after", "presc_after"), allowMissingColumns=True).groupBy(*CITY)
    both = sinks.stored(both.agg(*(F.max(name).alias(name) for name in CHANGED_TOTALS)), "city-totals")
    recounted = F.col("presc_after").isNotNull()
    latest = [F.when(recounted, F.col(f"{name}_after")).otherwise(F.col(f"{name}_before")).alias(f"{name}_counts") for name in ("trx", "presc")]
    activity = written(both.select(*CITY, *latest), "city_activity")
    written(join_city_activity(clean_city, activity), "city_report")
    changes = both.where(recounted).withColumn("presc_before", F.coalesce("presc_before", F.lit(0)))
    same = F.col("trx_before").eqNullSafe(F.col("trx_after")) & (F.col("presc_before") == F.col("presc_after"))
    written(changes.where(~same), "changed_cities")

    top = written(possible_top_rows(earlier("top_known", known).unionByName(known), *TOP), "top_known")
    written(top_prescribers(top.unionByName(filled), *TOP), "top_prescribers")
    return sinks.release(spark, root, run_id)
