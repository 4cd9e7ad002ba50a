"""Views of prescribers and drugs for analysts: one record per prescriber, peers, savings, pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.functions import full_name, parse_years
from rxflow.operators.cleaning import drop_incomplete_rows
from rxflow.sinks import stored


def prescriber_directory(raw: DataFrame) -> DataFrame:
    """One record per known ``npi``, each value being the one most of its rows hold.

    Ties go to the value first in code-point order. City and state vote as a pair, regardless of
    case and outer spaces; rows without a number of years do not vote on it. Votes are counted
    before they are shuffled, so a prescriber with many rows is no burden, and stored, so the fact
    is read once for all values.
    """
    tidy = lambda name: F.upper(F.trim(name))
    votes = raw.where(F.col("npi").isNotNull()).groupBy(
        F.col("npi").alias("presc_id"),
        full_name(F.col("nppes_provider_first_name"), F.col("nppes_provider_last_org_name")).alias("name"),
        F.struct(
            tidy("nppes_provider_state").alias("presc_state"), tidy("nppes_provider_city").alias("presc_city")
        ).alias("place"),
        F.col("specialty_description").alias("spclt"),
        parse_years(F.col("year_exp")).alias("years"),
    ).agg(F.count(F.lit(1)).alias("votes"))
    votes = stored(votes, "prescriber-votes")

    def agreed(value: str) -> DataFrame:
        counted = votes.where(F.col(value).isNotNull()).groupBy("presc_id", value).agg(F.sum("votes").alias("n"))
        return counted.groupBy("presc_id").agg(F.min(F.struct(-F.col("n"), F.col(value)))[value].alias(value))

    result = votes.groupBy("presc_id").agg(F.sum("votes").alias("rows"))
    for value in ("name", "place", "spclt", "years"):
        result = result.join(agreed(value), "presc_id", "left")
    return result.select(
        "presc_id",
        F.col("name").alias("presc_fullname"),
        "place.presc_state",
        "place.presc_city",
        F.col("spclt").alias("presc_spclt"),
        F.col("years").alias("year_exp"),
        "rows",
    )


def brand_generic_savings(raw: DataFrame) -> DataFrame:
    """Per substance sold both ways: brand cost beyond the same days supplied as the generic."""
    cost = F.col("total_drug_cost")
    finite = cost.isNotNull() & ~F.isnan(cost) & (F.abs(cost) < float("inf"))
    name = lambda column: F.upper(F.trim(column))
    rows = drop_incomplete_rows(raw).where(finite).select(
        name("generic_name").alias("generic_name"),
        (name("drug_name") == name("generic_name")).alias("generic"),
        F.col("total_day_supply").cast("bigint").alias("days"),
        cost.alias("cost"),
    )
    total = lambda column, generic: F.sum(F.when(F.col("generic") == generic, F.col(column)))
    sums = rows.groupBy("generic_name").agg(
        total("days", False).alias("brand_days"),
        total("cost", False).alias("brand_cost"),
        total("days", True).alias("generic_days"),
        total("cost", True).alias("generic_cost"),
    )
    saving = F.col("brand_cost") - F.col("brand_days") * F.col("generic_cost") / F.col("generic_days")
    return sums.where("brand_days > 0 and generic_days > 0").withColumn("saving", saving)


def prescriber_outlier_scores(clean: DataFrame) -> DataFrame:
    """How far each prescriber's claims lie from the median of the specialty, in median deviations."""
    totals = clean.groupBy("presc_spclt", "presc_id").agg(F.sum("trx_cnt").alias("trx_counts"))
    totals = stored(totals.where(F.col("trx_counts").isNotNull()), "prescriber-totals")
    middle = totals.groupBy("presc_spclt").agg(
        F.count(F.lit(1)).alias("peers"), F.percentile("trx_counts", 0.5).alias("peer_median")
    )
    gaps = totals.join(middle, "presc_spclt")
    spread = gaps.groupBy("presc_spclt").agg(
        F.percentile(F.abs(F.col("trx_counts") - F.col("peer_median")), 0.5).alias("peer_spread")
    )
    score = F.try_divide(F.col("trx_counts") - F.col("peer_median"), F.col("peer_spread"))
    return gaps.join(spread, "presc_spclt").select(
        "presc_spclt", "presc_id", "trx_counts", "peers", "peer_median", "peer_spread", score.alias("score")
    )


def drugs_prescribed_together(clean: DataFrame, one_in: int = 100) -> DataFrame:
    """Pairs of drugs that at least one in ``one_in`` prescribers both have, and their lift.

    A pair can only be that frequent if both drugs are, so rarer drugs are left out before pairs
    are formed; how many frequent drugs there can be does not grow with the data.
    """
    held = stored(clean.select("presc_id", "drug_name").distinct(), "prescriber-drugs")
    everyone = held.agg(F.count_distinct("presc_id").alias("all"))
    frequent: Column = F.col("n") * one_in >= F.col("all")
    drugs = held.groupBy("drug_name").agg(F.count(F.lit(1)).alias("n")).join(everyone).where(frequent)
    kept = held.join(drugs.drop("all"), "drug_name")
    side = lambda letter: kept.select(
        "presc_id", F.col("drug_name").alias(f"drug_{letter}"), F.col("n").alias(f"prescribers_{letter}")
    )
    both = side("a").join(side("b"), "presc_id").where("drug_a < drug_b")
    keys = ["drug_a", "drug_b", "prescribers_a", "prescribers_b"]
    pairs = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).join(everyone).where(frequent)
    lift = F.col("n") * F.col("all") / (F.col("prescribers_a") * F.col("prescribers_b"))
    return pairs.select(*keys, F.col("n").alias("prescribers_both"), lift.alias("lift"))
