"""The claims reports, as functions of cleaned DataFrames.

Every function here is lazy but ``state_claim_rank``, which stores its small table of ranks. Grouped
measures are computed before any join, so joins see one row per group, not one per fact row.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxflow.functions import zip_count
from rxflow.operators.aggregates import activity_measures, claims_sum
from rxflow.operators.cleaning import drop_incomplete_rows, experience_filter
from rxflow.operators.ranking import dense_rank_desc, dense_rank_window
from rxflow.schemas import CITY_REPORT_NAMES, TOP_PRESCRIBERS_NAMES


def city_activity(clean: DataFrame) -> DataFrame:
    """Total claims and distinct prescribers per exact (presc_state, presc_city)."""
    return clean.groupBy("presc_state", "presc_city").agg(
        claims_sum().alias("trx_counts"),
        F.count_distinct("presc_id").alias("presc_counts"),
    )


def city_zip_counts(city: DataFrame) -> DataFrame:
    """ZIP codes listed per dimension row (see ``zip_count``)."""
    return city.select("id", "city", "state_id", zip_count(F.col("zips")).alias("zip_counts"))


def city_report(clean_city: DataFrame, clean: DataFrame) -> DataFrame:
    """Per dimension city with prescribers: ZIP count, total claims and distinct prescribers.

    The fact is aggregated per (state, city) first; the aggregate is then inner-joined to the
    dimension on state_id = presc_state and city = presc_city, compared exactly. A city key that
    repeats in the dimension repeats the group's totals; groups and cities without a partner
    drop out. The dimension is bounded by the number of cities, so Spark broadcasts it by its
    measured size; no hint is forced.
    """
    return join_city_activity(clean_city, city_activity(clean))


def join_city_activity(clean_city: DataFrame, activity: DataFrame) -> DataFrame:
    """The report's rows from the cleaned dimension and the activity of each (state, city)."""
    cities = clean_city.withColumn("zip_counts", zip_count(F.col("zips")))
    joined = cities.join(
        activity,
        (cities["state_id"] == activity["presc_state"]) & (cities["city"] == activity["presc_city"]),
        "inner",
    )
    return joined.select(*CITY_REPORT_NAMES)


def normalize_key(column: str) -> F.Column:
    """Upper-case and strip leading and trailing spaces; inner spaces and accents stay."""
    return F.upper(F.trim(F.col(column)))


def city_report_normalized(clean_city: DataFrame, clean: DataFrame) -> DataFrame:
    """City report with both sides' city and state keys trimmed and upper-cased first."""
    fact = clean.withColumn("presc_city", normalize_key("presc_city")).withColumn(
        "presc_state", normalize_key("presc_state")
    )
    cities = clean_city.withColumn("city", normalize_key("city")).withColumn("state_id", normalize_key("state_id"))
    return city_report(cities, fact)


def unmatched_fact_cities(clean_city: DataFrame, clean: DataFrame) -> DataFrame:
    """Fact (state, city) groups that no dimension row matches exactly, with their volume."""
    groups = clean.groupBy("presc_state", "presc_city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("presc_id").alias("prescribers"),
        claims_sum().alias("trx_counts"),
    )
    keys = clean_city.select(F.col("state_id"), F.col("city")).distinct()
    return groups.join(
        keys,
        (groups["presc_state"] == keys["state_id"]) & (groups["presc_city"] == keys["city"]),
        "left_anti",
    )


def duplicate_city_keys(clean_city: DataFrame) -> DataFrame:
    """Cleaned (state_id, city) keys held by two or more dimension rows."""
    return (
        clean_city.groupBy("state_id", "city")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("county_name").alias("counties"))
        .where(F.col("rows") >= 2)
    )


def top_prescribers(clean: DataFrame, k: int = 5, lo: int = 20, hi: int = 50) -> DataFrame:
    """Fact rows among each state's ``k`` highest distinct claim counts.

    Only rows with ``lo <= year_exp <= hi`` take part. Within each exact ``presc_state`` the
    claim count is dense-ranked, highest first, NULL after every known count; every row with a
    rank of at most ``k`` is kept, so ties can give more than ``k`` rows and a prescriber can
    appear several times. The rank is not output.
    """
    eligible = experience_filter(clean, lo, hi).select(*TOP_PRESCRIBERS_NAMES)
    return dense_rank_window(eligible, ["presc_state"], "trx_cnt", "__claim_rank", k).select(
        *TOP_PRESCRIBERS_NAMES
    )


def state_claim_rank(clean: DataFrame) -> DataFrame:
    """Every cleaned row with the dense rank of its claim count within its state."""
    rows = clean.select("presc_id", "presc_state", "drug_name", "trx_cnt")
    return dense_rank_desc(rows, ["presc_state"], "trx_cnt", "claim_rank").select(
        "presc_id", "presc_state", "drug_name", "trx_cnt", "claim_rank"
    )


def top_prescribers_by_total(clean: DataFrame, k: int = 5, lo: int = 20, hi: int = 50) -> DataFrame:
    """Each state's prescribers with the ``k`` highest distinct total claim counts."""
    totals = (
        experience_filter(clean, lo, hi)
        .groupBy("presc_state", "presc_id")
        .agg(claims_sum().alias("total_trx"), F.count(F.lit(1)).alias("rows"))
    )
    return dense_rank_window(totals, ["presc_state"], "total_trx", "claim_rank", k).select(
        "presc_state", "presc_id", "total_trx", "rows", "claim_rank"
    )


def top_drugs_per_state(clean: DataFrame, k: int = 5) -> DataFrame:
    """Each state's drugs with the ``k`` highest distinct total claim counts."""
    totals = clean.groupBy("presc_state", "drug_name").agg(claims_sum().alias("trx_counts"))
    return dense_rank_window(totals, ["presc_state"], "trx_counts", "drug_rank", k).select(
        "presc_state", "drug_name", "trx_counts", "drug_rank"
    )


def top_cities_per_state(report: DataFrame, k: int = 5) -> DataFrame:
    """City-report rows among each state's ``k`` highest distinct claim totals."""
    rows = report.select("city", "state_name", "county_name", "population", "trx_counts", "presc_counts")
    return dense_rank_window(rows, ["state_name"], "trx_counts", "city_rank", k).select(
        "city", "state_name", "county_name", "population", "trx_counts", "presc_counts", "city_rank"
    )


def group_report(clean: DataFrame, key: str) -> DataFrame:
    """Rows, distinct prescribers, claims, days supplied and drug cost per exact ``key``."""
    return clean.groupBy(key).agg(*activity_measures())


def state_report(clean: DataFrame) -> DataFrame:
    """Activity per prescriber state."""
    return group_report(clean, "presc_state")


def specialty_report(clean: DataFrame) -> DataFrame:
    """Activity per specialty."""
    return group_report(clean, "presc_spclt")


def drug_report(clean: DataFrame) -> DataFrame:
    """Per drug: prescribers, claims, days supplied, cost and cost per claim.

    Cost per claim is NULL when the claim total is NULL or 0 (``try_divide``), never an error.
    """
    return (
        group_report(clean, "drug_name")
        .withColumn("cost_per_claim", F.try_divide(F.col("drug_cost"), F.col("trx_counts").cast("double")))
        .select("drug_name", "prescribers", "trx_counts", "day_supply", "drug_cost", "cost_per_claim")
    )


def prescriber_summary(clean: DataFrame) -> DataFrame:
    """Per prescriber: rows, distinct drugs and states, claims, days supplied and cost."""
    return clean.groupBy("presc_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("drug_name").alias("drugs"),
        F.count_distinct("presc_state").alias("states"),
        claims_sum().alias("trx_counts"),
        F.sum(F.col("total_day_supply").cast("bigint")).alias("day_supply"),
        F.sum("total_drug_cost").alias("drug_cost"),
    )


def experience_band_report(clean: DataFrame, width: int = 10) -> DataFrame:
    """Rows, prescribers and claims per band of ``width`` years (0, 10, 20, ...); NULL is a band."""
    band = (F.floor(F.col("year_exp") / F.lit(width)) * F.lit(width)).cast("int")
    return (
        clean.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("presc_id").alias("prescribers"),
            claims_sum().alias("trx_counts"),
        )
    )


def approx_city_prescribers(clean: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Rows and an estimate of distinct prescribers per (presc_state, presc_city).

    Uses Apache DataSketches HLL sketches (``hll_sketch_agg``), merged map-side, so memory per
    group is fixed (2^12 registers, about 2.5 KB) whatever the number of prescribers. A sketch
    keeps small sets as exact lists of hashed ids before it switches to registers, so small
    groups are counted exactly; large ones have a relative standard error near 1.6%. Sketches
    are mergeable, so the same aggregate also rolls up across deliveries or states.
    """
    return clean.groupBy("presc_state", "presc_city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("presc_id", lg_config_k)).alias("approx_prescribers"),
    )


def approx_claim_quantiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per state: rows with a claim count, and approximate median and 90th percentile.

    ``percentile_approx`` returns values of the column itself; its rank error is at most
    1/accuracy of the group size (0.1% by default), and its summary per group and task grows
    with the accuracy, not with the rows.
    """
    quantiles = F.percentile_approx("trx_cnt", [0.5, 0.9], accuracy)
    return (
        clean.where(F.col("trx_cnt").isNotNull())
        .groupBy("presc_state")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("__q"))
        .select(
            "presc_state",
            "n",
            F.col("__q")[0].cast("int").alias("median_trx"),
            F.col("__q")[1].cast("int").alias("p90_trx"),
        )
    )


def sample_by_state(clean: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``, in every state alike.

    A Bernoulli sample is a stratified sample with the same rate in every stratum; it needs no
    list of states and runs as a filter inside each task.
    """
    return clean.sample(withReplacement=False, fraction=fraction, seed=seed)


def claim_subtotals(clean: DataFrame, dimensions: tuple[str, ...] = ("presc_state", "presc_spclt", "drug_name")) -> DataFrame:
    """Prescribers, claims and cost for every combination of the dimensions, with all subtotals.

    ``level`` names the dimensions that a row is grouped by, or is 'total'; the others are NULL. The
    fact is dealt out and summed up per prescriber once. Each level then groups the sums of a level
    with one dimension more, so that no task holds the prescribers of all levels at once.
    """
    sums = [F.sum("trx_counts").alias("trx_counts"), F.sum("drug_cost").alias("drug_cost")]
    facts = clean.select(
        "presc_id", *dimensions, F.col("trx_cnt").cast("bigint").alias("trx_counts"), F.col("total_drug_cost").alias("drug_cost")
    )
    prescribers = {dimensions: facts.repartition("presc_id", *dimensions).groupBy("presc_id", *dimensions).agg(*sums)}
    for size in reversed(range(len(dimensions))):
        for names in combinations(dimensions, size):
            finer = next(found for found in prescribers if len(found) == size + 1 and set(names) < set(found))
            prescribers[names] = prescribers[finer].groupBy("presc_id", *names).agg(*sums)

    def level(names: tuple[str, ...]) -> DataFrame:
        totals = prescribers[names].groupBy(*names).agg(F.count("presc_id").alias("prescribers"), *sums)
        columns = [F.col(name) if name in names else F.lit(None).cast(clean.schema[name].dataType).alias(name) for name in dimensions]
        return totals.select(F.lit(",".join(names) or "total").alias("level"), *columns, "prescribers", "trx_counts", "drug_cost")

    return reduce(DataFrame.unionByName, map(level, prescribers))


def senior_claim_share(raw: DataFrame) -> DataFrame:
    """Per drug: the least and greatest possible share of claims for patients aged 65 and over.

    Suppressed counts are bounded by their flag: '*' stands for at most 10 claims, '#' for more than
    10, anything else for any number. No count exceeds the row's total.
    """
    total, senior, flag = F.col("total_claim_count"), F.col("total_claim_count_ge65"), F.col("ge65_suppress_flag")
    low = F.coalesce(senior, F.when(flag == "#", 11).otherwise(0))
    high = F.coalesce(senior, F.when(flag == "*", 10).otherwise(total))
    rows = drop_incomplete_rows(raw).where(total.isNotNull())
    sums = rows.groupBy("drug_name").agg(
        claims_sum("total_claim_count").alias("claims"),
        F.sum(F.least(low, total).cast("bigint")).alias("claims_low"),
        F.sum(F.least(high, total).cast("bigint")).alias("claims_high"),
    )
    shares = [F.try_divide(f"claims_{end}", "claims").alias(f"share_{end}") for end in ("low", "high")]
    return sums.select("*", *shares)
