"""Prescriber and drug views over a data folder, with reference SQL stating the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxflow.jobs.cleaning import CLEAN_FACT_SQL, clean_fact, raw_fact
from rxflow.plans import prescribers

_AGREED = """(SELECT npi, {value} AS v FROM votes WHERE {value} IS NOT NULL GROUP BY npi, {value}
    QUALIFY row_number() OVER (PARTITION BY npi ORDER BY count(*) DESC, {value}) = 1)"""
PRESCRIBER_DIRECTORY_SQL = f"""
WITH votes AS (
    SELECT npi, concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name) AS name,
           {{'s': upper(trim(nppes_provider_state)), 'c': upper(trim(nppes_provider_city))}} AS place,
           specialty_description AS spclt, TRY_CAST(regexp_extract(year_exp, '[0-9]+', 0) AS INTEGER) AS years
    FROM presc_fact WHERE npi IS NOT NULL
)
SELECT a.npi AS presc_id, n.v AS presc_fullname, p.v.s AS presc_state, p.v.c AS presc_city,
       s.v AS presc_spclt, y.v AS year_exp, a.rows
FROM (SELECT npi, count(*) AS rows FROM votes GROUP BY npi) AS a
LEFT JOIN {_AGREED.format(value="name")} AS n USING (npi) LEFT JOIN {_AGREED.format(value="place")} AS p USING (npi)
LEFT JOIN {_AGREED.format(value="spclt")} AS s USING (npi) LEFT JOIN {_AGREED.format(value="years")} AS y USING (npi)
"""


def prescriber_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed record per prescriber, to look up and join prescribers by id."""
    return prescribers.prescriber_directory(raw_fact(spark, data_dir))


BRAND_GENERIC_SAVINGS_SQL = """
SELECT *, brand_cost - brand_days * generic_cost / generic_days AS saving FROM (
    SELECT upper(trim(generic_name)) AS generic_name,
           sum(total_day_supply) FILTER (upper(trim(drug_name)) <> upper(trim(generic_name)))::BIGINT AS brand_days,
           sum(total_drug_cost) FILTER (upper(trim(drug_name)) <> upper(trim(generic_name))) AS brand_cost,
           sum(total_day_supply) FILTER (upper(trim(drug_name)) = upper(trim(generic_name)))::BIGINT AS generic_days,
           sum(total_drug_cost) FILTER (upper(trim(drug_name)) = upper(trim(generic_name))) AS generic_cost
    FROM presc_fact WHERE npi IS NOT NULL AND drug_name IS NOT NULL AND isfinite(total_drug_cost) GROUP BY 1
) AS sums WHERE brand_days > 0 AND generic_days > 0
"""


def brand_generic_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What brand-name prescriptions cost beyond their generics, per substance."""
    return prescribers.brand_generic_savings(raw_fact(spark, data_dir))


PRESCRIBER_OUTLIER_SCORES_SQL = f"""
WITH totals AS (
    SELECT presc_spclt, presc_id, sum(trx_cnt)::BIGINT AS trx_counts FROM ({CLEAN_FACT_SQL}) AS fact
    GROUP BY ALL HAVING sum(trx_cnt) IS NOT NULL
), gaps AS (
    SELECT *, count(*) OVER (PARTITION BY presc_spclt) AS peers,
           median(trx_counts) OVER (PARTITION BY presc_spclt) AS peer_median FROM totals
), spreads AS (
    SELECT *, median(abs(trx_counts - peer_median)) OVER (PARTITION BY presc_spclt) AS peer_spread FROM gaps
)
SELECT *, (trx_counts - peer_median) / nullif(peer_spread, 0) AS score FROM spreads
"""


def prescriber_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim volume of each prescriber against peers in the specialty, to screen for odd prescribing."""
    return prescribers.prescriber_outlier_scores(clean_fact(spark, data_dir))


DRUGS_PRESCRIBED_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT presc_id, drug_name FROM ({CLEAN_FACT_SQL}) AS fact),
everyone AS (SELECT count(DISTINCT presc_id) AS n FROM held),
drugs AS (SELECT drug_name, count(*) AS n FROM held GROUP BY drug_name),
pairs AS (
    SELECT a.drug_name AS drug_a, b.drug_name AS drug_b, count(*) AS n
    FROM held AS a JOIN held AS b ON a.presc_id = b.presc_id AND a.drug_name < b.drug_name GROUP BY ALL
)
SELECT drug_a, drug_b, a.n AS prescribers_a, b.n AS prescribers_b, pairs.n AS prescribers_both,
       pairs.n * everyone.n / (a.n * b.n) AS lift
FROM pairs JOIN drugs AS a ON drug_a = a.drug_name JOIN drugs AS b ON drug_b = b.drug_name, everyone
WHERE pairs.n * 100 >= everyone.n
"""


def drugs_prescribed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of drugs that many prescribers both prescribe, against chance."""
    return prescribers.drugs_prescribed_together(clean_fact(spark, data_dir))
