"""Report queries over a data folder, each with reference SQL stating its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxflow.jobs.cleaning import CLEAN_CITY_SQL, CLEAN_FACT_SQL, clean_city, clean_fact, raw_city, raw_fact
from rxflow.plans import reports

# Common table expressions shared by the reference SQL of the reports.
CLEAN_TABLES_CTE = f"clean_fact AS ({CLEAN_FACT_SQL}), clean_city AS ({CLEAN_CITY_SQL})"

ZIP_COUNT_SQL = "CAST(CASE WHEN zips IS NULL THEN NULL ELSE len(string_split(zips, ' ')) END AS INTEGER)"

CITY_ACTIVITY_SQL = f"""
WITH {CLEAN_TABLES_CTE}
SELECT presc_state, presc_city, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts,
       count(DISTINCT presc_id) AS presc_counts
FROM clean_fact GROUP BY presc_state, presc_city
"""


def city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and distinct prescribers per exact (presc_state, presc_city)."""
    return reports.city_activity(clean_fact(spark, data_dir))


CITY_ZIP_COUNTS_SQL = f"""
SELECT id, city, state_id, {ZIP_COUNT_SQL} AS zip_counts FROM city_dim
"""


def city_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes listed per city dimension row."""
    return reports.city_zip_counts(raw_city(spark, data_dir))


CITY_REPORT_SQL = f"""
WITH {CLEAN_TABLES_CTE},
activity AS (
    SELECT presc_state, presc_city, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts,
           count(DISTINCT presc_id) AS presc_counts
    FROM clean_fact GROUP BY presc_state, presc_city
)
SELECT c.city, c.state_name, c.county_name, c.population, {ZIP_COUNT_SQL.replace('zips', 'c.zips')} AS zip_counts,
       a.trx_counts, a.presc_counts
FROM clean_city c JOIN activity a ON c.state_id = a.presc_state AND c.city = a.presc_city
"""


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension city with prescribers: ZIP count, claims and distinct prescribers."""
    return reports.city_report(clean_city(spark, data_dir), clean_fact(spark, data_dir))


CITY_REPORT_NORMALIZED_SQL = f"""
WITH {CLEAN_TABLES_CTE},
activity AS (
    SELECT upper(trim(presc_state)) AS presc_state, upper(trim(presc_city)) AS presc_city,
           CAST(sum(trx_cnt) AS BIGINT) AS trx_counts, count(DISTINCT presc_id) AS presc_counts
    FROM clean_fact GROUP BY 1, 2
)
SELECT upper(trim(c.city)) AS city, c.state_name, c.county_name, c.population,
       {ZIP_COUNT_SQL.replace('zips', 'c.zips')} AS zip_counts, a.trx_counts, a.presc_counts
FROM clean_city c
JOIN activity a ON upper(trim(c.state_id)) = a.presc_state AND upper(trim(c.city)) = a.presc_city
"""


def city_report_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """City report with city and state keys matched regardless of case and outer spaces."""
    return reports.city_report_normalized(clean_city(spark, data_dir), clean_fact(spark, data_dir))


UNMATCHED_FACT_CITIES_SQL = f"""
WITH {CLEAN_TABLES_CTE}
SELECT presc_state, presc_city, count(*) AS rows, count(DISTINCT presc_id) AS prescribers,
       CAST(sum(trx_cnt) AS BIGINT) AS trx_counts
FROM clean_fact f
WHERE NOT EXISTS (SELECT 1 FROM clean_city c WHERE c.state_id = f.presc_state AND c.city = f.presc_city)
GROUP BY presc_state, presc_city
"""


def unmatched_fact_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact (state, city) pairs that no dimension city matches exactly."""
    return reports.unmatched_fact_cities(clean_city(spark, data_dir), clean_fact(spark, data_dir))


DUPLICATE_CITY_KEYS_SQL = f"""
WITH clean_city AS ({CLEAN_CITY_SQL})
SELECT state_id, city, count(*) AS rows, count(DISTINCT county_name) AS counties
FROM clean_city GROUP BY state_id, city HAVING count(*) >= 2
"""


def duplicate_city_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned city join keys held by more than one dimension row."""
    return reports.duplicate_city_keys(clean_city(spark, data_dir))


TOP_PRESCRIBERS_SQL = f"""
WITH {CLEAN_TABLES_CTE},
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY presc_state ORDER BY trx_cnt DESC NULLS LAST) AS rnk
    FROM clean_fact WHERE year_exp BETWEEN 20 AND 50
)
SELECT presc_id, presc_fullname, presc_state, country_name, year_exp, trx_cnt,
       total_day_supply, total_drug_cost
FROM ranked WHERE rnk <= 5
"""


def top_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each state's five highest distinct claim counts, 20 to 50 years' experience."""
    return reports.top_prescribers(clean_fact(spark, data_dir))


STATE_CLAIM_RANK_SQL = f"""
WITH {CLEAN_TABLES_CTE}
SELECT presc_id, presc_state, drug_name, trx_cnt,
       CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY trx_cnt DESC NULLS LAST) AS INTEGER)
           AS claim_rank
FROM clean_fact
"""


def state_claim_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row with the dense rank of its claim count in its state."""
    return reports.state_claim_rank(clean_fact(spark, data_dir))


TOP_PRESCRIBERS_BY_TOTAL_SQL = f"""
WITH {CLEAN_TABLES_CTE},
totals AS (
    SELECT presc_state, presc_id, CAST(sum(trx_cnt) AS BIGINT) AS total_trx, count(*) AS rows
    FROM clean_fact WHERE year_exp BETWEEN 20 AND 50 GROUP BY presc_state, presc_id
),
ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY total_trx DESC NULLS LAST)
                   AS INTEGER) AS claim_rank
    FROM totals
)
SELECT presc_state, presc_id, total_trx, rows, claim_rank FROM ranked WHERE claim_rank <= 5
"""


def top_prescribers_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's prescribers with the five highest distinct total claim counts."""
    return reports.top_prescribers_by_total(clean_fact(spark, data_dir))


TOP_DRUGS_PER_STATE_SQL = f"""
WITH {CLEAN_TABLES_CTE},
totals AS (
    SELECT presc_state, drug_name, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts
    FROM clean_fact GROUP BY presc_state, drug_name
),
ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY trx_counts DESC NULLS LAST)
                   AS INTEGER) AS drug_rank
    FROM totals
)
SELECT presc_state, drug_name, trx_counts, drug_rank FROM ranked WHERE drug_rank <= 5
"""


def top_drugs_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's drugs with the five highest distinct total claim counts."""
    return reports.top_drugs_per_state(clean_fact(spark, data_dir))


TOP_CITIES_PER_STATE_SQL = f"""
WITH report AS ({CITY_REPORT_SQL}),
ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY state_name ORDER BY trx_counts DESC NULLS LAST)
                   AS INTEGER) AS city_rank
    FROM report
)
SELECT city, state_name, county_name, population, trx_counts, presc_counts, city_rank
FROM ranked WHERE city_rank <= 5
"""


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-report rows among each state's five highest distinct claim totals."""
    return reports.top_cities_per_state(city_report(spark, data_dir))


def _group_report_sql(key: str) -> str:
    return f"""
WITH {CLEAN_TABLES_CTE}
SELECT {key}, count(*) AS rows, count(DISTINCT presc_id) AS prescribers,
       CAST(sum(trx_cnt) AS BIGINT) AS trx_counts, CAST(sum(total_day_supply) AS BIGINT) AS day_supply,
       sum(total_drug_cost) AS drug_cost
FROM clean_fact GROUP BY {key}
"""


STATE_REPORT_SQL = _group_report_sql("presc_state")
SPECIALTY_REPORT_SQL = _group_report_sql("presc_spclt")


def state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, prescribers, claims, days supplied and cost per prescriber state."""
    return reports.state_report(clean_fact(spark, data_dir))


def specialty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, prescribers, claims, days supplied and cost per specialty."""
    return reports.specialty_report(clean_fact(spark, data_dir))


DRUG_REPORT_SQL = f"""
WITH g AS ({_group_report_sql("drug_name")})
SELECT drug_name, prescribers, trx_counts, day_supply, drug_cost,
       CASE WHEN trx_counts IS NULL OR trx_counts = 0 THEN NULL ELSE drug_cost / trx_counts END
           AS cost_per_claim
FROM g
"""


def drug_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug: prescribers, claims, days supplied, cost and cost per claim."""
    return reports.drug_report(clean_fact(spark, data_dir))


PRESCRIBER_SUMMARY_SQL = f"""
WITH {CLEAN_TABLES_CTE}
SELECT presc_id, count(*) AS rows, count(DISTINCT drug_name) AS drugs,
       count(DISTINCT presc_state) AS states, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts,
       CAST(sum(total_day_supply) AS BIGINT) AS day_supply, sum(total_drug_cost) AS drug_cost
FROM clean_fact GROUP BY presc_id
"""


def prescriber_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prescriber: rows, distinct drugs and states, claims, days supplied and cost."""
    return reports.prescriber_summary(clean_fact(spark, data_dir))


EXPERIENCE_BAND_REPORT_SQL = f"""
WITH {CLEAN_TABLES_CTE}
SELECT CAST(10 * floor(year_exp / 10) AS INTEGER) AS band, count(*) AS rows,
       count(DISTINCT presc_id) AS prescribers, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts
FROM clean_fact GROUP BY 1
"""


def experience_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, prescribers and claims per ten-year band of experience."""
    return reports.experience_band_report(clean_fact(spark, data_dir))


def approx_city_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct prescribers per (presc_state, presc_city)."""
    return reports.approx_city_prescribers(clean_fact(spark, data_dir))


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: rows with a claim count, approximate median and 90th percentile."""
    return reports.approx_claim_quantiles(clean_fact(spark, data_dir))


def sample_fact_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of cleaned rows, drawn independently in every state."""
    return reports.sample_by_state(clean_fact(spark, data_dir), fraction=0.01)


CLAIM_SUBTOTALS_SQL = f"""
WITH {CLEAN_TABLES_CTE}
SELECT CASE GROUPING(presc_state, presc_spclt, drug_name)
           WHEN 0 THEN 'presc_state,presc_spclt,drug_name' WHEN 1 THEN 'presc_state,presc_spclt'
           WHEN 2 THEN 'presc_state,drug_name' WHEN 3 THEN 'presc_state' WHEN 4 THEN 'presc_spclt,drug_name'
           WHEN 5 THEN 'presc_spclt' WHEN 6 THEN 'drug_name' ELSE 'total' END AS level,
       presc_state, presc_spclt, drug_name, count(DISTINCT presc_id) AS prescribers,
       CAST(sum(trx_cnt) AS BIGINT) AS trx_counts, sum(total_drug_cost) AS drug_cost
FROM clean_fact GROUP BY CUBE (presc_state, presc_spclt, drug_name)
"""


def claim_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, cost and prescribers by state, specialty and drug with all subtotals, for dashboards."""
    return reports.claim_subtotals(clean_fact(spark, data_dir))


SENIOR_CLAIM_SHARE_SQL = """
SELECT *, claims_low / nullif(claims, 0) AS share_low, claims_high / nullif(claims, 0) AS share_high FROM (
    SELECT drug_name, CAST(sum(total_claim_count) AS BIGINT) AS claims,
           CAST(sum(least(total_claim_count, coalesce(total_claim_count_ge65,
               CASE WHEN ge65_suppress_flag = '#' THEN 11 ELSE 0 END))) AS BIGINT) AS claims_low,
           CAST(sum(least(total_claim_count, coalesce(total_claim_count_ge65,
               CASE WHEN ge65_suppress_flag = '*' THEN 10 ELSE total_claim_count END))) AS BIGINT) AS claims_high
    FROM presc_fact WHERE npi IS NOT NULL AND drug_name IS NOT NULL AND total_claim_count IS NOT NULL GROUP BY drug_name
) AS sums
"""


def senior_claim_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug, bounds of the share of claims for patients aged 65 and over."""
    return reports.senior_claim_share(raw_fact(spark, data_dir))
