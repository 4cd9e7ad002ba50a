"""City queries over a data folder, with reference SQL stating the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxflow import sinks
from rxflow.jobs.cleaning import clean_city, clean_fact, raw_city
from rxflow.jobs.ingest import LOAD_CITY_CSV_SQL, load_city_csv
from rxflow.jobs.reports import CLEAN_TABLES_CTE, UNMATCHED_FACT_CITIES_SQL
from rxflow.plans import cities
from rxflow.schemas import CITY_DIM_COLUMNS, CITY_DIM_NAMES

NEAREST_CITY_NAMES_SQL = f"""
WITH missed AS ({UNMATCHED_FACT_CITIES_SQL}),
compared AS (
    SELECT m.presc_state, m.presc_city, m.trx_counts, c.id, c.city, c.county_name,
           CAST(levenshtein(upper(trim(m.presc_city)), upper(trim(c.city_ascii))) AS INTEGER) AS distance
    FROM missed m LEFT JOIN city_dim c ON upper(trim(c.state_id)) = upper(trim(m.presc_state))
)
SELECT * FROM compared QUALIFY rank() OVER (PARTITION BY presc_state, presc_city ORDER BY distance) = 1
"""


def nearest_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension city most likely meant by each fact city that the city report misses."""
    return cities.nearest_city_names(raw_city(spark, data_dir), clean_city(spark, data_dir), clean_fact(spark, data_dir))


PRESCRIBER_ACCESS_SQL = f"""
WITH {CLEAN_TABLES_CTE},
near AS (
    SELECT a.id, b.id AS near_id, b.state_id, upper(b.city) AS city FROM city_dim a JOIN city_dim b
    ON a.id = b.id OR 2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) <= 50
),
found AS (
    SELECT n.id, count(DISTINCT f.presc_id) AS prescribers, CAST(sum(f.trx_cnt) AS BIGINT) AS trx_counts
    FROM (SELECT DISTINCT id, state_id, city FROM near) AS n
    JOIN clean_fact f ON f.presc_state = n.state_id AND f.presc_city = n.city GROUP BY n.id
)
SELECT c.id, upper(c.city) AS city, c.state_id, c.population, n.near_cities,
       coalesce(f.prescribers, 0) AS prescribers, f.trx_counts
FROM city_dim c JOIN (SELECT id, count(*) AS near_cities FROM near GROUP BY id) AS n USING (id) LEFT JOIN found f USING (id)
"""


def prescriber_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribers and claims within 50 km of each city, to find places far from care."""
    return cities.prescriber_access(raw_city(spark, data_dir), clean_fact(spark, data_dir))


_UNCHANGED = " AND ".join(
    f"nullif(a.{name}, '') IS NOT DISTINCT FROM nullif(b.{name}, '')" if kind == "string" else f"a.{name} IS NOT DISTINCT FROM b.{name}"
    for name, kind in CITY_DIM_COLUMNS
)
CITY_DIM_HISTORY_SQL = f"""
WITH a AS (
    SELECT {", ".join(CITY_DIM_NAMES)} FROM ({LOAD_CITY_CSV_SQL}) AS loaded WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
), b AS (SELECT * FROM city_dim WHERE id IS NOT NULL)
SELECT a.*, 1 AS first_delivery, 1 AS last_delivery FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_UNCHANGED})
UNION ALL
SELECT {", ".join(CITY_DIM_NAMES)}, CASE WHEN EXISTS (SELECT 1 FROM a WHERE {_UNCHANGED}) THEN 1 ELSE 2 END, 2 FROM b
"""


def city_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each city over two deliveries of the dimension: the CSV file, then the table.

    The history is the output ``city_history`` in a folder of its own for each call; each delivery is
    merged into what the one before left there.
    """
    root = f"{sinks.work_root(spark)}/rxflow/city_history/{sinks.new_run_id()}"
    first = cities.latest_of_each_city(load_city_csv(spark, data_dir), ["file_name", "line_no"])
    sinks.publish(cities.with_delivery(None, first, 1), root, "city_history", sinks.new_run_id())
    history = sinks.read_output(spark, root, "city_history")
    sinks.publish(cities.with_delivery(history, raw_city(spark, data_dir), 2), root, "city_history", sinks.new_run_id())
    return sinks.read_output(spark, root, "city_history")
