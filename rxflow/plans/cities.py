"""Cities by name and by distance: misspelt ones, the care near each one, and their history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxflow.operators.aggregates import claims_sum
from rxflow.plans.reports import normalize_key, unmatched_fact_cities
from rxflow.schemas import CITY_DIM_COLUMNS, CITY_DIM_NAMES
from rxflow.sinks import stored

EARTH_RADIUS_KM = 6371.0
#: Names this many edits apart or fewer are found by shared deletions.
CLOSE = 2


def shortened(name: Column, deletions: int = CLOSE) -> Column:
    """The name and all texts that up to ``deletions`` deleted characters leave of it."""

    def once(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    found, latest = F.array(name), F.array(name)
    for _ in range(deletions):
        latest = F.array_distinct(F.flatten(F.transform(latest, once)))
        found = F.array_union(found, latest)
    return found


def nearest_city_names(city: DataFrame, clean_city: DataFrame, clean: DataFrame) -> DataFrame:
    """For each fact city that the dimension lacks, the cities of its state with the nearest name.

    States and names compare upper-cased, without outer spaces and, on the dimension's side, in
    ASCII. ``distance`` is the number of characters to insert, delete or replace; cities that tie
    are all returned, and a state without cities gives one row without a city.

    Two names within CLOSE edits have a text in common that CLOSE deletions or fewer leave of each.
    Most names are settled by that join; only the others are compared with all cities of their state.
    """
    cities = stored(
        city.select(
            normalize_key("state_id").alias("state"), normalize_key("city_ascii").alias("name"), "id", "city", "county_name"
        ),
        "city-names",
    )
    missed = unmatched_fact_cities(clean_city, clean).select("presc_state", "presc_city", "trx_counts")
    missed = stored(
        missed.select("*", normalize_key("presc_state").alias("state"), normalize_key("presc_city").alias("missed")),
        "missed-cities",
    )
    pair = ["presc_state", "presc_city"]
    distance = F.levenshtein("missed", "name").alias("distance")

    texts = cities.select("state", F.explode(shortened(F.col("name"))).alias("text"), "name").distinct()
    asked = missed.select(*pair, "state", "missed", F.explode(shortened(F.col("missed"))).alias("text"))
    close = asked.join(texts, ["state", "text"]).select(*pair, "state", "name", distance).where(F.col("distance") <= CLOSE)
    nearest = close.groupBy(*pair, "state").agg(F.min("distance").alias("distance"))
    nearest = stored(close.distinct().join(nearest, [*pair, "state", "distance"]), "close-names")

    far = missed.join(nearest.select(*pair), pair, "left_anti")
    ranked = far.join(cities, "state", "left").select(*pair, "trx_counts", "id", "city", "county_name", distance)
    least = F.min("distance").over(Window.partitionBy(*pair))
    rest = ranked.withColumn("least", least).where(F.col("distance").eqNullSafe(F.col("least"))).drop("least")
    found = missed.select(*pair, "trx_counts").join(nearest, pair).join(cities, ["state", "name"])
    return found.select(*rest.columns).unionByName(rest).select(
        *pair, "trx_counts", "id", "city", "county_name", F.col("distance").cast("int").alias("distance")
    )


def cities_within(city: DataFrame, km: float) -> DataFrame:
    """Pairs (``id``, ``near_id``) of cities at most ``km`` apart along the earth, each with itself.

    Positions are put into cubes whose sides are as long as the straight line between two points
    that far apart, so the cities near one are in its own cube or a neighbouring one, at the poles
    and the date line too. A city without a position is near itself only.
    """
    side = 2 * math.sin(km / EARTH_RADIUS_KM / 2)
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    placed = city.where(~F.isnan("lat") & ~F.isnan("lng") & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    placed = placed.select("id", lat.alias("lat"), lng.alias("lng"), *(F.floor(v / side).alias(k) for k, v in axes.items()))
    around = placed.select("id", "lat", "lng", *axes)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    other = placed.select(F.col("id").alias("near_id"), F.col("lat").alias("lat2"), F.col("lng").alias("lng2"), *axes)
    half = F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("lat2") * F.pow(
        F.sin((F.col("lng2") - F.col("lng")) / 2), 2
    )
    apart = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    near = around.join(other, list(axes)).where((apart <= km) & (F.col("id") != F.col("near_id")))
    return near.select("id", "near_id").unionByName(city.select("id", F.col("id").alias("near_id")))


def prescriber_access(city: DataFrame, clean: DataFrame, km: float = 50.0) -> DataFrame:
    """Per dimension city: cities within ``km``, and the prescribers and claims there.

    A fact row belongs to the cities that match its state and city exactly, as in the city report,
    and counts once for a city however many near ones it belongs to. Most prescribers work in one
    city only; these are counted there and the counts added up. Only the others are looked at one
    by one for each city.
    """
    keys = city.select("id", F.upper("city").alias("presc_city"), F.col("state_id").alias("presc_state"))
    place = ["presc_state", "presc_city"]
    near = stored(cities_within(city, km), "near-cities")
    counts = near.groupBy("id").agg(F.count("*").alias("near_cities"))
    near_places = near.join(keys.withColumnRenamed("id", "near_id"), "near_id").select("id", *place).distinct()

    claims = stored(clean.groupBy("presc_id", *place).agg(claims_sum().alias("trx_counts")), "prescriber-places")
    places = claims.groupBy("presc_id").agg(F.count("*").alias("places"))
    marked = claims.join(places, "presc_id")
    settled = marked.groupBy(*place).agg(F.count_if(F.col("places") == 1).alias("settled"), F.sum("trx_counts").alias("trx_counts"))
    totals = near_places.join(settled, place).groupBy("id").agg(F.sum("settled").alias("settled"), F.sum("trx_counts").alias("trx_counts"))
    moving = near_places.join(marked.where("places > 1"), place).groupBy("id").agg(F.count_distinct("presc_id").alias("moving"))

    prescribers = F.coalesce("settled", F.lit(0)) + F.coalesce("moving", F.lit(0))
    cities = city.select("id", F.upper("city").alias("city"), "state_id", "population")
    return (
        cities.join(counts, "id")
        .join(totals, "id", "left")
        .join(moving, "id", "left")
        .select("id", "city", "state_id", "population", "near_cities", prescribers.alias("prescribers"), "trx_counts")
    )


def latest_of_each_city(rows: DataFrame, order: list[str]) -> DataFrame:
    """The last row of each id by ``order``, with the columns of the dimension; no row without an id."""
    last = F.max(F.struct(*order, F.struct(*CITY_DIM_NAMES).alias("row")))["row"]
    return rows.where("id is not null").groupBy("id").agg(last.alias("row")).select("row.*")


def with_delivery(history: DataFrame | None, delivered: DataFrame, number: int) -> DataFrame:
    """The history of the city dimension with one more delivery, the ``number``-th.

    The history has a row for each version of a city: its values as last delivered, and the first and
    last delivery that held it without a break. Deliveries are compared by ``id``, which must be
    unique in each; empty text equals NULL, which CSV files cannot tell apart, and NaN equals NaN.
    """
    new = delivered.where("id is not null").select(*CITY_DIM_NAMES)
    first, last = F.lit(number).alias("first_delivery"), F.lit(number).alias("last_delivery")
    if history is None:
        return new.select("*", first, last)

    def compared(name: str, kind: str, side: str) -> Column:
        value = F.col(f"{side}.{name}")
        return F.nullif(value, F.lit("")) if kind == "string" else value

    same = F.lit(True)
    for name, kind in CITY_DIM_COLUMNS:
        same = same & compared(name, kind, "old").eqNullSafe(compared(name, kind, "new"))
    present = history.where(F.col("last_delivery") == number - 1)
    pairs = present.alias("old").join(new.alias("new"), F.col("old.id") == F.col("new.id"), "full")
    unchanged = F.coalesce(same & F.col("new.id").isNotNull(), F.lit(False))

    def version(side: str, since: Column, until: Column) -> Column:
        values = [F.col(f"{side}.{name}").alias(name) for name in CITY_DIM_NAMES]
        return F.struct(*values, since.alias("first_delivery"), until.alias("last_delivery"))

    kept = F.when(~unchanged & F.col("old.id").isNotNull(), version("old", F.col("old.first_delivery"), F.col("old.last_delivery")))
    since = F.when(unchanged, F.col("old.first_delivery")).otherwise(F.lit(number))
    added = F.when(F.col("new.id").isNotNull(), version("new", since, F.lit(number)))
    versions = pairs.select(F.inline(F.filter(F.array(kept, added), lambda x: x.isNotNull())))
    return history.where(F.col("last_delivery") < number - 1).unionByName(versions)
