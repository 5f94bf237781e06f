"""The production trip table: both feeds' facts in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators.versions import store_path, write_version
from starfold.plans.facts import FHVHV_FACT_SQL, GREEN_FACT_SQL, build_fact, feed_dimensions
from starfold.plans.feeds import FEED_TABLES, FEEDS
from starfold.sources.files import read_table
from starfold.sources.landing import current_rows

# Published column, its type, and the fact column it comes from per feed (None: NULL).
TRIP_COLUMNS = (
    ("PICKUP_DATE_KEY", "int", {"green": "LPEP_PICKUP_DATE_KEY", "fhvhv": "PICKUP_DATE_KEY"}),
    ("DROPOFF_DATE_KEY", "int", {"green": "LPEP_DROPOFF_DATE_KEY", "fhvhv": "DROPOFF_DATE_KEY"}),
    ("PICK_UP_LOCATION_KEY", "int", dict.fromkeys(FEEDS, "PICK_UP_LOCATION_KEY")),
    ("DROP_OFF_LOCATION_KEY", "int", dict.fromkeys(FEEDS, "DROP_OFF_LOCATION_KEY")),
    ("VENDOR_KEY", "int", {"green": "VENDOR_KEY", "fhvhv": None}),
    ("HVFHS_LICENSE_KEY", "int", {"green": None, "fhvhv": "HVFHS_LICENSE_KEY"}),
    ("PICKUP_DATETIME", "timestamp_ntz",
     {"green": "LPEP_PICKUP_DATETIME", "fhvhv": "PICKUP_DATETIME"}),
    ("DROPOFF_DATETIME", "timestamp_ntz",
     {"green": "LPEP_DROPOFF_DATETIME", "fhvhv": "DROPOFF_DATETIME"}),
    ("MILES", "double", {"green": "TRIP_DISTANCE", "fhvhv": "TRIP_MILES"}),
    ("FARE", "double", {"green": "FARE_AMOUNT", "fhvhv": "BASE_PASSENGER_FARE"}),
    ("TOLLS", "double", {"green": "TOLLS_AMOUNT", "fhvhv": "TOLLS"}),
    ("TIPS", "double", {"green": "TIP_AMOUNT", "fhvhv": "TIPS"}),
)


def as_trips(fact: DataFrame, feed: str) -> DataFrame:
    """The rows of one feed's fact as published trips."""
    return fact.select(F.lit(feed).alias("FEED"), *[
        (F.lit(None) if source[feed] is None else F.col(source[feed])).cast(kind).alias(name)
        for name, kind, source in TRIP_COLUMNS])


def publish_facts(facts: dict[str, DataFrame], store: str) -> DataFrame:
    """Publishes the facts of all feeds as the store's next version.

    Readers see the former table until every feed is written, and keep it if one fails.
    """
    first, *others = [as_trips(fact, feed) for feed, fact in facts.items()]
    for trips in others:
        first = first.unionByName(trips)
    return write_version(first, store)


def publish_trips(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Both feeds' current trips as one published table (see :mod:`starfold.operators.versions`).

    Publishing the same input again gives the same rows. ``store`` defaults to that
    of the tables' folder.
    """
    zones = read_table(spark, tables_dir, "taxi_zones")
    calendar = read_table(spark, tables_dir, "calendar_days")
    facts = {feed: build_fact(current_rows(read_table(spark, tables_dir, FEED_TABLES[feed])), spec,
                              feed_dimensions(spark, spec, zones, calendar))
             for feed, spec in FEEDS.items()}
    return publish_facts(facts, store or store_path(spark, tables_dir, "trips"))


def _published_sql(feed: str, table: str, fact_sql: str) -> str:
    columns = ", ".join(f"CAST({source[feed] or 'NULL'} AS {kind.replace('_ntz', '')}) AS {name}"
                        for name, kind, source in TRIP_COLUMNS)
    return (f"(WITH {table} AS (SELECT * FROM main.{table} t WHERE t.landed_at = (SELECT "
            f"max(l.landed_at) FROM main.{table} l WHERE l.load_date = t.load_date)) "
            f"SELECT '{feed}' AS FEED, {columns} FROM ({fact_sql}))")


PUBLISH_TRIPS_SQL = (_published_sql("green", "green_trips", GREEN_FACT_SQL) + "\nUNION ALL\n"
                     + _published_sql("fhvhv", "hv_trips", FHVHV_FACT_SQL))
