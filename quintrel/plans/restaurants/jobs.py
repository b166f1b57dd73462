"""Jobs that load restaurant and reservation exports and update the stored documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quintrel.operators.nested import update_field
from quintrel.plans.restaurants.directory import (
    RESTAURANT_FIELDS,
    flatten_restaurants,
    filter_restaurants,
)
from quintrel.plans.restaurants.reservations import RESERVATION_FIELDS, with_status
from quintrel.runtime.workspace import materialize
from quintrel.sources.documents import read_documents
from quintrel.sources.tables import write_once, write_table


def load_restaurants(
    spark: SparkSession, export: str, output: str, json_lines: bool = False
) -> DataFrame:
    """Load a JSON export of restaurants, including reviews, into a table and return the flattened rows."""
    return flatten_restaurants(
        write_table(
            read_documents(spark, export, RESTAURANT_FIELDS, json_lines), output
        )
    )


def load_reservations(
    spark: SparkSession,
    export: str,
    output: str,
    now: datetime,
    json_lines: bool = False,
) -> DataFrame:
    """Load a JSON export of reservations into a table and return each booking's status as of `now`."""
    reservations = read_documents(
        spark, export, RESERVATION_FIELDS, json_lines, mixed=["people_number"]
    )
    return with_status(write_table(reservations, output), now)


def merge_capacities(
    spark: SparkSession, restaurants: str, capacities: str, output: str
) -> DataFrame:
    """Write a restaurant snapshot with capacities merged from a `(restaurant_id, max_availability)` table."""
    documents = spark.read.parquet(restaurants)
    capacity_updates = spark.read.parquet(capacities)
    merged = materialize(
        update_field(
            documents, "max_availability", capacity_updates, "restaurant_id", "oid"
        )
    )
    write_once(merged.select(documents.columns), output)
    return merged.select("oid", "restaurant_id", "max_availability", "updated")


def find_restaurants(
    spark: SparkSession, restaurants: str, field: str, text: str, regex: bool = False
) -> DataFrame:
    """Return the stored restaurants whose name, cuisine or borough contains a substring or matches a regex."""
    return flatten_restaurants(
        filter_restaurants(spark.read.parquet(restaurants), field, text, regex)
    ).orderBy("oid")
