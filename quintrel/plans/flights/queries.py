"""Flight reports over a folder containing the `flight_delays`, `airports` and `airports_fallback` tables."""

from pyspark.sql import DataFrame, SparkSession

from quintrel.plans.flights.cleaning import clean_counts, clean_delays
from quintrel.plans.flights.rollup import punctuality_rollup
from quintrel.runtime.sizing import repartition_if_small
from quintrel.sources.tables import read_table


def located_flight_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned monthly arrival counts with the on-time count, location, quarter and coordinates."""
    delays = repartition_if_small(read_table(spark, folder, "flight_delays"))
    return clean_delays(
        delays,
        read_table(spark, folder, "airports"),
        read_table(spark, folder, "airports_fallback"),
    )


def flight_punctuality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up flights, delays, cancellations and diversions by country, state and city, and by year and quarter."""
    return punctuality_rollup(
        clean_counts(repartition_if_small(read_table(spark, folder, "flight_delays")))
    )
