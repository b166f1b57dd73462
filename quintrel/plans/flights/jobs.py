"""ETL job that reads flight delay CSV exports and writes a cleaned CSV table."""

from pyspark.sql import DataFrame, SparkSession

from quintrel.plans.flights.cleaning import clean_delays
from quintrel.runtime.workspace import materialize
from quintrel.sources.delimited import read_csv, write_csv


def clean_flights(
    spark: SparkSession,
    delays: str,
    airports: str,
    fallback: str,
    output: str,
    line_breaks: bool = False,
) -> DataFrame:
    """Clean a CSV export of monthly arrival counts, join airport coordinates and write the result as CSV.

    Malformed records raise an error. Set `line_breaks` to allow multiline fields; this makes the files unsplittable,
    so each is read by a single task.
    """
    tables = [
        read_csv(spark, path, line_breaks=line_breaks, strict=True)
        for path in (delays, airports, fallback)
    ]
    cleaned = materialize(clean_delays(*tables))
    write_csv(cleaned, output)
    return cleaned
