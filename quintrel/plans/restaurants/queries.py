"""Reports on the `restaurants` table in a given folder."""

from pyspark.sql import DataFrame, SparkSession

from quintrel.plans.restaurants.directory import cuisine_counts
from quintrel.plans.restaurants.reviews import ranking_pages, review_pages
from quintrel.runtime.sizing import repartition_if_small
from quintrel.sources.tables import read_table


def rank_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Rank restaurant names by average review score, split into the top ten and the rest."""
    return ranking_pages(read_table(spark, folder, "restaurants"))


def list_cuisines(spark: SparkSession, folder: str) -> DataFrame:
    """Count restaurants per cuisine, without normalizing cuisine names."""
    return cuisine_counts(read_table(spark, folder, "restaurants"))


def page_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the reviews for each restaurant name newest first, split into the latest five and the rest."""
    return review_pages(
        repartition_if_small(read_table(spark, folder, "restaurants"), "oid")
    )
