"""Streaming ranking of restaurant names, updated incrementally from reviews submitted in the chat."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.operators.joins import union_all
from quintrel.plans.assistant.events import EVENT_SCHEMA
from quintrel.plans.assistant.forms import REVIEW_FORM
from quintrel.plans.restaurants.reviews import rank_names, score_totals
from quintrel.runtime.concurrency import run_concurrently
from quintrel.sources.tables import stream_table
from quintrel.streaming.batches import INITIAL_LOAD, KeyedTable, by_bucket, catch_up
from quintrel.streaming.submissions import changed_submissions

TOTALS_SCHEMA = "name string, reviews bigint, scored bigint, score_sum bigint"
_COUNTED_REVIEW_SCHEMA = "event_id bigint, name string, score int"
_TOTAL_COLUMNS = ("reviews", "scored", "score_sum")


def totals_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/scores", TOTALS_SCHEMA, ["name"], by_bucket("name")
    )


def follow_ranking(
    spark: SparkSession,
    events: str,
    restaurants: str,
    output: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain score totals per restaurant name, initialized from the stored reviews, and return the ranking.

    Counted reviews are tracked by event ID. When a late event changes or invalidates a review, its previous
    contribution is retracted before the new one is added.
    """
    totals = totals_table(spark, output)
    counted_reviews = KeyedTable(
        spark,
        f"{output}/counted_reviews",
        _COUNTED_REVIEW_SCHEMA,
        ["event_id"],
        by_bucket("event_id"),
    )
    restaurants_df = spark.read.parquet(restaurants)
    totals.update(INITIAL_LOAD, score_totals(restaurants_df))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        changed_reviews = changed_submissions(
            batch, batch_id, restaurants_df, REVIEW_FORM, f"{output}/form_events"
        )
        valid_reviews = changed_reviews.filter("complete").selectExpr(
            "event_id", "restaurant.name", "int(score_review) AS score"
        )
        stale_reviews = counted_reviews.read(before=batch_id, keys=changed_reviews)
        deltas = _score_deltas(valid_reviews, 1).unionByName(
            _score_deltas(stale_reviews, -1)
        )
        partial_totals = union_all([deltas, totals.read(before=batch_id, keys=deltas)])
        run_concurrently(
            spark,
            lambda: totals.update(
                batch_id,
                partial_totals.groupBy("name").agg(
                    *[F.sum(column).alias(column) for column in _TOTAL_COLUMNS]
                ),
            ),
            lambda: counted_reviews.update(
                batch_id,
                valid_reviews,
                removed=stale_reviews.join(valid_reviews, "event_id", "left_anti"),
            ),
        )

    catch_up(
        stream_table(spark, events, EVENT_SCHEMA, files_per_batch).drop(
            "intent_ranking"
        ),
        process_batch,
        output,
    )
    return rank_names(totals.read().filter(F.col("reviews") > 0))


def _score_deltas(reviews: DataFrame, sign: int) -> DataFrame:
    return reviews.select("name", F.lit(sign), F.lit(sign), sign * F.col("score")).toDF(
        "name", *_TOTAL_COLUMNS
    )
