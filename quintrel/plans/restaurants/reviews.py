"""Ranking and pagination of the reviews nested in restaurant documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.dates import parse_date
from quintrel.operators.joins import containment_join, lookup_join
from quintrel.operators.ordering import SortOrder, top_n_per_group, with_row_number
from quintrel.plans.restaurants.directory import registered_names, with_name_key

TOP_RESTAURANTS = 10
LATEST_REVIEWS = 5
# Date formats for imported reviews and reviews posted through the chat, respectively.
IMPORTED_DATE = "yyyy-MM-dd"
POSTED_DATE = "dd-MM-yyyy"


def score_totals(restaurants: DataFrame) -> DataFrame:
    """Return `(name, reviews, scored, score_sum)` per reviewed name. Totals are additive for incremental updates."""
    scores = restaurants.select("name", F.explode("reviews.score").alias("score"))
    return scores.groupBy("name").agg(
        F.count("*").alias("reviews"),
        F.count("score").alias("scored"),
        F.zeroifnull(F.sum("score")).alias("score_sum"),
    )


def rank_names(totals: DataFrame) -> DataFrame:
    """Return `(name, reviews, avg_score, rank)` from `score_totals`, ranked by descending average with nulls last."""
    avg_scores = totals.select(
        "name", "reviews", F.try_divide("score_sum", "scored").alias("avg_score")
    )
    return with_row_number(
        avg_scores, [], [F.desc_nulls_last("avg_score"), F.asc_nulls_last("name")]
    )


def ranking_pages(restaurants: DataFrame) -> DataFrame:
    """Rank restaurant names and split them into 'top' and 'more' pages. Branches that share a name count as one."""
    page = F.when(F.col("rank") <= TOP_RESTAURANTS, "top").otherwise("more")
    return rank_names(score_totals(restaurants)).withColumn("page", page)


def dated_reviews(restaurants: DataFrame) -> DataFrame:
    """Return `(oid, name_key, position, review, review_date)` for every review of a named restaurant."""
    reviews = with_name_key(restaurants).select(
        "oid", "name_key", F.posexplode("reviews").alias("position", "review")
    )
    return reviews.withColumn(
        "review_date",
        parse_date(F.col("review.date_review"), IMPORTED_DATE, POSTED_DATE),
    )


def _newest_first() -> SortOrder:
    return [F.desc_nulls_last("review_date"), "oid", "position"]


def _review_page_columns() -> list[Column]:
    page = F.when(F.col("rank") <= LATEST_REVIEWS, "latest").otherwise("more")
    return [
        page.alias("page"),
        F.col("review.name").alias("reviewer"),
        F.col("review.score"),
        F.col("review.body"),
    ]


def review_pages(restaurants: DataFrame) -> DataFrame:
    """Rank each name's reviews across all branches, newest first, and split them into 'latest' and 'more' pages."""
    ranked = with_row_number(dated_reviews(restaurants), ["name_key"], _newest_first())
    return ranked.select(
        "oid", "position", "name_key", "review_date", "rank", *_review_page_columns()
    )


def review_pages_containing(restaurants: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return `review_pages` for each lowercase `fragment`, across all names that contain it."""
    names = containment_join(
        registered_names(restaurants), "name_key", fragments, "fragment"
    )
    matched = lookup_join(dated_reviews(restaurants), names, "name_key", "inner")
    ranked = with_row_number(matched, ["fragment"], _newest_first())
    page, *review_columns = _review_page_columns()
    return ranked.select(
        "fragment", "rank", page, "oid", "position", "review_date", *review_columns
    )


def latest_reviews(restaurants: DataFrame) -> DataFrame:
    """Return only the first page of `review_pages`, with a display line for each review."""
    review = F.col("review")
    line = F.concat(
        review["name"],
        F.lit(" voted "),
        review["score"],
        F.lit(" in "),
        review["date_review"],
    )
    return top_n_per_group(
        dated_reviews(restaurants), ["name_key"], _newest_first(), LATEST_REVIEWS
    ).select(
        "name_key",
        "rank",
        "oid",
        "position",
        "review_date",
        line.alias("line"),
        "review.body",
    )


def latest_reviews_containing(
    restaurants: DataFrame, fragments: DataFrame
) -> DataFrame:
    """Return `latest_reviews` for each lowercase `fragment`, across all names that contain it.

    A fragment's latest reviews must be on the first page of a matching name, so only those pages are joined.
    """
    latest = latest_reviews(restaurants)
    columns = latest.drop("name_key", "rank").columns
    pages = latest.groupBy("name_key").agg(
        F.collect_list(F.struct(*columns)).alias("page")
    )
    matched = containment_join(pages, "name_key", fragments, "fragment").select(
        "fragment", F.inline("page")
    )
    return top_n_per_group(
        matched, ["fragment"], _newest_first(), LATEST_REVIEWS
    ).select("fragment", "rank", *columns)
