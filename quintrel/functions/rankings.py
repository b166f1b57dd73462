"""Helpers for class predictions logged by classifiers as `array<struct<name, confidence>>`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quintrel.functions.numbers import is_finite


def sort_by_confidence(ranking: Column) -> Column:
    """Sort predictions by descending confidence, then name. Drop any that lack a name or a finite confidence."""
    valid = F.filter(
        ranking, lambda pred: pred["name"].isNotNull() & is_finite(pred["confidence"])
    )
    keyed = F.transform(
        valid,
        lambda pred: F.struct(
            (-pred["confidence"]).alias("order"), pred.alias("guess")
        ),
    )
    return F.sort_array(keyed)["guess"]


def deduplicate_by_name(ranking: Column) -> Column:
    """Keep the first prediction for each name."""
    return F.filter(
        ranking,
        lambda pred, index: F.array_position(ranking["name"], pred["name"])
        == index + 1,
    )
