"""Flight totals rolled up over the location and time hierarchies, for dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCATION_HIERARCHY = ("country", "state", "city")
TIME_HIERARCHY = ("year", "quarter")
TOTALS = {
    "flights": "arr_flights",
    "delayed": "arr_del15",
    "cancelled": "arr_cancelled",
    "diverted": "arr_diverted",
    "ontime": "arr_ontime",
}


def punctuality_rollup(reports: DataFrame) -> DataFrame:
    """Aggregate totals for every combination of a `LOCATION_HIERARCHY` prefix and a `TIME_HIERARCHY` prefix.

    `place_level` and `time_level` are the prefix lengths, which distinguish rollup nulls from nulls in the data. Rows
    are pre-aggregated at the finest grain, so the twelve grouping sets expand only that small result.
    """
    pre_aggregated = reports.groupBy(*LOCATION_HIERARCHY, *TIME_HIERARCHY).agg(
        F.count("*").alias("reports"),
        *[
            F.sum(source_col).alias(total_col)
            for total_col, source_col in TOTALS.items()
        ]
    )
    grouping_sets = [
        LOCATION_HIERARCHY[:location_level] + TIME_HIERARCHY[:time_level]
        for location_level in range(len(LOCATION_HIERARCHY) + 1)
        for time_level in range(len(TIME_HIERARCHY) + 1)
    ]
    sum_exprs = [
        F.sum(total_col).alias(total_col) for total_col in ("reports", *TOTALS)
    ]
    return (
        pre_aggregated.groupingSets(grouping_sets, *LOCATION_HIERARCHY, *TIME_HIERARCHY)
        .agg(
            _rollup_level(LOCATION_HIERARCHY).alias("place_level"),
            _rollup_level(TIME_HIERARCHY).alias("time_level"),
            *sum_exprs
        )
        .select(
            "place_level",
            "time_level",
            *LOCATION_HIERARCHY,
            *TIME_HIERARCHY,
            "reports",
            *TOTALS
        )
    )


def _rollup_level(hierarchy: tuple[str, ...]) -> Column:
    return len(hierarchy) - sum(
        F.grouping(col_name).cast("int") for col_name in hierarchy
    )
