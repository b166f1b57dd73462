"""Parse raw flight delay exports into typed counts, enriched with location, quarter and coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.numbers import parse_int_lenient
from quintrel.functions.text import split_field
from quintrel.operators.joins import lookup_join

INTEGER_COLUMNS = (
    "year",
    "month",
    "arr_flights",
    "arr_del15",
    "arr_cancelled",
    "arr_diverted",
)
NOT_ON_TIME = ("arr_del15", "arr_diverted", "arr_cancelled")

# Map alternative spellings in the export to their canonical names.
CARRIER_NAMES = {"ExpressJet Airlines LLC": "ExpressJet Airlines Inc."}
CITY_NAMES = {"Adak Island": "Adak"}
# The export uses one state code for all Pacific territories, so look up their ISO codes by city.
PACIFIC_STATES = {"Guam": "GU", "Pago Pago": "AS", "Saipan": "MP"}
# The shared Pacific state code as it appears in the fallback coordinate source, including the leading space.
PACIFIC_FALLBACK_STATE = " TT"
# Territories that maps treat as separate countries.
TERRITORIES = ("PR", "VI", "GU", "AS", "MP")
HOME_COUNTRY = "US"


def clean_counts(delays: DataFrame) -> DataFrame:
    """Parse counts as integers, drop rows without a flight count, and add the on-time count, location and quarter.

    Unrecognised columns pass through unchanged.
    """
    typed_delays = delays.withColumns(
        {col_name: parse_int_lenient(F.col(col_name)) for col_name in INTEGER_COLUMNS}
    )
    on_time_count = F.col("arr_flights") - sum(
        F.col(col_name).cast("bigint") for col_name in NOT_ON_TIME
    )
    return (
        typed_delays.filter(F.col("arr_flights").isNotNull())
        .withColumnRenamed("arr_delay", "min_delay")
        .replace(CARRIER_NAMES, subset="carrier_name")
        .withColumn("arr_ontime", on_time_count.try_cast("int"))
        .transform(_with_location)
        .withColumn("quarter", quarter_label(F.col("month")))
    )


def quarter_label(month: Column) -> Column:
    return F.concat(F.lit("Q"), F.ceil(month / 3).cast("string"))


def _with_location(reports: DataFrame) -> DataFrame:
    """Parse `airport_name`, formatted as 'City[/Other], ST: Name', into city, state, country and airport name."""
    airport_name = F.col("airport_name")
    city = F.col("city")
    state = F.col("state")
    pacific_state_by_city = F.create_map(
        *[F.lit(text) for pair in PACIFIC_STATES.items() for text in pair]
    )
    return (
        reports.withColumn(
            "city", F.trim(F.regexp_extract(airport_name, r"\A[^:,]*", 0))
        )
        .replace(CITY_NAMES, subset="city")
        .withColumn("city", F.substring_index(city, "/", 1))
        .withColumn(
            "state",
            F.coalesce(
                pacific_state_by_city[city],
                F.trim(F.substring_index(split_field(airport_name, ",", 1), ":", 1)),
            ),
        )
        .withColumn(
            "country", F.when(state.isin(*TERRITORIES), state).otherwise(HOME_COUNTRY)
        )
        .withColumn("airport_name", F.trim(split_field(airport_name, ":", 1)))
    )


def airport_coordinates(
    airports: DataFrame, fallback: DataFrame, fallback_state: str
) -> DataFrame:
    """Build a coordinate lookup by airport code, filling missing coordinates from the fallback source.

    Airport codes are not deduplicated.
    """
    primary_coords = airports.select(
        F.col("iata_code").alias("airport"), "latitude_deg", "longitude_deg"
    )
    fallback_coords = (
        fallback.filter(F.col("state") == fallback_state)
        .select("airport", "latitude", "longitude")
        .distinct()
    )
    return (
        primary_coords.dropna(subset="airport")
        .join(fallback_coords.dropna(subset="airport"), "airport", "full")
        .select(
            "airport",
            F.coalesce("latitude_deg", "latitude").alias("latitude_deg"),
            F.coalesce("longitude_deg", "longitude").alias("longitude_deg"),
        )
    )


def clean_delays(
    delays: DataFrame,
    airports: DataFrame,
    fallback: DataFrame,
    fallback_state: str = PACIFIC_FALLBACK_STATE,
) -> DataFrame:
    """Apply `clean_counts` and left join airport coordinates, producing one row per match and keeping unmatched rows.

    The two coordinate sources are merged first, so the large table is joined only once.
    """
    reports = clean_counts(delays)
    enriched = lookup_join(
        reports, airport_coordinates(airports, fallback, fallback_state), "airport"
    )
    return enriched.select(
        *[f"`{col_name}`" for col_name in reports.columns],
        "latitude_deg",
        "longitude_deg",
    )
