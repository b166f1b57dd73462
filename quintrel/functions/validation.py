"""Validators for form input. Each returns the accepted value, or null if the input is invalid."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quintrel.functions.dates import parse_date

# Date formats accepted in guest input.
DATE_FORMATS = ("yyyy-M-d", "yyyyMMdd", "yyyy/M/d", "d-M-yyyy", "d/M/yyyy")


def valid_date(text: Column, min_date: Column) -> Column:
    """Accept a valid date on or after `min_date` and format it as yyyy-MM-dd."""
    date = parse_date(text, *DATE_FORMATS)
    return F.when(date >= min_date, date.cast("string"))


def valid_time(text: Column) -> Column:
    """Accept a 24-hour `hour:minute` time with one or two digits per field."""
    return F.when(text.rlike(r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"), text)


def valid_positive_int(text: Column) -> Column:
    return F.when(text.rlike(r"\A0*+[1-9][0-9]*\z"), text)


def valid_length(text: Column, length: int) -> Column:
    return F.when(F.length(text) == length, text)


def valid_score(text: Column) -> Column:
    """Accept a single digit from 1 to 5, stripping surrounding whitespace."""
    return F.nullif(F.regexp_extract(text, r"\A\s*([1-5])\s*\z", 1), F.lit(""))
