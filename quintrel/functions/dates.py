"""Strict date parsing and business-day arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(text: Column, *layouts: str) -> Column:
    """Parse `text` using the first matching format in `layouts`, returning null if it is not a valid date.

    Formats use `yyyy`, `MM` and `dd` for fixed widths, and `M` and `d` for one or two digits. A regex check before
    parsing rejects padding, signs and trailing text, and avoids the cost of parser exceptions on malformed input.
    """
    date = F.coalesce(
        *[
            F.when(text.rlike(_date_format_to_regex(fmt)), F.try_to_date(text, fmt))
            for fmt in layouts
        ]
    )
    return F.when(F.year(date) >= 1, date)


def _date_format_to_regex(fmt: str) -> str:
    for field, width in (
        ("yyyy", "4"),
        ("MM", "2"),
        ("dd", "2"),
        ("M", "1,2"),
        ("d", "1,2"),
    ):
        fmt = fmt.replace(field, f"[0-9]{{{width}}}")
    return rf"\A{fmt}\z"


def ceil_to_date(timestamp: Column) -> Column:
    """Round a timestamp without time zone up to a date. A timestamp at exactly midnight keeps its date."""
    return F.date_add((timestamp - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def add_business_days(date: Column, days: Column) -> Column:
    """Add `days` business days (Monday to Friday) to `date`. `days` must be at least 1. Holidays are not skipped."""
    monday = F.date_sub(date, F.weekday(date))
    offset = F.least(F.weekday(date), F.lit(4)) + days
    return F.date_add(monday, (F.floor(offset / 5) * 7 + offset % 5).cast("int"))
