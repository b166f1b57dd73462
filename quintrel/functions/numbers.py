"""Numeric parsing, validation and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Decimals with up to this many significant digits round-trip through a double.
_SAFE_DIGITS = 15


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def parse_int_lenient(text: Column) -> Column:
    """Parse an integer, ignoring padding and truncating fractions. Return null on malformed input or overflow."""
    return F.when(
        text.rlike(rf"\A\s*{DECIMAL_PATTERN}\s*\z"),
        text.try_cast("double").try_cast("int"),
    )


def digits_to_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer, returning null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    """Return the quotient, or `default` if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def harmonic_mean(first: Column, second: Column) -> Column:
    return safe_divide(2 * first * second, first + second, 0.0)


def format_plain_decimal(value: Column) -> Column:
    """Format `value` as the shortest round-trip decimal string, with no exponent and at least one fractional digit.

    Return null for non-finite values.
    """
    text = value.cast("string")
    is_plain = (F.length(text) <= _SAFE_DIGITS) & ~text.contains("E")
    expanded = F.concat(
        F.when(value < 0, "-").otherwise(""), _expand_scientific_notation(F.abs(value))
    )
    return F.when(is_finite(value), F.when(is_plain, text).otherwise(expanded))


def _expand_scientific_notation(magnitude: Column) -> Column:
    candidates = [
        F.format_string(f"%.{digits - 1}e", magnitude)
        for digits in range(_SAFE_DIGITS, _SAFE_DIGITS + 3)
    ]
    scientific = F.coalesce(
        *[F.when(text.try_cast("double") == magnitude, text) for text in candidates]
    )
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    decimal_pos = F.substring_index(scientific, "e", -1).try_cast("int") + 1
    padded = F.concat(
        F.repeat(F.lit("0"), 1 - decimal_pos), digits, F.repeat(F.lit("0"), decimal_pos)
    )
    text = F.overlay(padded, F.lit("."), F.greatest(decimal_pos, F.lit(1)) + 1, 0)
    return F.regexp_replace(text, r"(?<=[0-9])0+\z", "")
