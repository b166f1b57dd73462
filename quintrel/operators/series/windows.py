"""Time series cleaning, row positions, rolling statistics and seasonal decomposition.

All window frames are measured in rows, not calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quintrel.functions.numbers import is_finite


def window_by_date(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("date")


def daily_means(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Drop rows with a null or non-finite field, then average the measures per key and date."""
    valid_df = df.dropna(subset=[key, "date"])
    for measure in measures:
        valid_df = valid_df.filter(is_finite(F.col(measure)))
    # Averaging identical values can introduce floating-point error, which would make a constant series appear to vary.
    means = [
        F.when(F.min(name) == F.max(name), F.min(name))
        .otherwise(F.avg(name))
        .alias(name)
        for name in measures
    ]
    return valid_df.groupBy(key, "date").agg(*means)


def with_position(series: DataFrame, key: str) -> DataFrame:
    """Add `position`, the zero-based row index within each series, and `points`, the row count of that series."""
    return series.withColumns(
        {
            "position": F.row_number().over(window_by_date(key)) - 1,
            "points": F.count("*").over(Window.partitionBy(key)),
        }
    )


def hold_out_tail(
    series: DataFrame, key: str, steps: int, min_points: int
) -> DataFrame:
    """Keep series with at least `min_points` rows and mark their last `steps` rows as the holdout.

    The added `step` column counts from 1 on holdout rows and is 0 or negative on earlier rows.
    """
    eligible_df = with_position(series, key).filter(F.col("points") >= min_points)
    return eligible_df.withColumn(
        "step", (F.col("position") - F.col("points") + steps + 1).cast("int")
    )


def differences(series: DataFrame, key: str) -> DataFrame:
    """Replace `level` with its first difference, dropping the first row of each series."""
    return series.withColumn(
        "level", F.col("level") - F.lag("level").over(window_by_date(key))
    ).dropna(subset="level")


def trailing_features(
    value_col: str, keys: Sequence[str], window_sizes: Sequence[int]
) -> dict[str, Column]:
    """Build the rolling mean (`mean_lagN`) and sample standard deviation (`std_lagN`) for each window size N.

    Each window covers the N rows before the current row and ignores nulls.
    """
    return {
        f"{name}_lag{size}": agg_fn(value_col).over(
            window_by_date(*keys).rowsBetween(-size, -1)
        )
        for name, agg_fn in (("mean", F.avg), ("std", F.stddev_samp))
        for size in window_sizes
    }


def fill_with_means(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    mean_filter: Column | None = None,
) -> DataFrame:
    """Impute nulls with the column's group mean, computed only over rows matching `mean_filter` if it is given."""
    mask = F.lit(True) if mean_filter is None else mean_filter
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            name: F.coalesce(name, F.avg(F.when(mask, F.col(name))).over(window))
            for name in columns
        }
    )


def decompose(series: DataFrame, key: str, period: int) -> DataFrame:
    """Decompose each series into additive `trend` (centred moving average), `seasonal` and `residual` components.

    Series shorter than two periods are dropped.
    """
    half_period = period // 2
    window = window_by_date(key)
    endpoint_sum = F.lag("level", half_period).over(window) + F.lead(
        "level", half_period
    ).over(window)
    # For an even period the frame spans period + 1 rows, so both endpoints get half weight.
    # The trend is null if either endpoint is missing.
    endpoint_correction = endpoint_sum * (0.0 if period % 2 else 0.5)
    trend = (
        F.sum("level").over(window.rowsBetween(-half_period, half_period))
        - endpoint_correction
    ) / period
    detrended = F.col("level") - F.col("trend")
    position = F.col("position")
    seasonal_mean = F.avg(F.when(position < period, F.col("phase_mean"))).over(
        Window.partitionBy(key)
    )
    return (
        with_position(series, key)
        .filter(F.col("points") >= 2 * period)
        .withColumn("trend", trend)
        .withColumn(
            "phase_mean",
            F.avg(detrended).over(Window.partitionBy(key, position % period)),
        )
        .withColumn("seasonal", F.col("phase_mean") - seasonal_mean)
        .withColumn("residual", detrended - F.col("seasonal"))
        .select(key, "date", "position", "level", "trend", "seasonal", "residual")
    )
