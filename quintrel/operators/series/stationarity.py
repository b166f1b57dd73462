"""Augmented Dickey-Fuller (ADF) unit root test, with a constant term and lag order selected by AIC."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.series.windows import window_by_date, with_position
from quintrel.runtime.sizing import num_shuffle_partitions

MIN_POINTS = 50
RANK_TOLERANCE = 1e-10

# MacKinnon (1994) p-value approximation for one variable with a constant. The polynomials map the test statistic to a
# normal quantile: the small-p one up to POLYNOMIAL_SWITCH, the large-p one above it. Valid within STATISTIC_RANGE.
SMALL_P_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
LARGE_P_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)
POLYNOMIAL_SWITCH = -1.61
STATISTIC_RANGE = (-18.83, 2.74)

_RESULT_SCHEMA = "d int, lags int, observations int, statistic double, p_value double"


def run_unit_root_tests(
    series: DataFrame, key: str, min_points: int = MIN_POINTS
) -> DataFrame:
    """Run the ADF test on the levels (d = 0) and first differences (d = 1) of each series.

    Returns `(key, d, lags, observations, statistic, p_value)`. The last four columns are null if the regression is
    singular or fits perfectly, e.g. for a constant series.
    """

    def run_adf(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*group_key, *_dickey_fuller(pdf.sort_values("date")["value"].to_numpy()))]
        )

    return (
        with_position(
            series.repartition(num_shuffle_partitions(series.sparkSession), key), key
        )
        .where(F.col("points") >= min_points)
        .withColumn("change", F.col("level") - F.lag("level").over(window_by_date(key)))
        .select(
            key, "date", F.posexplode(F.array("level", "change")).alias("d", "value")
        )
        .dropna(subset="value")
        .groupBy(key, "d")
        .applyInPandas(run_adf, f"{key} {dict(series.dtypes)[key]}, {_RESULT_SCHEMA}")
    )


def _triangular_factor(values: np.ndarray, lags: int) -> np.ndarray:
    """Return the QR factor R of [constant, lagged level, lagged differences, difference], with unit-norm columns."""
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    matrix = np.column_stack(
        [np.ones(len(diffs)), values[lags:-1] - values[0], diffs[:, 1:], diffs[:, 0]]
    )
    norms = np.linalg.norm(matrix, axis=0)
    return np.linalg.qr(matrix / np.where(norms > 0, norms, 1), mode="r")


def _dickey_fuller(values: np.ndarray) -> tuple:
    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
    r_factor = _triangular_factor(values, max_lags)
    if len(r_factor) < max_lags + 3 or np.abs(np.diag(r_factor)).min() < RANK_TOLERANCE:
        return None, None, None, None
    # The regressions are nested, so suffix sums of R's squared last column give every residual sum of squares.
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    lags = int(
        np.argmin(
            (len(values) - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1)
        )
    )

    r_factor = _triangular_factor(values, lags)
    num_observations = len(values) - 1 - lags
    slope_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(num_observations - lags - 2)
    statistic = (
        slope_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(slope_row))
    )
    return lags, num_observations, statistic, _p_value(statistic)


def _p_value(statistic: float) -> float:
    lower_bound, upper_bound = STATISTIC_RANGE
    if not lower_bound <= statistic <= upper_bound:
        return float(statistic > upper_bound)
    polynomial = (
        SMALL_P_POLYNOMIAL if statistic <= POLYNOMIAL_SWITCH else LARGE_P_POLYNOMIAL
    )
    return NormalDist().cdf(polyval(statistic, polynomial))
