"""Autocorrelations (ACF) and partial autocorrelations (PACF), with confidence bands for ARIMA order selection."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quintrel.operators.series.windows import window_by_date
from quintrel.runtime.workspace import materialize_with_aggregates

# Two-sided 95% critical value of the standard normal distribution.
Z_SCORE_95 = 1.959964


def _correlograms(series: DataFrame, key: str) -> DataFrame:
    """Return `(key, points, acf)` for each non-constant series. `acf` is an array up to lag 10 * log10(points)."""
    series_window = Window.partitionBy(key)
    num_points = F.col("points")
    centred = series.select(
        key,
        "date",
        (F.col("level") - F.avg("level").over(series_window)).alias("deviation"),
        F.count("*").over(series_window).alias("points"),
        (F.min("level").over(series_window) < F.max("level").over(series_window)).alias(
            "varies"
        ),
    )
    num_lags = F.least(num_points - 1, F.ceil(10 * F.log10(num_points))).cast("int")
    non_constant_df, stats = materialize_with_aggregates(
        centred.where("varies"), lags=F.max(num_lags)
    )
    leads = [
        F.lead("deviation", lag).over(window_by_date(key))
        for lag in range(1, (stats["lags"] or 1) + 1)
    ]
    deviation = F.col("deviation")
    products = F.array(
        *[F.sum(deviation * F.col("later")[index]) for index in range(len(leads))]
    )
    return (
        non_constant_df.withColumn("later", F.array(*leads))
        .groupBy(key, "points")
        .agg(products.alias("products"), F.sum(deviation * deviation).alias("squares"))
        .withColumn(
            "acf",
            F.transform(
                F.slice("products", 1, num_lags), lambda total: total / F.col("squares")
            ),
        )
        .select(key, "points", "acf")
    )


def autocorrelations(series: DataFrame, key: str) -> DataFrame:
    """Return `(key, lag, acf, band)`, where `band` is the half-width of Bartlett's 95% confidence band around zero."""
    acf_df = _correlograms(series, key).select(
        key, "points", F.posexplode("acf").alias("index", "acf")
    )
    preceding_lags = (
        Window.partitionBy(key)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    variance = (
        1 + 2 * F.zeroifnull(F.sum(F.col("acf") * F.col("acf")).over(preceding_lags))
    ) / F.col("points")
    return acf_df.select(
        key,
        (F.col("index") + 1).alias("lag"),
        "acf",
        (Z_SCORE_95 * F.sqrt(variance)).alias("band"),
    )


def partial_autocorrelations(series: DataFrame, key: str) -> DataFrame:
    """Return `(key, lag, pacf, band)` from the Yule-Walker equations, for lags below half the series length."""

    @F.pandas_udf("array<double>")
    def compute_pacf(correlations: pd.Series) -> pd.Series:
        return correlations.map(_durbin_levinson)

    return (
        _correlograms(series, key)
        .select(key, "points", F.posexplode(compute_pacf("acf")).alias("index", "pacf"))
        .withColumn("lag", F.col("index") + 1)
        .where(F.col("lag") < F.floor(F.col("points") / 2))
        .select(key, "lag", "pacf", (Z_SCORE_95 / F.sqrt("points")).alias("band"))
    )


def _durbin_levinson(acf: np.ndarray) -> np.ndarray:
    pacf = np.empty(len(acf))
    coefficients = np.empty(0)
    for order, correlation in enumerate(acf):
        pacf[order] = (correlation - coefficients[::-1] @ acf[:order]) / (
            1 - coefficients @ acf[:order]
        )
        coefficients = np.append(
            coefficients - pacf[order] * coefficients[::-1], pacf[order]
        )
    return pacf
