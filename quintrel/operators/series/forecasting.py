"""Per-series ARIMA(p, 1, q) forecasting with optional exogenous regressors, and forecast error metrics.

Spark builds the training rows and forecast steps of each series and joins them to the regressors. The models are then
fitted in parallel, one group per series. A regressor table has one `(date, regressors array<double>)` row per date.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quintrel.functions.dates import add_business_days
from quintrel.operators.joins import lookup_join
from quintrel.operators.series.arma import fit_arma, fit_ridge
from quintrel.operators.series.correlation import Z_SCORE_95
from quintrel.operators.series.windows import window_by_date, hold_out_tail
from quintrel.runtime.sizing import num_shuffle_partitions

HORIZON = 30
# Minimum training rows per series, in addition to one horizon for the holdout and one for the regressor lag.
MIN_TRAINING_POINTS = 40
ARMA_ORDERS = (2, 2)

_FORECAST_SCHEMA = (
    "step int, date date, actual double, forecast double, lower double, upper double, "
    "ar array<double>, ma array<double>, fit_rmse double, last_level double"
)


def backtest(
    series: DataFrame,
    key: str,
    regressors: DataFrame | None = None,
    lagged: bool = False,
    horizon: int = HORIZON,
    orders: tuple[int, int] = ARMA_ORDERS,
) -> DataFrame:
    """Hold out the last `horizon` rows of each series and forecast them, with 95% prediction intervals.

    Forecast steps always use regressors lagged by `horizon` rows, which are known at forecast time. If `lagged` is
    set, training uses the same lag; otherwise each training row uses the regressors from its own date.
    """
    is_training = F.col("step") < 1
    lag_date = F.lag("date", horizon).over(window_by_date(key))
    steps_df = _with_forecast_steps(series, key, regressors, horizon).select(
        key,
        "step",
        "date",
        F.when(is_training, F.col("level")).alias("level"),
        F.col("level").alias("actual"),
        (
            lag_date
            if lagged
            else F.when(is_training, F.col("date")).otherwise(lag_date)
        ).alias("paired_date"),
    )
    return _forecast_steps(steps_df, key, regressors, orders).drop("last_level")


def forecast_ahead(
    series: DataFrame,
    key: str,
    regressors: DataFrame,
    horizon: int = HORIZON,
    orders: tuple[int, int] = ARMA_ORDERS,
) -> DataFrame:
    """Forecast the next `horizon` business days of each series, using regressors lagged by `horizon` rows."""
    last_date = F.max("date").over(Window.partitionBy(key))
    steps_df = _with_forecast_steps(series, key, regressors, horizon).select(
        key,
        "step",
        add_business_days(last_date, F.col("step")).alias("date"),
        F.lead("level", horizon).over(window_by_date(key)).alias("level"),
        F.lit(None).cast("double").alias("actual"),
        F.col("date").alias("paired_date"),
    )
    return _forecast_steps(steps_df, key, regressors, orders).select(
        key, "step", "date", "last_level", "forecast", "lower", "upper", "fit_rmse"
    )


def _with_forecast_steps(
    series: DataFrame, key: str, regressors: DataFrame | None, horizon: int
) -> DataFrame:
    if regressors is not None:
        series = lookup_join(series, regressors.select("date"), "date", "left_semi")
    partitioned_df = series.repartition(
        num_shuffle_partitions(series.sparkSession), key
    )
    return hold_out_tail(
        partitioned_df, key, horizon, min_points=MIN_TRAINING_POINTS + 2 * horizon
    )


def _forecast_steps(
    df: DataFrame, key: str, regressors: DataFrame | None, orders: tuple[int, int]
) -> DataFrame:
    if regressors is not None:
        df = lookup_join(
            df,
            regressors.selectExpr("date AS paired_date", "regressors"),
            "paired_date",
            "inner",
        )

    def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("step")
        steps = pdf.loc[pdf["step"] >= 1, [key, "step", "date", "actual"]]
        exog = (
            np.stack(pdf["regressors"]).astype(float) if "regressors" in pdf else None
        )
        return steps.assign(
            **_forecast_arimax(
                pdf["level"].to_numpy()[: -len(steps)], exog, len(steps), orders
            )
        )

    return df.groupBy(key).applyInPandas(
        forecast_group, f"{key} {dict(df.dtypes)[key]}, {_FORECAST_SCHEMA}"
    )


def _forecast_arimax(
    levels: np.ndarray, exog: np.ndarray | None, steps: int, orders: tuple[int, int]
) -> dict:
    """Forecast using a regression with ARIMA errors, fitted in two stages on the first differences.

    After differencing, a linear trend becomes an intercept.
    """
    diffs = np.diff(levels)
    exog_effect = np.zeros(len(diffs) + steps)
    if exog is not None:
        exog_diffs = np.diff(exog[:, np.isfinite(exog).all(axis=0)], axis=0)
        drift, slopes = fit_ridge(exog_diffs[:-steps], diffs)
        exog_effect = drift + exog_diffs @ slopes
    residuals = diffs - exog_effect[:-steps]
    model = fit_arma(residuals, *orders)
    shocks = model.shocks(residuals)
    forecast = levels[-1] + np.cumsum(
        (exog_effect + model.values(np.append(shocks, np.zeros(steps))))[-steps:]
    )
    fit_rmse = np.sqrt(np.mean(shocks**2))
    level_responses = np.cumsum(model.values(np.eye(1, steps)[0]))
    margin = Z_SCORE_95 * fit_rmse * np.sqrt(np.cumsum(level_responses**2))
    return {
        "forecast": forecast,
        "lower": forecast - margin,
        "upper": forecast + margin,
        "ar": [model.ar] * steps,
        "ma": [model.ma] * steps,
        "fit_rmse": fit_rmse,
        "last_level": levels[-1],
    }


def score_forecasts(forecasts: DataFrame, series: DataFrame, key: str) -> DataFrame:
    """Score `(key, model, date, forecast)` rows against the actual level on the same date. `mape` is a fraction."""
    error = F.col("forecast") - F.col("level")
    return (
        forecasts.select(key, "model", "date", "forecast")
        .join(series, [key, "date"])
        .groupBy(key, "model")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.avg("level").alias("mean_actual"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error * error).alias("mse"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.try_divide(error, "level"))).alias("mape"),
        )
    )
