"""Market reports over a folder containing the `index_prices` and `stock_prices` tables.

Intermediate tables are written to the session's scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from quintrel.operators.series.correlation import (
    autocorrelations,
    partial_autocorrelations,
)
from quintrel.operators.series.forecasting import backtest, forecast_ahead
from quintrel.operators.series.stationarity import run_unit_root_tests
from quintrel.operators.series.windows import decompose, differences
from quintrel.plans.markets import panels
from quintrel.plans.markets.jobs import (
    INDEX_COLUMN,
    TRADING_DAYS_PER_WEEK,
    index_series,
    write_rolling_regressors,
)
from quintrel.runtime.workspace import materialize, scratch_path
from quintrel.sources.tables import read_table, write_table


def _read_index_series(spark: SparkSession, folder: str) -> DataFrame:
    return index_series(read_table(spark, folder, "index_prices"))


def _read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_prices")


def _build_feature_regressors(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        panels.feature_regressors(panels.rolling_panel(_read_quotes(spark, folder)))
    )


def aligned_price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the close, high, low and volume of the leading stocks in wide format, with one row per date."""
    return panels.aligned_panel(_read_quotes(spark, folder))


def rolling_regressors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling means and standard deviations for the leading stocks, with missing values imputed."""
    rolling_long, _ = write_rolling_regressors(
        _read_quotes(spark, folder), scratch_path(spark, "regressors")
    )
    return rolling_long


def rolling_features_all_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling means and standard deviations of price and volume for every stock."""
    return panels.rolling_features(_read_quotes(spark, folder))


def index_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each index's first differences between trading days. The models are fitted to this series."""
    return differences(
        _read_index_series(spark, folder), INDEX_COLUMN
    ).withColumnRenamed("level", "change")


def stationarity_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run augmented Dickey-Fuller tests on each index and its first differences."""
    return run_unit_root_tests(_read_index_series(spark, folder), INDEX_COLUMN)


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the autocorrelation (ACF) of each differenced index, to help choose a moving-average order."""
    return autocorrelations(
        differences(_read_index_series(spark, folder), INDEX_COLUMN), INDEX_COLUMN
    )


def partial_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of each differenced index, to help choose an autoregressive order."""
    return partial_autocorrelations(
        differences(_read_index_series(spark, folder), INDEX_COLUMN), INDEX_COLUMN
    )


def seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each index into trend, five-day seasonal and residual components."""
    return decompose(
        _read_index_series(spark, folder), INDEX_COLUMN, TRADING_DAYS_PER_WEEK
    )


def forecast_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest an ARIMA(2,1,2) model on the last 30 trading days of each index."""
    return backtest(_read_index_series(spark, folder), INDEX_COLUMN)


def forecast_with_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 30-day backtest with the closing prices of the leading stocks as regressors."""
    regressors = panels.close_regressors(
        panels.close_panel(_read_quotes(spark, folder))
    )
    return backtest(_read_index_series(spark, folder), INDEX_COLUMN, regressors).drop(
        "ar", "ma"
    )


def forecast_with_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 30-day backtest with the rolling features of the leading stocks as regressors."""
    return backtest(
        _read_index_series(spark, folder),
        INDEX_COLUMN,
        _build_feature_regressors(spark, folder),
    ).drop("ar", "ma")


def forecast_lagged_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a 30-day backtest in which the training features are also lagged by 30 rows."""
    return backtest(
        _read_index_series(spark, folder),
        INDEX_COLUMN,
        _build_feature_regressors(spark, folder),
        lagged=True,
    ).drop("ar", "ma")


def forecast_future(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each index for the 30 business days after its last observation."""
    forecasts = forecast_ahead(
        _read_index_series(spark, folder),
        INDEX_COLUMN,
        _build_feature_regressors(spark, folder),
    )
    return write_table(forecasts, scratch_path(spark, "forecast"))
