"""Index analysis job that reads levels and quotes from CSV and writes diagnostics, backtests and a forecast."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.operators.joins import union_all
from quintrel.operators.series.correlation import (
    autocorrelations,
    partial_autocorrelations,
)
from quintrel.operators.series.forecasting import (
    backtest,
    forecast_ahead,
    score_forecasts,
)
from quintrel.operators.series.stationarity import run_unit_root_tests
from quintrel.operators.series.windows import daily_means, decompose, differences
from quintrel.plans.markets import panels
from quintrel.plans.markets.panels import FIRST_DATE, LEADING_SYMBOLS, QUOTE_SCHEMA
from quintrel.runtime.concurrency import run_concurrently
from quintrel.runtime.workspace import materialize
from quintrel.sources.delimited import read_csv
from quintrel.sources.tables import write_table, write_tables

INDEX_COLUMN = "index_code"
LEVEL_SCHEMA = "index_code string, date date, level double"
TRADING_DAYS_PER_WEEK = 5


def index_series(levels: DataFrame) -> DataFrame:
    """Return the mean of the finite levels for each index and date."""
    return daily_means(levels, INDEX_COLUMN, ["level"])


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, QUOTE_SCHEMA)


def write_rolling_regressors(
    quotes: DataFrame,
    output: str,
    symbols: Sequence[str] = LEADING_SYMBOLS,
    since: date = FIRST_DATE,
) -> tuple[DataFrame, DataFrame]:
    """Write the rolling features in long and wide format, along with the regressor table.

    Returns the long-format features and the regressors.
    """
    rolling_long = write_table(
        panels.rolling_panel(quotes, symbols, since), f"{output}/rolling_long"
    )
    tables = {
        "rolling_wide": panels.pivot_rolling_panel(rolling_long, symbols),
        "rolling_regressors": panels.feature_regressors(rolling_long),
    }
    return rolling_long, write_tables(tables, output)["rolling_regressors"]


def study_indices(
    spark: SparkSession,
    levels: str,
    quotes: str,
    output: str,
    symbols: Sequence[str] = LEADING_SYMBOLS,
    since: date = FIRST_DATE,
) -> DataFrame:
    """Run diagnostics on each index, backtest four models on its last 30 days and forecast the next 30.

    Returns the backtest error metrics.
    """
    series, selected_quotes = run_concurrently(
        spark,
        lambda: materialize(index_series(read_csv(spark, levels, LEVEL_SCHEMA))),
        lambda: materialize(
            read_quotes(spark, quotes).filter(F.col("symbol").isin(*symbols))
        ),
    )
    close_prices, (_, rolling_regressors), _ = run_concurrently(
        spark,
        lambda: write_table(
            panels.close_panel(selected_quotes, symbols, since), f"{output}/close_panel"
        ),
        lambda: write_rolling_regressors(selected_quotes, output, symbols, since),
        lambda: write_tables(_compute_diagnostics(series), output),
    )
    backtests = {
        "arima": backtest(series, INDEX_COLUMN),
        "closes": backtest(series, INDEX_COLUMN, panels.close_regressors(close_prices)),
        "rolling": backtest(series, INDEX_COLUMN, rolling_regressors),
        "lagged": backtest(series, INDEX_COLUMN, rolling_regressors, lagged=True),
    }
    forecasts = {
        "backtests": union_all(
            df.withColumn("model", F.lit(model)) for model, df in backtests.items()
        ),
        "forecast": forecast_ahead(series, INDEX_COLUMN, rolling_regressors),
    }
    return write_table(
        score_forecasts(
            write_tables(forecasts, output)["backtests"], series, INDEX_COLUMN
        ),
        f"{output}/errors",
    )


def _compute_diagnostics(series: DataFrame) -> dict[str, DataFrame]:
    differenced = differences(series, INDEX_COLUMN)
    return {
        "unit_root_tests": run_unit_root_tests(series, INDEX_COLUMN),
        "autocorrelations": autocorrelations(differenced, INDEX_COLUMN),
        "partial_autocorrelations": partial_autocorrelations(differenced, INDEX_COLUMN),
        "decomposition": decompose(series, INDEX_COLUMN, TRADING_DAYS_PER_WEEK),
    }
