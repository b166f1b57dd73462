"""Stock quote panels and rolling features, used as regressors in the index forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.series.windows import (
    daily_means,
    fill_with_means,
    trailing_features,
)
from quintrel.runtime.sizing import repartition_if_small
from quintrel.runtime.workspace import materialize_with_aggregates

QUOTE_SCHEMA = (
    "date date, symbol string, close double, high double, low double, volume double"
)
MEASURES = ("close", "high", "low", "volume")
# The stocks that drive the indices, and the start date of the index history.
LEADING_SYMBOLS = ("ZQA", "ZQB", "ZQC", "ZQD", "ZQE", "ZQF", "ZQG", "ZQH", "ZQI")
FIRST_DATE = date(2012, 11, 12)
# Trailing window sizes in trading days, and the subset used for regressors.
WINDOWS = (3, 7, 31, 60)
REGRESSOR_WINDOWS = (31, 60)


def _build_panel(
    quotes: DataFrame, measures: Sequence[str], symbols: Sequence[str], since: date
) -> DataFrame:
    """Return `(date, quotes)`, where `quotes` maps each symbol to its measures.

    The latest date is dropped because it may be incomplete.
    """
    selected_quotes = quotes.filter(
        F.col("symbol").isin(*symbols) & (F.col("date") >= since)
    )
    measures_by_symbol = F.map_from_entries(
        F.collect_list(F.struct("symbol", F.struct(*measures)))
    )
    daily_quotes = (
        daily_means(selected_quotes, "symbol", measures)
        .groupBy("date")
        .agg(measures_by_symbol.alias("quotes"))
    )
    panel, aggregates = materialize_with_aggregates(
        daily_quotes, latest=F.max(F.unix_date("date"))
    )
    return panel.filter(F.unix_date("date") < F.lit(aggregates["latest"]))


def close_panel(
    quotes: DataFrame,
    symbols: Sequence[str] = LEADING_SYMBOLS,
    since: date = FIRST_DATE,
) -> DataFrame:
    """Pivot mean closing prices to one row per date and one column per symbol, filling missing prices with 0."""
    close_cols = [
        F.zeroifnull(F.col("quotes")[symbol]["close"]).alias(symbol.lower())
        for symbol in symbols
    ]
    return _build_panel(quotes, ["close"], symbols, since).select("date", *close_cols)


def aligned_panel(
    quotes: DataFrame,
    symbols: Sequence[str] = LEADING_SYMBOLS,
    since: date = FIRST_DATE,
) -> DataFrame:
    """Return one row per date, with `<measure>_<symbol>` columns that are null for missing or incomplete quotes."""
    measure_cols = [
        F.col("quotes")[symbol][measure].alias(f"{measure}_{symbol.lower()}")
        for symbol in symbols
        for measure in MEASURES
    ]
    return _build_panel(quotes, MEASURES, symbols, since).select("date", *measure_cols)


def rolling_panel(
    quotes: DataFrame,
    symbols: Sequence[str] = LEADING_SYMBOLS,
    since: date = FIRST_DATE,
    imputation_cutoff: date | None = None,
) -> DataFrame:
    """Return `aligned_panel` in long format, `(date, symbol, measure, value)`, with trailing window features.

    Missing quotes still count as rows in the windows. Nulls are then imputed with the column mean per symbol and
    measure. The mean covers all dates by default; set `imputation_cutoff` to exclude later dates and avoid look-ahead
    bias in a backtest.
    """
    partition_keys = ["symbol", "measure"]
    unpivoted = (
        _build_panel(quotes, MEASURES, symbols, since)
        .withColumn("symbol", F.explode(F.lit(list(symbols))))
        .select("date", "symbol", F.col("quotes")[F.col("symbol")].alias("quote"))
        .select("date", "symbol", "quote.*")
        .unpivot(["date", "symbol"], list(MEASURES), "measure", "value")
    )
    features = trailing_features("value", partition_keys, WINDOWS)
    within_cutoff = (
        None if imputation_cutoff is None else F.col("date") <= imputation_cutoff
    )
    imputed = fill_with_means(
        repartition_if_small(unpivoted, *partition_keys).withColumns(features),
        partition_keys,
        ["value", *features],
        within_cutoff,
    )
    return imputed.withColumns(
        {col_name: F.col(col_name).cast("float") for col_name in features}
    )


def pivot_rolling_panel(
    rolling_long: DataFrame, symbols: Sequence[str] = LEADING_SYMBOLS
) -> DataFrame:
    """Pivot `rolling_panel` to one row per date, with `<measure>_<symbol>` and `<measure>_<symbol>_<feature>` columns."""
    value_cols = rolling_long.columns[3:]
    map_entry = F.struct(
        F.concat_ws("_", "measure", F.lower("symbol")), F.struct(*value_cols)
    )
    daily_maps = rolling_long.groupBy("date").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("cells")
    )
    pivot_keys = [
        f"{measure}_{symbol.lower()}" for symbol in symbols for measure in MEASURES
    ]
    output_cols = [
        key if value_col == "value" else f"{key}_{value_col}"
        for key in pivot_keys
        for value_col in value_cols
    ]
    daily_structs = daily_maps.select(
        "date", *[F.col("cells")[key].alias(key) for key in pivot_keys]
    )
    return daily_structs.select("date", *[f"`{key}`.*" for key in pivot_keys]).toDF(
        "date", *output_cols
    )


def close_regressors(close_prices: DataFrame) -> DataFrame:
    """Assemble the `close_panel` prices into `(date, regressors)`."""
    return close_prices.select(
        "date",
        F.array(*[f"`{col_name}`" for col_name in close_prices.columns[1:]]).alias(
            "regressors"
        ),
    )


def feature_regressors(rolling_long: DataFrame) -> DataFrame:
    """Assemble the `rolling_panel` features for `REGRESSOR_WINDOWS` into `(date, regressors)`.

    Regressors are ordered by symbol and measure.
    """
    feature_cols = [
        col_name
        for col_name in rolling_long.columns
        if col_name.endswith(tuple(f"_lag{size}" for size in REGRESSOR_WINDOWS))
    ]
    sorted_entries = F.sort_array(
        F.collect_list(
            F.struct("symbol", "measure", F.array(*feature_cols).alias("features"))
        )
    )
    return rolling_long.groupBy("date").agg(
        F.flatten(sorted_entries["features"]).alias("regressors")
    )


def rolling_features(quotes: DataFrame) -> DataFrame:
    """Compute `<measure>_mean_lagN` and `<measure>_std_lagN` per symbol and date, over the symbol's preceding rows."""
    features = [
        feature.cast("float").alias(f"{measure}_{feature_name}")
        for measure in MEASURES
        for feature_name, feature in trailing_features(
            measure, ["symbol"], WINDOWS
        ).items()
    ]
    return repartition_if_small(
        daily_means(quotes, "symbol", MEASURES), "symbol"
    ).select("symbol", "date", *features)
