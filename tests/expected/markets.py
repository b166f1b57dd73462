"""Reference time series diagnostics using ordinary least squares, and invariant checks for all forecasts."""

import math
from collections import defaultdict
from functools import cache
from statistics import NormalDist

import numpy as np
import pytest

from quintrel.plans import load_sql
from tests.support import assert_same_rows, run_sql

HORIZON = 30


@cache
def series_of(folder, panel=None, min_points=0):
    """Map each index code to its dates and levels, restricted to the dates in `panel` if given."""
    panel_dates = panel and set(
        run_sql(load_sql("markets", panel), folder)["date"].to_pylist()
    )
    series_by_code = defaultdict(dict)
    for row in (
        run_sql(load_sql("markets", "index_series"), folder).sort_by("date").to_pylist()
    ):
        if not panel or row["date"] in panel_dates:
            series_by_code[row["index_code"]][row["date"]] = row["level"]
    eligible_series = {
        code: levels_by_date
        for code, levels_by_date in series_by_code.items()
        if len(levels_by_date) >= min_points
    }
    return {
        code: (list(levels_by_date), np.array(list(levels_by_date.values())))
        for code, levels_by_date in eligible_series.items()
    }


def _fit_adf_regression(values, lags, start_idx):
    diffs = np.diff(values)
    design_matrix = np.array(
        [[1, values[t], *diffs[t - lags : t]] for t in range(start_idx, len(diffs))]
    )
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, diffs[start_idx:])
    return (
        design_matrix,
        coefficients,
        ((diffs[start_idx:] - design_matrix @ coefficients) ** 2).sum(),
        rank,
    )


def _dickey_fuller(values):
    max_lags = math.ceil(12 * (len(values) / 100) ** 0.25)
    design_matrix, _, rss, rank = _fit_adf_regression(values, max_lags, max_lags)
    if rank < max_lags + 2 or rss < 1e-18:
        return None, None, None, None
    lags = min(
        range(max_lags + 1),
        key=lambda k: len(design_matrix)
        * math.log(_fit_adf_regression(values, k, max_lags)[2])
        + 2 * k,
    )
    design_matrix, coefficients, rss, _ = _fit_adf_regression(values, lags, lags)
    t = (
        coefficients[1]
        / math.sqrt(rss / (len(design_matrix) - lags - 2))
        / np.linalg.norm(np.linalg.pinv(design_matrix)[1])
    )
    z_small_p = 2.1659 + 1.4412 * t + 0.038269 * t**2
    z_large_p = 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    p_value = (
        0.0
        if t < -18.83
        else (
            1.0
            if t > 2.74
            else NormalDist().cdf(z_small_p if t <= -1.61 else z_large_p)
        )
    )
    return lags, len(design_matrix), t, p_value


def check_stationarity_test(result, folder):
    series = series_of(folder, min_points=50)
    expected = [
        (code, d, *_dickey_fuller(np.diff(levels, d)))
        for code, (_, levels) in series.items()
        for d in (0, 1)
    ]
    assert_same_rows(result, expected, tolerance=1e-8)


def check_partial_autocorrelation(result, folder):
    expected = []
    for code, (_, levels) in series_of(folder, min_points=3).items():
        diffs, n = np.diff(levels), len(levels) - 1
        if diffs.min() < diffs.max():
            autocov_sums = np.correlate(
                diffs - diffs.mean(), diffs - diffs.mean(), "full"
            )[n - 1 :]
            for lag in range(1, min(n // 2 - 1, math.ceil(10 * math.log10(n))) + 1):
                toeplitz_matrix = autocov_sums[
                    np.abs(np.arange(lag)[:, None] - np.arange(lag))
                ]
                expected.append(
                    (
                        code,
                        lag,
                        np.linalg.solve(toeplitz_matrix, autocov_sums[1 : lag + 1])[-1],
                        1.959964 / n**0.5,
                    )
                )
    assert_same_rows(result, expected)


def _validate_forecasts(result, series, train_slice, actual_column):
    """Check the invariants shared by all forecasts and yield each series' rows in step order, dates and levels."""
    forecasts = result.to_pandas().sort_values("step")
    assert set(forecasts["index_code"]) == series.keys()
    assert (
        np.median(np.abs(forecasts["forecast"] / forecasts[actual_column] - 1)) < 0.06
    )
    for code, forecast_rows in forecasts.groupby("index_code"):
        dates, levels = series[code]
        margin = (forecast_rows["upper"] - forecast_rows["forecast"]).to_numpy()
        assert forecast_rows["step"].tolist() == list(range(1, HORIZON + 1))
        np.testing.assert_allclose(
            forecast_rows["forecast"] - forecast_rows["lower"], margin, atol=1e-8
        )
        assert (np.diff(margin, prepend=0) >= -1e-9).all()
        fit_rmse = forecast_rows["fit_rmse"].iloc[0]
        assert fit_rmse == 0 or fit_rmse < np.sqrt(
            np.mean(np.diff(levels[train_slice]) ** 2)
        )
        yield forecast_rows, dates, levels
