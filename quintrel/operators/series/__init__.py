"""Operators for multiple daily time series, stored as `(key, date, level)` rows.

`daily_means` aggregates to one row per key and date before any sorting. The length of a series is then bounded by its
date range, regardless of the raw row count, so a window function or model fit can process it in a single task.
"""
