"""Daily index levels and stock quotes: regressors, diagnostics and forecasts."""
