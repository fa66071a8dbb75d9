"""Models fitted on historical data. Only coefficients and fixed-size summaries are collected."""
