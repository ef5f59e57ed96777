"""Estimates from historical data: pool forecasts, clock-out risk, missing hours and work patterns.

Predictive models are trained on dates before a cutoff and evaluated on the remaining dates, and
the metrics are logged. Results are deterministic regardless of row order or partitioning.
"""
