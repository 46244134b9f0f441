"""Baselines learned from historical data, for cases where static thresholds are insufficient."""
