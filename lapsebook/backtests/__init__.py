"""Backtests of estimate accuracy and its sensitivity to the settings."""
