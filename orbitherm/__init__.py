"""Heater power forecasting for a fleet of orbiters, from raw telemetry to predictions, on Spark."""

__version__ = "0.1.0"
