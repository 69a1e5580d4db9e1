"""Time series analyses of per-sensor temperature readings."""
