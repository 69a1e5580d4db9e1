"""Structured Streaming jobs that keep the medallion layers and live monitors up to date."""
