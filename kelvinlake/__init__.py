"""Temperature telemetry on Spark: from a message bus to alarms, audits and fleet analytics."""

__version__ = "0.1.0"
