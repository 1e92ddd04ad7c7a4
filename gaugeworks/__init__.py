"""Sensor telemetry and catalog ingestion jobs for Apache Spark."""

__version__ = "0.1.0"
