"""Detect period-over-period sales drops and their root causes with Apache Spark."""

__version__ = "0.1.0"
