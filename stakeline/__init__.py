"""Ownership and quality panels of home health agencies, built on Apache Spark."""

__version__ = "0.1.0"
