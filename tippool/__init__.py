"""Distribute pooled restaurant tips among staff using Apache Spark."""

__version__ = "0.1.0"
