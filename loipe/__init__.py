"""Loipe: a Spark warehouse and reporting library for biathlon race results."""

__version__ = "0.1.0"
