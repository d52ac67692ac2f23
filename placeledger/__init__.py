"""Maintains the change history of a directory of administrative units on Apache Spark."""

__version__ = "0.1.0"
