"""Treadline: a PySpark warehouse and analytics library for tire sales, sensor, warranty and service data."""

__version__ = "0.1.0"
