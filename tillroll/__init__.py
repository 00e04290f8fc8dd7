"""Retail sales analytics on PySpark, over order headers, order lines and a calendar."""

__version__ = "0.1.0"
