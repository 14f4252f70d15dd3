"""Clickstream, advertising, login and payment analytics on PySpark, for batch and streaming."""

__version__ = "0.1.0"
