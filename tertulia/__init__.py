"""Warehouse loads, reports, streams and monitoring for a chat service, on PySpark."""

__version__ = "0.2.0"
