"""Retail marketplace analytics on Spark: loads, reports, audits, batched writes and streams."""

__version__ = "0.1.0"
