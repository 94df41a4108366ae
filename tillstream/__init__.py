"""Spark jobs for an online shop's order, catalog, search and monitoring analytics."""

__version__ = "0.1.0"
