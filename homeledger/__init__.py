"""Spark jobs that turn property adverts into a price-history warehouse and market reports."""

__version__ = "0.1.0"
