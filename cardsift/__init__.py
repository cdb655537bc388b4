"""PySpark pipeline for card-payment risk review, from landing CSV files to an analyst review queue."""

__version__ = "0.1.0"
