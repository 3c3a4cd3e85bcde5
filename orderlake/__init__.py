"""An order warehouse on Spark: batch loads, stream ingestion, quality checks and revenue reports."""

__version__ = "0.1.0"
