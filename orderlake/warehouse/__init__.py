"""Parquet-backed catalog tables and the bronze, silver, gold and data quality layers built on them."""
