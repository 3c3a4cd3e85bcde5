"""Data quality metrics and rejection analysis for the raw feed."""
