"""Groupings, limits, estimates and forecasts learned from order data."""
