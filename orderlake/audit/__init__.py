"""Audits of order and metric history, and reconciliation across layers and sources."""
