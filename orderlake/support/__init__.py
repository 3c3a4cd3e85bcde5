"""Shared job utilities: file system access, scratch storage and concurrent Spark actions."""
