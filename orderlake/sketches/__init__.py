"""Approximate queries over the raw order history using compact, mergeable sketches."""
