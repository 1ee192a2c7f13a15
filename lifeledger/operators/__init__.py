"""Exact DataFrame-to-DataFrame transformations."""
