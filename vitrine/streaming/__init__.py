"""Incremental and streaming loads of the daily export files."""
