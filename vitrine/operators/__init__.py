"""Operators that turn raw exports into clean tables and maintain them."""
