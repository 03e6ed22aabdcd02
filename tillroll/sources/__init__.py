"""Readers for the purchase tables and the raw CSV drop files."""

from tillroll.sources.tables import read_table, read_purchases

__all__ = ["read_table", "read_purchases"]
