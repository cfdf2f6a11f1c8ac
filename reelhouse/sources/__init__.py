"""Readers for the raw inputs: saved tables, uploaded title files, live lookups."""

from reelhouse.sources.tables import read_table

__all__ = ["read_table"]
