"""Readers and writers for the delivery tables."""

from depotflow.sources.tables import Tables, load_tables, read_table

__all__ = ["Tables", "load_tables", "read_table"]
