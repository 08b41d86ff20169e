"""Reading the raw tables."""

from rulebatch.sources.tables import SchemaMismatch, Tables, read_table

__all__ = ["SchemaMismatch", "Tables", "read_table"]
