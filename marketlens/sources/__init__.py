"""Raw sources: declared schemas, readers and the all-or-nothing raw load."""

from marketlens.sources.tables import RAW_TABLES, SCHEMAS, read_table
from marketlens.sources.warehouse import Warehouse

__all__ = ["RAW_TABLES", "SCHEMAS", "Warehouse", "read_table"]
