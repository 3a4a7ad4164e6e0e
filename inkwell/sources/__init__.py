"""Raw-table schemas and readers, seed CSV files and versioned table storage."""

from inkwell.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from inkwell.sources.raw import RawTables, read_raw, raw_path

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "read_raw", "raw_path"]
