"""Reading and writing the ledger's tables, files and message stream."""

from fxledger.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
