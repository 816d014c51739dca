"""Table schemas, readers and writers."""

from fleetlens.sources.schemas import TABLES, ddl_of, schema_of
from fleetlens.sources.tables import read_table, table_path

__all__ = ["TABLES", "ddl_of", "schema_of", "read_table", "table_path"]
