"""Reading the domain tables and feeds, and writing results."""

from tollgate.sources.tables import Tables, read_table, register_views
from tollgate.sources.sinks import export_json, write_table

__all__ = ["Tables", "read_table", "register_views", "export_json", "write_table"]
