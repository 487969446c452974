"""Readers and writers: CSV, stored tables, keyed tables and JDBC."""
from skiffle.sources.jdbc import jdbc_extract, range_predicates
from skiffle.sources.keyed import KeyedTable
from skiffle.sources.tables import named_table_replace, read_table, table_import, table_replace, table_scan

__all__ = [
    
    "jdbc_extract", "range_predicates", "KeyedTable", "named_table_replace", "read_table", "table_import",
    "table_replace", "table_scan",
]
