"""Readers: parquet tables, plain text lines, JDBC tables, JSON documents and topics."""

from kestrel.sources.files import (read_lines, read_table, read_table_stream,
                                   read_folder_stream, table_path)

__all__ = ["read_lines", "read_table", "read_table_stream", "read_folder_stream", "table_path"]
