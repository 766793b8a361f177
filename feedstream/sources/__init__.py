"""Readers and writers: landed tables, landed listing files, topics and line folders."""

from feedstream.sources.lines import read_lines, write_lines
from feedstream.sources.listing_files import read_listing_files, read_listing_files_stream
from feedstream.sources.tables import read_table, read_table_stream, table_path
from feedstream.sources.topics import Topic

__all__ = [
    "Topic",
    "read_lines",
    "read_listing_files",
    "read_listing_files_stream",
    "read_table",
    "read_table_stream",
    "table_path",
    "write_lines",
]
