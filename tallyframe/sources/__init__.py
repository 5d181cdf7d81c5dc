"""Readers for Parquet tables and folders of text files, and line-oriented text sinks."""

from tallyframe.sources.tables import read_table
from tallyframe.sources.text import lines_of_files, read_lines, route_by_name
from tallyframe.sources.sinks import save_text, write_outputs
from tallyframe.sources.delimited import Field, ragged_pairs, read_delimited, typed_lines

__all__ = [
    "Field",
    "ragged_pairs",
    "read_delimited",
    "typed_lines",
    "lines_of_files", "read_lines", "read_table", "route_by_name", "save_text", "write_outputs"]
