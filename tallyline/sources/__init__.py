"""Readers for line tables, raw text files and the file manifest."""

from tallyline.sources.lines import (LINE_SCHEMA, MANIFEST_SCHEMA, read_lines,
                                     read_line_table, read_manifest,
                                     read_text_files)

__all__ = ["LINE_SCHEMA", "MANIFEST_SCHEMA", "read_lines", "read_line_table",
           "read_manifest", "read_text_files"]
