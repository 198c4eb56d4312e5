"""Readers for tables, databases, directory trees, vendor files, rule files and image headers."""
