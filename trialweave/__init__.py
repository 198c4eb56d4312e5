"""Spark jobs that integrate clinical trial subject, specimen, slide and vendor file data."""

__version__ = "0.1.0"
