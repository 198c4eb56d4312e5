"""Batch jobs, organized by subject area.

In each area, the topic modules contain DataFrame transformations. ``jobs`` connects them to the
input tables as functions of ``(spark, tables)``, and ``sql`` holds equivalent DuckDB queries that
the tests use as reference implementations.
"""
