"""Extracts that feed the study dashboards."""
