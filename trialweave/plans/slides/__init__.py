"""Pipelines for pathology slide scans, their image files and the inventory that joins them."""
