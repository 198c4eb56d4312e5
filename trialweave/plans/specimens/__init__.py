"""Biorepository sample lineage and reconciliation against lab containers."""
