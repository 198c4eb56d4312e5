"""Subjects, their visits and their statuses in the clinical warehouse."""
