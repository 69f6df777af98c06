"""Batch jobs that orchestrate operators, validation, table writes and reports."""
