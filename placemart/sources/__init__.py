"""Readers and writers for input tables, file directories, the warehouse, exports and reports."""
