"""A Spark data warehouse that transforms raw place review payloads into a star schema and reports."""

__version__ = "0.1.0"
