"""DuckDB reference SQL for the corpus queries, run against views named after the input tables."""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the named SQL statement from this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
