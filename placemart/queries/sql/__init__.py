"""What the relational queries return, stated plainly in DuckDB SQL. The tests compare the two.

Each file is one ``SELECT`` over the input tables and over other files, which it mentions by name.
Timestamps come out as UTC without a zone.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def statement(name: str) -> str:
    """The SQL of one file as a complete statement, with the files it builds on as common table expressions."""
    texts = {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in files(__package__).iterdir()
        if path.name.endswith(".sql")
    }
    needs, unvisited = {}, [name]
    while unvisited:
        current = unvisited.pop()
        needs[current] = sorted(
            set(_SOURCE_TABLE_PATTERN.findall(texts[current])) & texts.keys()
        )
        unvisited += [source for source in needs[current] if source not in needs]
    parts = ",\n".join(
        f"{part} AS MATERIALIZED (\n{texts[part]})"
        for part in TopologicalSorter(needs).static_order()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"
