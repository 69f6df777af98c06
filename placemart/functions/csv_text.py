"""Parse CSV text stored in a column into records and cells.

Spark's CSV reader expects all files to share a header, but manually maintained lists each have their own.
A cell that starts with a double quote extends to its closing quote, or to the end of the text. Quotes
elsewhere and backslashes are treated as literal characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    when,
)

_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:"{_QUOTED_BODY}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_BODY})"?(.*)'


def split_csv_records(text: Column) -> Column:
    """Split CSV text into unparsed records, preserving order and skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def csv_cells(record: Column) -> Column:
    """Split a CSV record into unquoted cells without trimming whitespace."""

    def unquote(cell: Column) -> Column:
        unescaped = regexp_replace(regexp_extract(cell, _QUOTED_CELL, 1), '""', '"')
        return when(
            cell.startswith('"'),
            concat(unescaped, regexp_extract(cell, _QUOTED_CELL, 2)),
        ).otherwise(cell)

    cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), transform(cells, unquote)).otherwise(
        split(record, ",")
    )


def parse_csv_header(text: Column) -> Column:
    """Return the cells of the first record, or null if the text is empty or starts with an empty line."""
    return csv_cells(regexp_substr(text, lit(rf"\A{_RECORD}")))
