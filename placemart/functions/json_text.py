"""Strict, lossless parsing of variable-schema JSON using Spark's built-in parser.

``from_json`` with string fields accepts any value in any field, which vendor payloads require,
but it loses information in two ways: it normalizes numbers (``4.50`` becomes ``4.5``), and it returns
the string ``"{}"`` and the object ``{}`` as the same text. A single preprocessing pass preserves
these distinctions, in one of two ways:

* ``mark_ambiguous_values`` marks only the rare values that would be affected. Fields are then read
  with ``first_scalar`` or ``first_non_empty``, and ``to_compact_json`` restores a nested value.
* ``tag_strings`` marks every string, for checks that must also distinguish ``"4"`` from ``4``. Fields
  are then read with ``json_type`` and ``string_value``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    from_json,
    get,
    get_json_object,
    json_array_length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)

VALUE_MARKER = "~"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# These patterns assume valid JSON. Group quantifiers are possessive, so Java matches without recursion at any
# document length, and \G anchors each match to the end of the previous one, outside any string.
_STRING_BODY = r'[^"\\]*(?:\\.[^"\\]*)*+'
_BETWEEN_VALUES = r"[ \n\r\t,:{}\[\]truefalsn]*"
# Plain values need no marker to survive from_json: strings that do not start with { [ or ~ (escaped or not),
# integers, and numbers such as 4.5.
_PLAIN_STRING = rf'"(?![{{\[~]|\\u00(?:5[bB]|7[bBeE])){_STRING_BODY}"'
_PLAIN_NUMBER = r"(?:\d\.\d|0|-?[1-9]\d*+)(?![.eE\d])"
_PLAIN_SPAN = (
    rf"(?>{_BETWEEN_VALUES})(?:(?:{_PLAIN_STRING}|{_PLAIN_NUMBER}){_BETWEEN_VALUES})*+"
)
_NEXT_AMBIGUOUS_VALUE = rf'\G({_PLAIN_SPAN})(?:"({_STRING_BODY})"|([-\d][-+.\deE]*+))'
_NEXT_STRING_VALUE = rf'\G((?:[^"]+|"{_STRING_BODY}"\s*+:)*+)"({_STRING_BODY}")'
# An unescaped quote followed by ~ is always an opening quote.
_MARKED_VALUE = r'(?<!\\)(?:"~([-\d][^"]*)"|(")~)'
_ESCAPE_OR_LITERAL = r"(?:\\uD...)++|\\u....|\\.|[^\\]+"
_VALUE_OR_BRACKET = rf'"{_STRING_BODY}"|[-+.\w]++|[{{}}\[\]]'

_IS_SCALAR = (
    "{0} IS NOT NULL AND NOT startswith({0}, '{{') AND NOT startswith({0}, '[')"
)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value. Returns false for null.

    Spark's parsers stop after the first value and ignore trailing content. A value that parses both as
    the only element of an array and as an object field can only be followed by whitespace.
    """
    is_single_element = json_array_length(concat(lit("["), text, lit("]"))) == 1
    parsed_wrapper = from_json(
        concat(lit('{"value":'), text, lit(',"end":true}')),
        "end boolean",
        _STRICT_JSON_OPTIONS,
    )
    return (is_single_element & parsed_wrapper["end"]).eqNullSafe(True)


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the first JSON token is ``bracket``. The regex decodes the whole text, so it is only a fallback."""
    has_leading_bracket = text.startswith("{") | text.startswith("[")
    return when(has_leading_bracket, text.startswith(bracket)).otherwise(
        text.rlike(rf"\A\s*\{bracket}")
    )


def mark_ambiguous_values(document: Column) -> Column:
    """Mark the values in a valid document that ``from_json`` would rewrite or make ambiguous.

    ``4.50`` becomes ``"~4.50"``, and a string starting with ``{``, ``[`` or ``~`` is prefixed with ``~``. Most
    documents have no such values, and checking for them costs less than half as much as the rewrite.
    """
    marked = regexp_replace(document, _NEXT_AMBIGUOUS_VALUE, '$1"~$2$3"')
    return when(document.rlike(rf"\A{_PLAIN_SPAN}\z"), document).otherwise(marked)


def tag_strings(document: Column) -> Column:
    """Prefix every string value in a valid document with ``~``. Keys are unchanged."""
    return regexp_replace(document, _NEXT_STRING_VALUE, '$1"~$2')


def read_paths(
    document: Column, values: Iterable[str] = (), arrays: Iterable[str] = ()
) -> Column:
    """Parse a JSON object once into a struct containing the given dotted paths.

    ``values`` are parsed as strings and ``arrays`` as arrays of strings. A path is null if it is
    missing or the data does not match the expected structure.
    """
    schema_tree: dict = {}
    for paths, data_type in ((values, "string"), (arrays, "array<string>")):
        for path in paths:
            *parents, name = path.split(".")
            node = schema_tree
            for parent in parents:
                node = node.setdefault(parent, {})
            node[name] = data_type
    return from_json(document, _struct_type(schema_tree))


def _struct_type(schema_tree: Mapping) -> str:
    fields = (
        f"`{name}`:{dtype if isinstance(dtype, str) else _struct_type(dtype)}"
        for name, dtype in schema_tree.items()
    )
    return f"struct<{','.join(fields)}>"


def first_scalar(*columns: str) -> Column:
    """Return the first string, number or boolean as text, from columns parsed after ``mark_ambiguous_values``."""
    return _first_member(columns, _IS_SCALAR)


def first_scalar_or_json(*columns: str) -> Column:
    """Like ``first_scalar``, but also accept objects and arrays, returned as compact JSON."""
    return coalesce(
        *(
            coalesce(first_scalar(column), to_compact_json(col(column)))
            for column in columns
        )
    )


def first_non_empty(*columns: str) -> Column:
    """Like ``first_scalar``, but treat empty strings as missing."""
    return _first_member(columns, _IS_SCALAR + " AND {0} != ''")


def _first_member(columns: Iterable[str], condition: str) -> Column:
    when_clauses = " ".join(
        f"WHEN {condition.format(column)} THEN {column}" for column in columns
    )
    # transform() evaluates the CASE once and keeps it out of generated code, which would grow too large to JIT-compile.
    return expr(
        f"transform(array(CASE {when_clauses} END), text -> if(startswith(text, '~'), substr(text, 2), text))[0]"
    )


def to_compact_json(nested: Column) -> Column:
    """Convert an object or array extracted after ``mark_ambiguous_values`` to compact JSON.

    Field order and number formatting are preserved, and only characters that JSON requires are escaped,
    so the output does not depend on how the payload was indented or escaped.
    """
    unmarked = when(
        nested.contains('"~'), regexp_replace(nested, _MARKED_VALUE, "$1$2")
    ).otherwise(nested)
    return normalize_escapes(unmarked)


def normalize_escapes(serialized: Column) -> Column:
    """Decode escaped surrogate pairs (such as emoji) and lowercase other Unicode escapes in Spark's JSON output."""

    def normalize_segment(segment: Column) -> Column:
        decoded = get_json_object(format_string('"%s"', segment), "$")
        return (
            when(segment.startswith("\\uD"), decoded)
            .when(segment.startswith("\\u"), lower(segment))
            .otherwise(segment)
        )

    segments = regexp_extract_all(serialized, lit(_ESCAPE_OR_LITERAL), 0)
    return when(
        serialized.contains("\\u"),
        array_join(transform(segments, normalize_segment), ""),
    ).otherwise(serialized)


def json_string(text: Column) -> Column:
    """Encode text as a JSON string, including the quotes."""
    return regexp_extract(to_json(array(text)), r"(?s)\A\[(.*)\]\z", 1)


def json_type(tagged: Column) -> Column:
    """Return the JSON type of a field from a tagged document. A missing field has type ``null``."""
    first_char = substring(tagged, 1, 1)
    return (
        when(tagged.isNull(), "null")
        .when(first_char == VALUE_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def string_value(tagged: Column) -> Column:
    """Return the value of a field from a tagged document, or null if it is not a string."""
    return when(tagged.startswith(VALUE_MARKER), substr(tagged, lit(2)))


def sort_json_keys(document: Column) -> Column:
    """Sort the keys of a valid document at every nesting level, keeping the last value of duplicate keys.

    Strings and numbers are preserved verbatim, whereas Spark's JSON and variant types would normalize them. Tokens
    are folded into a stack that holds the items accumulated for each open bracket, innermost first.
    """
    empty_frame = array(array().cast("array<string>"))

    def pop_frame(stack: Column) -> Column:
        return F.slice(stack, 2, size(stack))

    def append_item(stack: Column, item: Column) -> Column:
        return concat(array(array_append(stack[0], item)), pop_frame(stack))

    def consume_token(stack: Column, token: Column) -> Column:
        return (
            when(token.isin("{", "["), concat(empty_frame, stack))
            .when(
                token == "]",
                append_item(
                    pop_frame(stack), format_string("[%s]", array_join(stack[0], ","))
                ),
            )
            .when(
                token == "}",
                append_item(
                    pop_frame(stack), format_string("{%s}", _sorted_members(stack[0]))
                ),
            )
            .otherwise(append_item(stack, token))
        )

    return aggregate(
        regexp_extract_all(document, lit(_VALUE_OR_BRACKET), 0),
        empty_frame,
        consume_token,
    )[0][0]


def _sorted_members(items: Column) -> Column:
    """Serialize alternating keys and values as an object body without braces, sorted and deduplicated by key."""

    def build_member(key: Column, index: Column) -> Column:
        text = concat(key, lit(":"), items[index + 1]).alias("text")
        return when(
            index % 2 == 0,
            struct(get_json_object(key, "$").alias("name"), index.alias("place"), text),
        )

    def deduplicate_keys(members: Column) -> Column:
        return F.filter(
            members,
            lambda member, index: ~member["name"].eqNullSafe(
                get(members, index + 1)["name"]
            ),
        )

    sorted_members = sort_array(array_compact(transform(items, build_member)))
    return array_join(
        transform(array(sorted_members), deduplicate_keys)[0]["text"], ","
    )
