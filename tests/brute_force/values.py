"""Strict JSON and text helpers."""

import hashlib
import json
from collections import defaultdict
from dataclasses import dataclass

import regex

INVALID_JSON = object()


@dataclass(frozen=True)
class NumberLiteral:
    written: str


def _reject_constant(constant: str):
    raise ValueError(constant)


def parse_json(text, as_written=True):
    number_hooks = (
        {"parse_int": NumberLiteral, "parse_float": NumberLiteral} if as_written else {}
    )
    try:
        return json.loads(text, parse_constant=_reject_constant, **number_hooks)
    except (TypeError, ValueError):
        return INVALID_JSON


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(key)}:{compact(member)}" for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.written
        if isinstance(value, NumberLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def get_at_path(value, path: str):
    for key in filter(None, path.split(".")):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_scalar_texts(value, paths: str) -> list[str]:
    """Return the scalar values at the given space-separated paths as strings."""
    members = (get_at_path(value, path) for path in paths.split())
    return [
        member if isinstance(member, str) else compact(member)
        for member in members
        if isinstance(member, str | NumberLiteral | bool)
    ]


def first(values):
    return next((value for value in values if value is not None), None)


def first_non_empty(values):
    return next(filter(None, values), None)


def strip(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def strip_bom(text: str | None) -> str | None:
    return text and text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")


def decode_utf8(content: bytes) -> str | None:
    try:
        return strip_bom(content.decode())
    except UnicodeDecodeError:
        return None


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def file_extension(path: str) -> str:
    filename = path.rpartition("/")[2]
    return filename[filename.rfind(".") :].lower() if filename.rfind(".") > 0 else ""


def only(row: dict, columns: str) -> dict:
    return {column: row.get(column) for column in columns.split()}


def group_rows(rows, key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(only(row, key_columns).values())].append(row)
    return groups


def resolve_status(**error_conditions) -> str:
    return next((status for status, failed in error_conditions.items() if failed), "ok")
