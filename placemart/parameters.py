"""Validate job parameters before any work starts."""

import re

from placemart.functions.paths import STORE_SCHEME

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def require_identifier(name: str, description: str) -> None:
    """Raise ``ValueError`` unless ``name`` is a plain identifier, so it cannot be interpreted as a path or SQL."""
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"{description} must be a plain identifier, got {name!r}")


def require_positive(**values: int | None) -> None:
    """Raise ``ValueError`` if any value is below 1. ``None`` marks an unset option and is allowed."""
    for name, value in values.items():
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


def require_bucket(uri: str) -> None:
    """Raise ``ValueError`` for an invalid bucket URI, since its manifests could not be loaded or replayed later."""
    if not re.match(f"{STORE_SCHEME}[^/]", uri):
        raise ValueError(f"a bucket must be given as {STORE_SCHEME}NAME, got {uri!r}")
