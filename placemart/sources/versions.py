"""Versioned directories with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed job loses the
table. Instead, each write goes to its own directory and is committed by a numbered metadata file that lists
the current directories. Readers see either the old snapshot or the new one, and nothing is ever deleted.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from placemart.sources.filesystem import Folder

_WRITE_PREFIX = "write="


@dataclass(frozen=True)
class Version:
    """Snapshot metadata for a table or report. Version 0 means it does not exist yet.

    ``changes`` lists change directories, oldest first, whose rows supersede earlier rows with the same key.
    """

    number: int = 0
    schema: str = ""
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    attached: list[str] = field(default_factory=list)
    shards: int | None = None
    in_catalog: bool = False
    last_batches: dict[str, int] = field(default_factory=dict)

    @property
    def has_files(self) -> bool:
        """Whether this version references any data files."""
        return bool(self.folders or self.changes or self.attached)


class VersionedFolder:
    """The root directory of a table or report. Uses optimistic concurrency: one commit per base version succeeds."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)
        self._versions = Folder(spark, f"{self.path}/_versions")
        version_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        self._last_seen = self._load(version_files[-1]) if version_files else Version()

    def current(self) -> Version:
        """Return the latest version committed by any writer."""
        version = self._last_seen
        while self._versions.has(
            next_version_file := _version_file_name(version.number + 1)
        ):
            version = self._last_seen = self._load(next_version_file)
        return version

    def publish(self, base: Version, **changes) -> None:
        """Commit ``base`` with the given field updates as a new version. Raises ``FileExistsError`` if it is stale."""
        version = replace(base, number=base.number + 1, **changes)
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._last_seen = version

    def writes(self) -> list[str]:
        """List the directories of all writes: current, superseded and failed."""
        return [name for name in self._folder.names() if name.startswith(_WRITE_PREFIX)]

    def _load(self, file_name: str) -> Version:
        return Version(**json.loads(self._versions.read_text(file_name)))


def new_write_name(base: Version) -> str:
    """Return a unique directory name for the write after ``base``, so retries never collide with failed attempts."""
    return f"{_WRITE_PREFIX}v{base.number + 1}-{uuid.uuid4().hex[:12]}"


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"
