"""Warehouse outputs: sharded CSV exports and JSON reports.

Export shards are plain files at the requested path. Files from previous runs are never deleted, so a destination
that already contains an export is rejected. A report destination is a versioned directory that can be written
repeatedly; use ``get_current_output_path`` to locate its current files.
"""

import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from placemart.sources.filesystem import Folder
from placemart.sources.versions import VersionedFolder, new_write_name
from placemart.tables import get_mart

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Quotes are escaped by doubling. With the default charToEscapeQuoteEscaping (NUL), NUL characters would be lost.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    **_TIMESTAMP_OPTIONS,
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default the reader also parses quoted empty strings as null. With a nullValue sentinel that never occurs in
# the data, only unquoted empty fields are null.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}


def export_csv(df: DataFrame, mart_name: str, destination: str) -> str:
    """Export mart rows as CSV shards, each with a header, and return a glob pattern that matches them.

    For ``reviews-*.csv``, the shard number replaces the wildcard; for ``reviews.csv``, shards go in a directory of
    that name. Shards are staged and renamed once all are written, so a failure before then leaves no partial output.
    """
    writer = df.selectExpr(*get_mart(mart_name).columns).write.options(
        **_CSV_WRITE_OPTIONS
    )
    validate_export_destination(df.sparkSession, destination)
    parent, pattern = _shard_pattern(destination)
    folder = Folder(df.sparkSession, parent)
    with folder.draft_folder() as temp_dir:
        writer.csv(f"{parent}/{temp_dir}")
        shards = [
            name
            for name in Folder(df.sparkSession, f"{parent}/{temp_dir}").names()
            if name.startswith("part-")
        ]
        for index, shard in enumerate(shards):
            folder.adopt(f"{temp_dir}/{shard}", pattern.replace("*", f"{index:012d}"))
    return f"{parent}/{pattern}"


def validate_export_destination(spark: SparkSession, destination: str) -> None:
    """Refuse a destination that is no CSV path, or whose readers would see an earlier export beside a new one."""
    if not destination.lower().endswith(".csv"):
        raise ValueError(f"an export destination must end in .csv, got {destination!r}")
    parent, pattern = _shard_pattern(destination)
    shard_regex = re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)
    if any(map(shard_regex.fullmatch, Folder(spark, parent).names())):
        raise FileExistsError(
            f"{destination} holds an earlier export; remove that or choose another destination"
        )


def read_csv_export(spark: SparkSession, mart_name: str, destination: str) -> DataFrame:
    """Read all shards of an export with the mart's schema. The read fails if a shard's header does not match."""
    reader = spark.read.schema(get_mart(mart_name).schema).options(
        **CSV_READ_OPTIONS, lineSep="\n", enforceSchema=False
    )
    parent, pattern = (
        re.sub(r"[?\[\]{}\\]", r"\\\g<0>", part) for part in _shard_pattern(destination)
    )
    return reader.csv(parent.replace("*", r"\*") + f"/{pattern}")


def write_json(df: DataFrame, destination: str) -> str:
    """Write JSON Lines, omitting null fields, and return the output directory."""
    writer = df.write.format("json").options(
        **_TIMESTAMP_OPTIONS, ignoreNullFields=True
    )
    return _publish(df.sparkSession, writer, destination)


def write_json_lines(json_df: DataFrame, destination: str) -> str:
    """Write a single column of compact JSON documents, one per line, and return the output directory."""
    return _publish(json_df.sparkSession, json_df.write.format("text"), destination)


def get_current_output_path(spark: SparkSession, destination: str) -> str:
    """Return the directory that contains the current version of a report."""
    report_dir = VersionedFolder(spark, destination)
    folders = report_dir.current().folders
    if not folders:
        raise FileNotFoundError(f"nothing was written to {destination}")
    return f"{report_dir.path}/{folders[0]}"


def list_superseded_outputs(spark: SparkSession, destination: str) -> list[str]:
    """List directories from superseded and failed writes. A retention job may delete them while no writer is active."""
    report_dir = VersionedFolder(spark, destination)
    current_folders = report_dir.current().folders
    return [
        f"{report_dir.path}/{name}"
        for name in report_dir.writes()
        if name not in current_folders
    ]


def _shard_pattern(destination: str) -> tuple[str, str]:
    """Return the directory and file name glob for an export's shards."""
    parent, _, name = destination.rpartition("/")
    return (parent or ".", name) if "*" in name else (destination, "part-*.csv")


def _publish(spark: SparkSession, writer: DataFrameWriter, destination: str) -> str:
    report_dir = VersionedFolder(spark, destination)
    base = report_dir.current()
    write_name = new_write_name(base)
    writer.save(f"{report_dir.path}/{write_name}")
    report_dir.publish(base, folders=[write_name])
    return f"{report_dir.path}/{write_name}"
