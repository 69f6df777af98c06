"""Validate submitted release evidence against the release checklist."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_size,
    array_sort,
    col,
    concat,
    json_object_keys,
    when,
)

from placemart.functions.json_text import (
    VALUE_MARKER,
    is_json,
    starts_with_bracket,
    read_paths,
    tag_strings,
)
from placemart.functions.rules import nested_literal
from placemart.functions.text import NOT_SPACE, SPACE
from placemart.operators.relational import with_column_evaluated_once
from placemart.tables import MARTS
from placemart.workflows import COMMANDS

# Patterns that must match the entire tagged value. Tagged strings are prefixed with "~".
RUN_ID = rf"~{SPACE}*\p{{Nd}}+{SPACE}*"
STORE_URI = "~gs://.*"
NON_BLANK = f"~{SPACE}*{NOT_SPACE}.*"
TRUE = "true"

# The release checklist: required sections, the pattern for each field, and values that must match exactly.
SECTIONS = ("preflight", "issueops", "extract", "load_transform", "compatibility_audit")
CHECKLIST = {
    "preflight.run_id": RUN_ID,
    "extract.run_id": RUN_ID,
    "extract.raw_payload_gcs_uri": STORE_URI,
    "extract.raw_manifest_gcs_uri": STORE_URI,
    "load_transform.run_id": RUN_ID,
    "load_transform.raw_load_job_id": NON_BLANK,
    "compatibility_audit.run_id": RUN_ID,
    "compatibility_audit.run_transform": TRUE,
    "compatibility_audit.fail_on_diff": TRUE,
}
EXPECTED_VALUES = {
    "preflight.dry_run_artifact": "work-bigquery-dry-run.json",
    "issueops.approved_comment": "/承認",
    "compatibility_audit.artifact": "compatibility-audit.json",
}
REPOSITORY_LINKS = {
    "preflight.summary_url": "/actions/runs/",
    "issueops.issue_url": "/issues/",
}
EXPORT_CHECKLIST = {"run_id": RUN_ID, "gcs_uri": STORE_URI}
TESTED_COMMANDS = "issueops.commands"
# Left blank when the transforms ran as part of the load, so a blank value is a warning rather than an error.
TRANSFORM_RUN = "load_transform.transform_run_id"


def check_evidence(records: DataFrame, repository_url: str) -> DataFrame:
    """Validate each record, listing invalid JSON paths in ``errors`` and paths that need review in ``warnings``."""
    patterns = {
        **CHECKLIST,
        **{
            path: VALUE_MARKER + re.escape(text)
            for path, text in EXPECTED_VALUES.items()
        },
        **{
            path: rf"~(?={re.escape(repository_url)}).*{page}\p{{Nd}}+"
            for path, page in REPOSITORY_LINKS.items()
        },
    }
    export_paths = [
        f"exports.{mart}.{name}" for mart in MARTS for name in EXPORT_CHECKLIST
    ]
    parsed = _open(records, [*patterns, *export_paths, TRANSFORM_RUN, "exceptions"])

    error_rules = {path: ~_matches(path, pattern) for path, pattern in patterns.items()}
    for mart in MARTS:
        has_export = array_contains("export_names", mart)
        error_rules[f"exports.{mart}"] = ~has_export
        for name, pattern in EXPORT_CHECKLIST.items():
            error_rules[f"exports.{mart}.{name}"] = has_export & ~_matches(
                f"exports.{mart}.{name}", pattern
            )
    untested = array_except(
        nested_literal([VALUE_MARKER + command for command in COMMANDS]),
        col(f"members.{TESTED_COMMANDS}"),
    )
    exceptions = col("members.exceptions")
    has_transform_run = _matches(TRANSFORM_RUN, NON_BLANK)
    error_rules |= {
        "exports": col("export_names").isNull(),
        "exceptions": ~exceptions.startswith("["),
        TESTED_COMMANDS: ~array_size(untested).eqNullSafe(0),
        TRANSFORM_RUN: has_transform_run & ~_matches(TRANSFORM_RUN, RUN_ID),
    }
    warning_rules = {
        TRANSFORM_RUN: ~has_transform_run,
        "exceptions": exceptions.startswith("[") & (exceptions != "[]"),
    }

    is_object = col("document").isNotNull()
    errors = concat(
        array_except(nested_literal(SECTIONS), json_object_keys("document")),
        _collect_matching_paths(error_rules),
    )
    results = parsed.select(
        "evidence_id",
        when(is_object, array_sort(errors))
        .otherwise(nested_literal(["$"]))
        .alias("errors"),
        when(is_object, array_sort(_collect_matching_paths(warning_rules)))
        .otherwise(nested_literal([]))
        .alias("warnings"),
    )
    return results.selectExpr(
        "evidence_id", "size(errors) = 0 AS valid", "errors", "warnings"
    )


def _open(records: DataFrame, paths: list[str]) -> DataFrame:
    """Parse the evidence JSON into a tagged ``document`` (null for non-objects), ``members`` and ``export_names``."""
    text = col("evidence_json")
    document = col("document")
    tagged = records.withColumn(
        "document",
        when(starts_with_bracket(text, "{") & is_json(text), tag_strings(text)),
    )
    parsed = with_column_evaluated_once(
        tagged, "members", read_paths(document, paths, arrays=[TESTED_COMMANDS])
    )
    return parsed.withColumn(
        "export_names", json_object_keys(read_paths(document, ["exports"])["exports"])
    )


def _matches(path: str, pattern: str) -> Column:
    return col(f"members.{path}").rlike(rf"(?s)\A{pattern}\z").eqNullSafe(True)


def _collect_matching_paths(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, path) for path, condition in conditions.items()))
    )
