"""Workflow quality gates for the migration audit, run tickets and release evidence.

Each gate writes its full report first, so the cause of a failure is always recorded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from placemart.operators import audit, evidence, tickets
from placemart.parameters import require_identifier, require_positive
from placemart.plans.refresh import refresh
from placemart.session import materialize
from placemart.sources.outputs import write_json
from placemart.sources.warehouse import Warehouse
from placemart.tables import get_mart


class QualityGateError(Exception):
    """Raised when an enforced quality check fails. ``report`` is the directory containing its report."""

    def __init__(self, message: str, report: str):
        super().__init__(f"{message}; see {report}")
        self.report = report


@dataclass(frozen=True)
class KeyAuditSpec:
    """Key audit settings. Key columns are matched by position; ``mart_keys`` defaults to ``legacy_keys``."""

    mart: str
    legacy_keys: Sequence[str]
    mart_keys: Sequence[str] | None = None
    sample_limit: int = 20
    fail_on_diff: bool = False

    def __post_init__(self):
        columns = get_mart(self.mart).columns
        require_positive(sample_limit=self.sample_limit)
        if not self.legacy_keys or len(self.legacy_keys) != len(self.keys):
            raise ValueError(
                "give at least one key column, and equally many for both sides"
            )
        for name in (*self.legacy_keys, *self.keys):
            require_identifier(name, "a key column")
        if len(set(self.keys) & set(columns)) != len(self.keys):
            raise ValueError(
                f"keys of {self.mart} must be distinct columns out of {', '.join(columns)}"
            )

    @property
    def keys(self) -> Sequence[str]:
        """The key column names in the mart."""
        return self.legacy_keys if self.mart_keys is None else self.mart_keys


def audit_mart(
    warehouse: Warehouse,
    legacy: DataFrame,
    spec: KeyAuditSpec,
    report_path: str,
    rebuild: bool = False,
) -> DataFrame:
    """Audit a stored mart against legacy rows, optionally rebuilding the marts first."""
    if rebuild:
        refresh(warehouse)
    return audit_rows(legacy, warehouse.read(get_mart(spec.mart)), spec, report_path)


def audit_rows(
    legacy: DataFrame, mart: DataFrame, spec: KeyAuditSpec, report_path: str
) -> DataFrame:
    """Compare the legacy and mart keys, then write and return a single-row report."""
    key_counts = audit.count_rows_per_key(legacy, mart, spec.legacy_keys, spec.keys)
    report = materialize(
        audit.build_key_report(key_counts, spec.keys, spec.sample_limit)
    )
    location = write_json(report, report_path)
    if spec.fail_on_diff and report.first().has_diff:
        raise QualityGateError(f"the legacy keys differ from {spec.mart}", location)
    return report


def check_tickets(requests: DataFrame, report_path: str) -> DataFrame:
    """Write and return a report of each ticket's command, parameters, validation result and errors."""
    report = materialize(tickets.with_errors(tickets.parse_tickets(requests)))
    write_json(report, report_path)
    return report


def check_release(
    records: DataFrame,
    repository_url: str,
    report_path: str,
    fail_on_errors: bool = False,
    fail_on_warnings: bool = False,
) -> DataFrame:
    """Write and return the validation result for each evidence record. ``fail_on_warnings`` implies ``fail_on_errors``."""
    report = materialize(evidence.check_evidence(records, repository_url))
    location = write_json(report, report_path)
    if fail_on_errors or fail_on_warnings:
        failed_count = report.filter(
            ~col("valid") | (lit(fail_on_warnings) & (size("warnings") > 0))
        ).count()
        if failed_count:
            raise QualityGateError(
                f"{failed_count} evidence records do not pass", location
            )
    return report
