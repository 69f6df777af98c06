"""Validation of user-submitted job request tickets and release evidence."""

from pyspark.sql import DataFrame, SparkSession

from placemart.operators import tickets
from placemart.plans.gates import check_release, check_tickets
from placemart.queries import defaults
from placemart.session import new_scratch_path
from placemart.sources.inputs import read_input
from placemart.tables import JOB_REQUESTS, RELEASE_EVIDENCE


def parse_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ticket into its command and normalized parameters."""
    return tickets.with_normal_params(_read_parsed_tickets(spark, data_dir))


def check_request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each path in a ticket is a CSV file inside the allowed directories."""
    return tickets.path_checks(_read_parsed_tickets(spark, data_dir))


def validate_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the request table, and return each ticket's validation result with all its errors."""
    validation_results = check_tickets(
        read_input(spark, data_dir, JOB_REQUESTS), new_scratch_path(spark)
    )
    return validation_results.select("request_id", "workflow_type", "valid", "errors")


def resolve_export_destinations(
    spark: SparkSession, data_dir: str, bucket_uri: str = defaults.BUCKET_URI
) -> DataFrame:
    """Map each ticket's legacy output paths to export destinations in the object store."""
    return tickets.export_destinations(
        _read_parsed_tickets(spark, data_dir), bucket_uri
    )


def validate_release_evidence(
    spark: SparkSession, data_dir: str, repository_url: str = defaults.REPOSITORY_URL
) -> DataFrame:
    """Write and return the paths with validation errors or warnings in each evidence record."""
    return check_release(
        read_input(spark, data_dir, RELEASE_EVIDENCE),
        repository_url,
        new_scratch_path(spark),
    )


def _read_parsed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tickets.parse_tickets(read_input(spark, data_dir, JOB_REQUESTS))
