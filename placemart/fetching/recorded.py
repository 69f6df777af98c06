"""Replay recorded scraping service responses without API calls or polling delays.

Each request is matched to the latest recording for its exact URL. Each function adds ``answer`` and ``answered_at``,
or the ``error`` a live fetch would have produced. Each recording is validated once, however many requests match it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    lit,
    lower,
    struct,
    transform,
    when,
)

from placemart.fetching.service import FAILED_STATES, MAX_WAIT_SECONDS, READY_STATES
from placemart.functions.json_text import is_json
from placemart.functions.rules import first_failure
from placemart.functions.text import has_content, strip
from placemart.operators.envelopes import DEFAULT_ZONE
from placemart.operators.relational import (
    get_latest_records,
    skew_safe_join,
    prefilter_by_keys,
    with_column_evaluated_once,
)


def recorded_snapshots(
    replies: DataFrame, requests: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Add recorded responses and ``snapshot_id``, using the first terminal state before timeout; failures win ties."""

    def parse_terminal_state(poll: Column) -> Column:
        state = lower(strip(poll["status"]))
        seconds = poll["after_seconds"]
        finished_in_time = state.isin(*READY_STATES, *FAILED_STATES) & (
            seconds < max_wait_seconds
        )
        return when(
            finished_in_time,
            struct(seconds.alias("seconds"), state.isin(*READY_STATES).alias("ready")),
        )

    terminal_state = array_min(transform("polls", parse_terminal_state))
    error = first_failure(
        ("refused", _is_http_success("trigger_status")),
        ("no_snapshot_id", has_content("snapshot_id")),
        ("timed_out", terminal_state.isNotNull()),
        ("snapshot_failed", terminal_state["ready"]),
        ("download_failed", _is_http_success("download_status")),
        ("not_json", is_json(col("download_body"))),
        otherwise=None,
    )
    return _join_responses(requests, replies, error, "download_body")


def recorded_searches(
    replies: DataFrame, requests: DataFrame, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Join search requests to the responses recorded in the given zone."""
    error = first_failure(
        ("refused", _is_http_success("http_status")),
        ("not_json", is_json(col("body"))),
        otherwise=None,
    )
    zone_responses = replies.filter(col("zone_name") == zone).withColumn(
        "snapshot_id", lit(None).cast("string")
    )
    return _join_responses(requests, zone_responses, error, "body")


def _is_http_success(status_column: str) -> Column:
    return col(status_column).between(200, 299)


def _join_responses(
    requests: DataFrame, replies: DataFrame, error: Column, body_column: str
) -> DataFrame:
    latest_responses = get_latest_records(
        prefilter_by_keys(replies, requests, ["url"]),
        ["url"],
        ["recorded_at", "reply_id"],
    )
    validated_responses = with_column_evaluated_once(
        latest_responses, "error", error
    ).selectExpr(
        "url",
        "snapshot_id",
        f"if(error IS NULL, {body_column}, NULL) AS answer",
        "error",
        "recorded_at AS answered_at",
    )
    # A sort-merge join keeps requests for the same URL adjacent, so their duplicated responses compress well.
    joined = skew_safe_join(requests, validated_responses.hint("merge"), ["url"])
    return joined.withColumn(
        "error", expr("if(answered_at IS NULL, 'no_reply', error)")
    )
