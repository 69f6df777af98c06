"""Build paid request items from intake lists, and validate runs before they incur costs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    expr,
    flatten,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from placemart import workflows
from placemart.functions.paths import form_encode, file_extension
from placemart.functions.rules import OK, nested_literal, first_failure, only_if_ok
from placemart.functions.text import SPACE, empty_to_null, strip
from placemart.functions.times import timestamp_literal
from placemart.operators.intake import (
    header_has,
    open_referenced_lists,
    record_cells,
    select_records,
    with_ranges,
)
from placemart.operators.relational import skew_safe_join
from placemart.session import materialize
from placemart.tables import FACILITIES, REVIEWS

# Accepted header aliases for each field, in order of precedence.
URL_NAMES = ("GoogleMap", "google_map_url", "google_map", "web", "url")
FID_NAMES = ("施設FID", "FID", "fid", "Facility FID", "facility_fid")
ADDRESS_NAMES = ("address", "住所", "prefecture", "都道府県")
REVIEW_FACILITY_ID_NAMES = ("facility_id", "place_id", "施設ID", "id", "gid", "施設GID")
SEARCH_FACILITY_ID_NAMES = ("facility_id", "place_id", "fid", "gid", "id")

# URL templates for the scraping service, and the regex for a map feature ID (FID).
REVIEWS_URL = "https://www.google.com/reviews?fid=%s&sort=qualityScore&hl=ja&brd_json=1"
SEARCH_URL = "https://www.google.com/maps/search/%s/?hl=ja&gl=jp&brd_json=1"
FID_CELL = rf"(?i)\A{SPACE}*0x[0-9a-f]+:0x[0-9a-f]+{SPACE}*\z"

DEFAULT_DAYS_BACK = 10
# A review list with no recognized column is still valid if a FID appears within this many leading records.
FID_SAMPLE_SIZE = 20


def review_items(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Build one review request per run and usable record. A plain ``reviews`` run accepts a FID in place of a URL."""
    records = _select_unskipped_records(
        runs,
        files,
        *workflows.REVIEW_WORKFLOWS,
        url=URL_NAMES,
        fid=FID_NAMES,
        facility_id=REVIEW_FACILITY_ID_NAMES,
    )
    items = records.select(
        "run_id",
        "row_no",
        *(value.alias(name) for name, value in _review_item_fields().items()),
    )
    return items.filter("url IS NOT NULL")


def facility_search_items(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Build one map search request per run and record from the record's address and the run's search query."""
    records = _select_unskipped_records(
        runs, files, workflows.FACILITY, address=ADDRESS_NAMES
    )
    return records.select("run_id", "row_no", _search_url().alias("url")).filter(
        "url IS NOT NULL"
    )


def rank_search_items(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Build one ranking request per run and record with a URL. ``index`` is the record's number in its source file."""
    records = _select_unskipped_records(
        runs,
        files,
        workflows.SERP_RELEVANCE,
        url=URL_NAMES,
        facility_id=SEARCH_FACILITY_ID_NAMES,
    )
    items = records.selectExpr(
        "run_id", "row_no AS index", "url", "coalesce(facility_id, url) AS facility_id"
    )
    return items.filter("url IS NOT NULL")


def prevalidate_and_build_items(
    runs: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the review and facility runs with a preliminary ``status``, and the request items of the valid runs.

    Each item has ``run_id``, ``row_no``, ``dataset_kind`` and an ``item`` struct containing the request fields.
    """
    intake_lists = open_referenced_lists(runs, files)
    prevalidated_runs = _prevalidate_runs(runs, intake_lists)
    header_aliases = {
        "url": URL_NAMES,
        "fid": FID_NAMES,
        "facility_id": REVIEW_FACILITY_ID_NAMES,
        "address": ADDRESS_NAMES,
    }
    records = select_records(
        prevalidated_runs.filter(col("status") == OK), intake_lists, **header_aliases
    ).filter("NOT skipped")
    is_search = col("workflow_type") == workflows.FACILITY
    fields = {
        name: when(~is_search, value) for name, value in _review_item_fields().items()
    }
    fields["url"] = fields["url"].otherwise(_search_url())
    item = struct(*(value.alias(name) for name, value in fields.items()))
    dataset_kind = when(is_search, FACILITIES).otherwise(REVIEWS)
    items = records.select(
        "run_id", "row_no", dataset_kind.alias("dataset_kind"), item.alias("item")
    )
    return prevalidated_runs, items.filter("item.url IS NOT NULL")


def finalize_run_status(prevalidated_runs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the final ``status`` of each run from ``prevalidate_and_build_items``, with a summary for ``ok`` runs."""
    item_counts = items.groupBy("run_id").agg(count("*").alias("item_count"))
    is_ok = col("status") == OK
    status = when(is_ok, first_failure(("no_items", col("item_count") > 0))).otherwise(
        col("status")
    )
    validated_runs = prevalidated_runs.join(item_counts, "run_id", "left").withColumn(
        "status", status
    )
    summary_columns = ("total_rows", "selected_rows", "item_count", "present_columns")
    return validated_runs.selectExpr(
        "run_id", "status", *map(only_if_ok, summary_columns)
    )


def check_runs(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Validate each review or facility run against its intake list before any paid requests are sent."""
    return finalize_run_status(*prevalidate_and_build_items(runs, files))


def compute_crawl_coverage(
    items: DataFrame, reviews: DataFrame, stale_before: datetime
) -> DataFrame:
    """Count each run's review requests for unknown, stale and fresh facilities, and its duplicate URLs."""
    freshness = reviews.groupBy("facility_id").agg(
        (F.max("extracted_at") >= timestamp_literal(stale_before)).alias("is_fresh")
    )
    return (
        skew_safe_join(items, freshness, ["facility_id"])
        .groupBy("run_id")
        .agg(
            expr("count(*) AS item_count"),
            expr("count(*) - count(DISTINCT url) AS repeated_url_count"),
            expr("count_if(facility_id IS NULL) AS no_id_count"),
            expr(
                "count_if(facility_id IS NOT NULL AND is_fresh IS NULL) AS unseen_count"
            ),
            expr("count_if(NOT is_fresh) AS stale_count"),
            expr("count_if(is_fresh) AS fresh_count"),
        )
    )


def _prevalidate_runs(runs: DataFrame, intake_lists: DataFrame) -> DataFrame:
    """Return each review or facility run with its row range and a preliminary ``status`` from its parameters and header."""
    workflow = col("workflow_type")
    skip_column = col("skip_column")
    is_search = workflow == workflows.FACILITY
    accepts_fids = workflow == workflows.REVIEWS
    sample_cells = flatten(
        transform(F.slice("records", 1, FID_SAMPLE_SIZE), record_cells)
    )
    extract_runs = runs.filter(workflow != workflows.SERP_RELEVANCE)
    runs_with_ranges = with_ranges(
        extract_runs, intake_lists, shows_fid=exists(sample_cells, _is_fid)
    )
    expected_columns = (
        when(is_search, nested_literal(ADDRESS_NAMES))
        .when(accepts_fids, nested_literal(URL_NAMES + FID_NAMES))
        .otherwise(nested_literal(URL_NAMES))
    )
    status = first_failure(
        ("bad_range", col("valid_range")),
        ("no_file", col("total_rows").isNotNull()),
        ("not_csv", file_extension("csv_path") == ".csv"),
        ("no_header", col("header").isNotNull()),
        ("bad_type", workflow.isin(workflows.FACILITY, *workflows.REVIEW_WORKFLOWS)),
        ("no_skip_column", is_search | (skip_column == "") | header_has(skip_column)),
        (
            "no_needed_column",
            (size("present_columns") > 0) | (accepts_fids & col("shows_fid")),
        ),
        ("empty_range", col("selected_rows") > 0),
    )
    return materialize(
        runs_with_ranges.withColumn(
            "present_columns", F.filter(expected_columns, header_has)
        ).withColumn("status", status)
    )


def _select_unskipped_records(
    runs: DataFrame,
    files: DataFrame,
    *workflow_types: str,
    **header_aliases: tuple[str, ...],
) -> DataFrame:
    selected_runs = runs.filter(col("workflow_type").isin(*workflow_types))
    intake_lists = open_referenced_lists(selected_runs, files)
    return select_records(
        with_ranges(selected_runs, intake_lists), intake_lists, **header_aliases
    ).filter("NOT skipped")


def _review_item_fields() -> dict[str, Column]:
    days_limit = coalesce("days_back", lit(DEFAULT_DAYS_BACK))
    return {
        "url": _review_url(),
        "days_limit": days_limit,
        "facility_id": col("facility_id"),
        "fid": _fid(),
    }


def _is_fid(cell: Column) -> Column:
    return cell.rlike(FID_CELL)


def _fid() -> Column:
    """Return the FID from a recognized column, falling back to the first cell that matches the FID pattern."""
    return coalesce("fid", strip(get(F.filter("cells", _is_fid), 0)))


def _review_url() -> Column:
    return coalesce(
        "url",
        when(
            col("workflow_type") == workflows.REVIEWS,
            _format_template(REVIEWS_URL, _fid()),
        ),
    )


def _search_url() -> Column:
    return _format_template(
        SEARCH_URL,
        form_encode(empty_to_null(strip(concat_ws(" ", "address", "search_query")))),
    )


def _format_template(template: str, value: Column) -> Column:
    """Substitute ``value`` for the template's ``%s`` placeholder. Returns null if ``value`` is null."""
    prefix, suffix = template.split("%s")
    return concat(lit(prefix), value, lit(suffix))
