"""Commands that prepare and send paid API requests."""

from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from placemart import workflows
from placemart.cli.common import CommandRegistry, log, open_warehouse, session
from placemart.fetching.calls import LANDED, CallLimits
from placemart.fetching.searches import fetch_searches
from placemart.fetching.service import HttpScrapeService
from placemart.fetching.snapshots import fetch_snapshots, build_snapshot_requests
from placemart.functions.rules import OK
from placemart.operators import request_items
from placemart.operators.envelopes import DEFAULT_ZONE
from placemart.operators.intake import create_run_per_list
from placemart.plans.gates import QualityGateError
from placemart.plans.intake import write_items
from placemart.plans.relevance import read_targets
from placemart.session import materialize
from placemart.sources.files import read_intake_folder
from placemart.sources.outputs import write_json
from placemart.tables import FACILITIES, REVIEWS

_ITEM_BUILDERS = {
    **dict.fromkeys(workflows.REVIEW_WORKFLOWS, request_items.review_items),
    workflows.FACILITY: request_items.facility_search_items,
    workflows.SERP_RELEVANCE: request_items.rank_search_items,
}


def register(commands: CommandRegistry) -> None:
    """Register the fetch commands."""
    items_parser = commands.add("items", _write_request_items)
    fetch_parser = commands.add_job("fetch", _run_fetch)
    search_parser = commands.add_job("search", _run_search)

    for command, types in (
        (items_parser, _ITEM_BUILDERS),
        (fetch_parser, (*workflows.REVIEW_WORKFLOWS, workflows.FACILITY)),
    ):
        command.add_argument("workflow_type", choices=types)
        command.add_argument("lists", help="a CSV list, or a folder of them")
        for string_option in ("--skip-column", "--search-query"):
            command.add_argument(string_option)
        for int_option in (
            "--start-row",
            "--row-limit",
            "--start-from-batch",
            "--rows-per-batch",
            "--days-back",
        ):
            command.add_argument(int_option, type=int)
    for command in (items_parser, fetch_parser, search_parser):
        command.add_argument(
            "--output", required=True, help="the folder for the reports"
        )
        command.add_argument(
            "--run-id",
            required=command is not items_parser,
            help="the same id resumes; a new one pays anew",
        )
    for command in (fetch_parser, search_parser):
        command.add_argument("--service-url", required=True)
        command.add_argument("--token-file", required=True, type=Path)
        command.add_argument(
            "--bucket",
            required=True,
            help="the gs:// URI that object names are recorded under",
        )
        command.add_argument(
            "--max-parallel", type=int, default=CallLimits.max_parallel
        )
        command.add_argument(
            "--calls-per-wave", type=int, default=CallLimits.calls_per_wave
        )
    fetch_parser.add_argument("--dataset-id", required=True)
    fetch_parser.add_argument("--records-per-request", type=int, default=50)
    fetch_parser.add_argument("--max-wait-minutes", type=int, default=90)
    search_parser.add_argument(
        "targets",
        help="the output of the command targets, or the items.json of the command items",
    )
    search_parser.add_argument("--zone", default=DEFAULT_ZONE)


def _write_request_items(options: Namespace) -> None:
    """Validate CSV lists and write their request items without sending them."""
    items = _ITEM_BUILDERS[options.workflow_type](*_load_validated_runs(options))
    position_column = (
        "index" if options.workflow_type == workflows.SERP_RELEVANCE else "row_no"
    )
    log.info(
        "%d items written", write_items(items, position_column, options.output).count()
    )


def _run_fetch(options: Namespace) -> None:
    """Validate CSV lists, fetch their reviews or facilities, and ingest the snapshots."""
    warehouse = open_warehouse(options)
    limits = CallLimits(options.max_parallel, options.calls_per_wave)
    service = _create_scrape_service(
        options, dict.fromkeys((REVIEWS, FACILITIES), options.dataset_id)
    )
    requests = build_snapshot_requests(
        *_load_validated_runs(options), options.records_per_request
    )
    outcomes = fetch_snapshots(
        warehouse,
        requests,
        service,
        options.bucket,
        limits,
        options.max_wait_minutes * 60,
    )
    _require_status(outcomes, LANDED, f"{options.output}/outcomes.json")


def _run_search(options: Namespace) -> None:
    """Fetch and ingest one search response per target."""
    warehouse = open_warehouse(options)
    limits = CallLimits(options.max_parallel, options.calls_per_wave)
    targets = read_targets(warehouse.spark, options.targets)
    service = _create_scrape_service(options, {})
    outcomes = fetch_searches(
        warehouse,
        targets,
        service,
        options.run_id,
        options.bucket,
        options.zone,
        limits,
    )
    _require_status(outcomes, LANDED, f"{options.output}/outcomes.json")


def _load_validated_runs(options: Namespace) -> tuple[DataFrame, DataFrame]:
    files = read_intake_folder(session(), options.lists)
    runs = create_run_per_list(files, options.run_id or "", vars(options))
    _require_status(
        request_items.check_runs(runs, files), OK, f"{options.output}/validation.json"
    )
    return runs, files


def _create_scrape_service(
    options: Namespace, dataset_ids: dict[str, str]
) -> HttpScrapeService:
    return HttpScrapeService(
        options.service_url, options.token_file.read_text().strip(), dataset_ids
    )


def _require_status(rows: DataFrame, status: str, report_path: str) -> None:
    rows = materialize(rows)
    location = write_json(rows, report_path)
    if mismatch_count := rows.filter(col("status") != status).count():
        raise QualityGateError(
            f"{mismatch_count} of {rows.count()} are not {status}", location
        )
