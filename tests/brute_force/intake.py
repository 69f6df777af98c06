"""Reference implementation of intake CSV parsing, row selection, request items and run validation."""

import csv
import io
import re
from urllib.parse import quote_plus

from placemart.operators import request_items as names
from tests.brute_force.values import (
    file_extension,
    first_non_empty,
    group_rows,
    strip_bom,
    strip,
    resolve_status,
)

REVIEW_TYPES = ("reviews", "reviews_sequential", "reviews_recent_relevance")


def lists(files):
    parsed_files = {}
    for file in files:
        header, *records = list(
            csv.reader(io.StringIO(strip_bom(file["csv_text"]), newline=""))
        ) or [[]]
        parsed_files[file["csv_path"]] = header, [
            (cells + [""] * len(header))[: len(header)]
            for cells in records
            if cells and header
        ]
    return parsed_files


def parse_records(files):
    for path, (header, rows) in lists(files).items():
        for row_no, cells in enumerate(rows, 1):
            yield {"csv_path": path, "row_no": row_no, "header": header, "cells": cells}


def _row_range(run):
    batch = run["start_from_batch"]
    batch_size = run["rows_per_batch"] or 0
    limit = run["row_limit"]
    start = (
        (batch - 1) * batch_size + 1
        if batch is not None
        else 1 if run["start_row"] is None else run["start_row"]
    )
    if (
        start < 1
        or (limit is not None and limit < 1)
        or (batch is not None and batch_size < 1)
    ):
        return None
    return range(start, start + (limit or 10**9))


def _first_candidate_value(record, candidates):
    columns = list(zip(record["header"], record["cells"]))
    matches = [
        [cell for name, cell in columns if normalize(name) == normalize(candidate)][-1:]
        for candidate in candidates
        for normalize in (str, str.lower)
    ]
    return strip(first_non_empty(sum(matches, [])) or "") or None


def _find_fid(cells):
    return first_non_empty(
        cell
        for cell in map(strip, cells)
        if re.fullmatch("(?i)0x[0-9a-f]+:0x[0-9a-f]+", cell)
    )


def select_records(runs, files):
    records_by_path = group_rows(parse_records(files), "csv_path")
    for run in runs:
        skip_column = "web" if run["skip_column"] is None else run["skip_column"]
        for record in records_by_path[(run["csv_path"],)]:
            if record["row_no"] in (_row_range(run) or ()):
                yield run | record | {
                    "skipped": skip_column != ""
                    and _first_candidate_value(record, [skip_column]) is None
                }


def _build_item(row):
    url = _first_candidate_value(row, names.URL_NAMES)
    if row["workflow_type"] == "facility":
        query = strip(
            f"{_first_candidate_value(row, names.ADDRESS_NAMES) or ''} {row['search_query'] or ''}"
        )
        return {"url": query and names.SEARCH_URL % quote_plus(query)}
    if row["workflow_type"] == "serp_relevance":
        return {
            "index": row["row_no"],
            "url": url,
            "facility_id": _first_candidate_value(row, names.SEARCH_FACILITY_ID_NAMES)
            or url,
        }
    fid = _first_candidate_value(row, names.FID_NAMES) or _find_fid(row["cells"])
    return {
        "url": url
        or (row["workflow_type"] == "reviews" and fid and names.REVIEWS_URL % fid),
        "days_limit": 10 if row["days_back"] is None else row["days_back"],
        "facility_id": _first_candidate_value(row, names.REVIEW_FACILITY_ID_NAMES),
        "fid": fid,
    }


def items(runs, files, workflow_types):
    rows = (
        row | _build_item(row)
        for row in select_records(runs, files)
        if row["workflow_type"] in workflow_types and not row["skipped"]
    )
    return [row for row in rows if row["url"]]


def validate_runs(runs, files):
    parsed_files = lists(files)
    records_by_run = group_rows(select_records(runs, files), "run_id")
    items_by_run = group_rows(items(runs, files, (*REVIEW_TYPES, "facility")), "run_id")
    for run in runs:
        workflow = run["workflow_type"]
        key = (run["run_id"],)
        header, rows = parsed_files.get(run["csv_path"], ([], []))
        lowercase_header = [name.lower() for name in header]
        candidate_columns = {
            "facility": names.ADDRESS_NAMES,
            "reviews": names.URL_NAMES + names.FID_NAMES,
        }.get(workflow, names.URL_NAMES)
        present_columns = [
            name for name in candidate_columns if name.lower() in lowercase_header
        ]
        skip_column = (
            "web" if run["skip_column"] is None else run["skip_column"].lower()
        )
        status = resolve_status(
            bad_range=_row_range(run) is None,
            no_file=run["csv_path"] not in parsed_files,
            not_csv=file_extension(run["csv_path"]) != ".csv",
            no_header=not header,
            bad_type=workflow not in (*REVIEW_TYPES, "facility"),
            no_skip_column=workflow != "facility"
            and skip_column not in ("", *lowercase_header),
            no_needed_column=not present_columns
            and not (workflow == "reviews" and any(map(_find_fid, rows[:20]))),
            empty_range=not records_by_run[key],
            no_items=not items_by_run[key],
        )
        stats = {
            "total_rows": len(rows),
            "selected_rows": len(records_by_run[key]),
            "item_count": len(items_by_run[key]),
            "present_columns": present_columns,
        }
        if workflow != "serp_relevance":
            yield {"run_id": run["run_id"], "status": status} | (
                stats if status == "ok" else {}
            )
