"""End-to-end CLI tests of the warehouse lifecycle: fetch, ingest, replay, compact, export and audit."""

import json

from placemart.cli import main
from placemart.sources.outputs import get_current_output_path
from placemart.sources.warehouse import Warehouse
from placemart.tables import FACT_RANKS, FACT_REVIEWS, RAW_REVIEWS
from tests.support import read_json_lines, collect_sorted_tuples, write_files


def test_marts_built_from_files_pass_audit_against_their_own_export(
    spark, tmp_path, capsys
):
    def run_cli(command: str) -> int:
        return main([*command.format(tmp_path).split(), "--root", str(tmp_path)])

    write_files(
        tmp_path,
        {
            "in/a.json": b'[{"id": "007", "url": "http://shop"}]',
            "old.csv": b"review_id\n7\n",
        },
    )
    assert (
        run_cli(
            "ingest {0}/in --run-id 1 --kind reviews --bucket gs://b --extracted-at 2026-04-01T00:00"
        )
        == 0
    )

    warehouse = Warehouse(spark, str(tmp_path))
    request = {
        "replay_id": 1,
        "raw_uri": warehouse.read(RAW_REVIEWS).first().raw_object_uri,
        "requested_at": "2026-05-01T00:00:00Z",
    }
    write_files(tmp_path, {"requests.json": json.dumps(request).encode()})
    assert run_cli("replay {0}/requests.json --report {0}/replayed") == 0
    assert warehouse.read(RAW_REVIEWS).count() == 2
    assert run_cli("compact reviews") == run_cli("restage --since 2026-05-01") == 0
    assert warehouse.read(RAW_REVIEWS).count() == 1

    assert run_cli("targets {0}/targets --as-of 2026-04-02") == 0
    assert read_json_lines(get_current_output_path(spark, f"{tmp_path}/targets")) == [
        {"index": 1, "facility_id": "http://shop", "url": "http://shop"}
    ]
    assert run_cli("export fact_reviews {0}/out.csv") == 0
    audit_command = (
        "audit fact_reviews %s --keys review_id --report {0}/audit --fail-on-diff"
    )
    assert run_cli(audit_command % "{0}/out.csv") == 0
    assert run_cli(audit_command % "{0}/old.csv") == 1
    assert run_cli("refresh --rank-limit 0") == 2

    main(
        [
            "sql",
            "SELECT concat('id ', review_id) FROM fact_reviews",
            "--root",
            str(tmp_path),
        ]
    )
    assert "id 007" in capsys.readouterr().out


def test_fetch_and_search_from_csv_with_file_backed_service(spark, tmp_path):
    def run_cli(command: str) -> int:
        return main(command.format(tmp_path).split())

    # The token and service responses are synthetic test data.
    contents = {
        "token": b"made-up-token\n",
        "shops.csv": b"id,web\nf,http://shop\n",
        "service/datasets/v3/trigger?dataset_id=d&format=json": b'{"snapshot_id": "s"}',
        "service/datasets/v3/progress/s": b'{"status": "ready"}',
        "service/datasets/v3/snapshot/s?format=json": b'[{"id": "r", "fid": "f"}]',
    }
    write_files(tmp_path, contents)
    service_args = "--run-id 1 --service-url file://{0}/service --token-file {0}/token --bucket gs://b --output {0} --root {0}"
    assert (
        run_cli(
            f"fetch reviews {{0}}/shops.csv --dataset-id d --start-row 2 {service_args}"
        )
        == 1
    )
    assert (
        read_json_lines(get_current_output_path(spark, f"{tmp_path}/validation.json"))[
            0
        ]["status"]
        == "empty_range"
    )
    assert run_cli(f"fetch reviews {{0}}/shops.csv --dataset-id d {service_args}") == 0

    assert run_cli("items serp_relevance {0}/shops.csv --output {0}") == 0
    assert run_cli(f"search {{0}}/items.json {service_args}") == 1
    write_files(tmp_path, {"service/request": b'{"reviews": [{"id": "r"}]}'})
    assert (
        run_cli(f"search {{0}}/items.json {service_args}")
        == run_cli("refresh --root {0}")
        == 0
    )
    for mart in (FACT_REVIEWS, FACT_RANKS):
        assert collect_sorted_tuples(
            Warehouse(spark, str(tmp_path)).read(mart), "facility_id", "review_id"
        ) == [("f", "r")]
