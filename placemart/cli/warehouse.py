"""Commands that load, maintain and query a warehouse."""

from argparse import Namespace
from datetime import UTC, date, datetime

from placemart.cli.common import CommandRegistry, log, open_warehouse, session
from placemart.plans import gates, incremental, ingest, refresh, relevance, upkeep
from placemart.sources import files
from placemart.sources.outputs import export_csv
from placemart.tables import LANDED_OBJECTS, MARTS, RAW_TABLES, REPLAY_REQUESTS


def register(commands: CommandRegistry) -> None:
    """Register the warehouse commands."""
    attach_parser = commands.add_job("attach", _attach)
    attach_parser.add_argument("kind", choices=RAW_TABLES)
    attach_parser.add_argument("path")

    ingest_parser = commands.add_job("ingest", _ingest)
    ingest_parser.add_argument("folder")
    ingest_parser.add_argument("--run-id", required=True)
    ingest_parser.add_argument("--kind", required=True, choices=RAW_TABLES)
    ingest_parser.add_argument(
        "--bucket",
        required=True,
        help="the gs:// URI that object names are recorded under",
    )
    ingest_parser.add_argument(
        "--extracted-at",
        type=datetime.fromisoformat,
        help="default: each file's modification time",
    )
    ingest_parser.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="default: now; give it to make retries safe",
    )
    ingest_parser.add_argument("--no-rebuild", dest="rebuild", action="store_false")

    commands.add_job("load", _load).add_argument("folder")

    replay_parser = commands.add_job("replay", _replay)
    replay_parser.add_argument("requests")
    replay_parser.add_argument("--report", required=True)
    replay_parser.add_argument(
        "--store",
        help="a bucket of plain objects; default: the objects landed in the warehouse",
    )
    replay_parser.add_argument("--rebuild", action="store_true")

    refresh_parser = commands.add_job("refresh", _refresh)
    refresh_parser.add_argument("--step", choices=refresh.STEPS)
    refresh_parser.add_argument("--rank-limit", type=int)

    commands.add_job("dry-run", _dry_run)
    commands.add_job("restage", _restage).add_argument(
        "--since", required=True, type=datetime.fromisoformat
    )
    commands.add_job("compact", _compact).add_argument("kind", choices=RAW_TABLES)

    relevance_parser = commands.add_job("relevance", _run_relevance)
    relevance_parser.add_argument("--rank-limit", type=int, default=10)
    for command in (commands.add_job("targets", _write_targets), relevance_parser):
        command.add_argument("output")
        command.add_argument(
            "--as-of", type=date.fromisoformat, default=datetime.now(UTC).date()
        )
        command.add_argument("--days-back", type=int, default=30)
        command.add_argument("--row-limit", type=int)

    commands.add_job("sql", _run_sql).add_argument("statement")

    export_parser = commands.add_job("export", _export)
    export_parser.add_argument("mart", choices=MARTS)
    export_parser.add_argument("destination")

    audit_parser = commands.add_job("audit", _audit)
    audit_parser.add_argument("mart", choices=MARTS)
    audit_parser.add_argument("legacy_csv")
    audit_parser.add_argument("--keys", required=True, nargs="+")
    audit_parser.add_argument("--mart-keys", nargs="+")
    audit_parser.add_argument("--report", required=True)
    audit_parser.add_argument("--sample-limit", type=int, default=20)
    audit_parser.add_argument("--rebuild", action="store_true")
    audit_parser.add_argument("--fail-on-diff", action="store_true")


def _attach(options: Namespace) -> None:
    """Attach existing Parquet data to a raw table without copying it."""
    open_warehouse(options).attach(RAW_TABLES[options.kind], options.path)


def _ingest(options: Namespace) -> None:
    """Validate, land and load a folder of extractor files, and rebuild the marts."""
    source_files = files.read_extract_folder(
        session(), options.folder, options.run_id, options.kind, options.extracted_at
    )
    landed = ingest.ingest_files(
        open_warehouse(options),
        source_files,
        options.bucket,
        options.loaded_at,
        options.rebuild,
    )
    log.info("%d files landed", landed.count())


def _load(options: Namespace) -> None:
    """Append a folder of payloads and sidecar manifests to the raw tables."""
    loaded = ingest.load_objects(
        open_warehouse(options), files.read_object_folder(session(), options.folder)
    )
    log.info("%d raw rows appended", loaded.count())


def _replay(options: Namespace) -> None:
    """Reload the stored objects specified in a JSON Lines request file."""
    spark = session()
    warehouse = open_warehouse(options)
    requests = spark.read.schema(REPLAY_REQUESTS.schema).json(
        options.requests, mode="FAILFAST"
    )
    objects = (
        files.read_object_folder(spark, options.store)
        if options.store
        else warehouse.read(LANDED_OBJECTS)
    )
    outcomes = ingest.replay_objects(
        warehouse, requests, objects, options.report, options.rebuild
    )
    outcomes.groupBy("status").count().show()


def _refresh(options: Namespace) -> None:
    """Rebuild staging and marts from the raw tables."""
    refresh.refresh(open_warehouse(options), options.step, options.rank_limit)


def _dry_run(options: Namespace) -> None:
    """Validate the query plan of each rebuild step and print its estimated input size."""
    for step, size_bytes in refresh.dry_run(open_warehouse(options)).items():
        print(f"{step:32} {size_bytes:,} bytes")


def _restage(options: Namespace) -> None:
    """Restage the dates with reviews loaded since a given timestamp."""
    incremental.restage_days(open_warehouse(options), options.since).filter(
        "rewritten"
    ).orderBy("extracted_date").show()


def _compact(options: Namespace) -> None:
    """Rewrite a raw table to remove duplicate loads."""
    upkeep.compact_raw(open_warehouse(options), RAW_TABLES[options.kind])


def _write_targets(options: Namespace) -> None:
    """Write the targets for the next search run."""
    relevance.plan_searches(
        open_warehouse(options),
        options.output,
        options.as_of,
        options.days_back,
        options.row_limit,
    )


def _run_relevance(options: Namespace) -> None:
    """Rebuild with a rank limit, write the search targets and export both fact tables."""
    limits = (options.days_back, options.rank_limit, options.row_limit)
    relevance.run_relevance(
        open_warehouse(options), options.output, options.as_of, *limits
    )


def _export(options: Namespace) -> None:
    """Export a mart as CSV shards."""
    mart_df = open_warehouse(options).read(MARTS[options.mart])
    log.info(
        "shards written to %s", export_csv(mart_df, options.mart, options.destination)
    )


def _audit(options: Namespace) -> None:
    """Compare the keys of a legacy CSV with those of a mart."""
    spec = gates.KeyAuditSpec(
        options.mart,
        options.keys,
        options.mart_keys,
        options.sample_limit,
        options.fail_on_diff,
    )
    legacy_df = files.read_legacy_csv(session(), options.legacy_csv)
    report = gates.audit_mart(
        open_warehouse(options), legacy_df, spec, options.report, options.rebuild
    )
    report.show(vertical=True, truncate=False)


def _run_sql(options: Namespace) -> None:
    """Run a Spark SQL statement against the marts and show the result."""
    warehouse = open_warehouse(options)
    warehouse.register_views(*filter(warehouse.exists, MARTS.values()))
    warehouse.spark.sql(options.statement).show()
