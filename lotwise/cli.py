"""Load batch records into a star-schema warehouse, maintain it, and report on it."""

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotwise import plant, queries
from lotwise.operators import audit, audit_trail, date_orders
from lotwise.operators.cleaning import CleaningLists
from lotwise.operators.targets import standard_targets
from lotwise.plans import maintenance, setup
from lotwise.plans.anonymize import publish_anonymized
from lotwise.plans.backfill import backfill
from lotwise.plans.ingest import ingest_inbox
from lotwise.plans.load import load_batches
from lotwise.plans.publish import REPORT_MODULES, publish_findings, publish_reports
from lotwise.plans.refresh import IntegrityError, audit_changes, enable_totals
from lotwise.plans.restate import publish_restatement
from lotwise.plans.validate import resolve_date_orders, validate_delivery
from lotwise.reports.layout import rewrite_cost_by_month
from lotwise.reports.listings import describe_corrections
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import build_session
from lotwise.schemas import BATCH_WORKBOOKS, FACT, TARGETS, TEXT, schema_of
from lotwise.sources.buckets import bucket_batches
from lotwise.sources.changes import ChangedBatches, changed_rows
from lotwise.sources.landing import land_files
from lotwise.sources.records import (
    INBOX_FORMATS,
    SOURCE_FORMATS,
    Delivery,
    read_delivery,
)
from lotwise.sources.snapshots import ConcurrentWriteError, Snapshot
from lotwise.sources.tables import read_cleaning_lists, create_small_table
from lotwise.sources.warehouse import open_star, open_warehouse, run_sql
from lotwise.star import Star
from lotwise.streaming import runs, sheets
from lotwise.streaming.feed import feed_from_inbox, get_unresolved_rejections
from lotwise.streaming.inbox import files_hidden_from_streams
from lotwise.streaming.sink import Pace, current_rows
from lotwise.streaming.workbooks import watch_workbooks

# Exit codes: the job failed, or it completed but found files or rows that need manual review.
EXIT_FAILURE = 1
EXIT_NEEDS_ATTENTION = 3
SECRET_ENV_VAR = "LOTWISE_SECRET"

Command = Callable[[SparkSession, Namespace], int | None]


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in queries.MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _report_skipped_files(skipped_df: DataFrame | None, options: Namespace) -> int:
    """Show any files that a command could not read, and return its exit code."""
    if skipped_df is None or skipped_df.isEmpty():
        return 0
    skipped_df.show(options.rows, truncate=False)
    return EXIT_NEEDS_ATTENTION


def _read_delivery(spark: SparkSession, options: Namespace) -> Delivery:
    return read_delivery(spark, options.source, options.format, Scratch(spark))


def _load_cleaning_lists(spark: SparkSession, options: Namespace) -> CleaningLists:
    config = read_cleaning_lists(spark, options.lists, options.date_formats)
    return config._replace(infer_date_order=options.infer_date_order)


def _load_snapshot_pair(
    spark: SparkSession, options: Namespace
) -> tuple[Snapshot, Snapshot]:
    """Return the warehouse snapshot at --since (by default the previous version) and the latest snapshot."""
    after = open_warehouse(spark, options.warehouse)
    return (
        Snapshot.open(
            spark,
            after.root,
            after.version - 1 if options.since is None else options.since,
        ),
        after,
    )


def _create(spark: SparkSession, options: Namespace) -> None:
    """Create a warehouse with its calendar and the standard yield targets. Existing rows are never overwritten."""
    warehouse = setup.create_warehouse(spark, options.warehouse, options.take_over)
    warehouse = maintenance.extend_calendar(warehouse).warehouse
    maintenance.add_targets(warehouse, standard_targets(spark, options.targets_from))


def _land(spark: SparkSession, options: Namespace) -> None:
    """Extract the files of an archive table into an inbox, and notify any stream watching it."""
    print(
        land_files(
            spark.read.schema(BATCH_WORKBOOKS.schema).parquet(options.archive),
            options.inbox,
        ),
        "files landed",
    )


def _ingest(spark: SparkSession, options: Namespace) -> int:
    """Ingest a folder of workbooks and exports into one raw Parquet table, and list the status of each file."""
    delivery = ingest_inbox(spark, options.source, options.destination, options.format)
    _write_or_show(
        delivery.files.orderBy("status", "file_name", ascending=[False, True]), options
    )
    return 0 if delivery.unreadable.isEmpty() else EXIT_NEEDS_ATTENTION


def _validate(spark: SparkSession, options: Namespace) -> int:
    """List the files that a load would reject, or with --findings the invalid and duplicate records."""
    report = validate_delivery(
        _read_delivery(spark, options), _load_cleaning_lists(spark, options)
    )
    _write_or_show(
        report.findings if options.findings else report.files.filter("NOT passed"),
        options,
    )
    return EXIT_NEEDS_ATTENTION if report.refused_files else 0


def _trail(spark: SparkSession, options: Namespace) -> int:
    """List every cell that cleaning would overwrite, fill or fail to parse."""
    delivery = _read_delivery(spark, options)
    _write_or_show(
        audit_trail.get_changed_cells(
            delivery.rows, _load_cleaning_lists(spark, options), Scratch(spark)
        ),
        options,
    )
    return _report_skipped_files(delivery.unreadable, options)


def _dates(spark: SparkSession, options: Namespace) -> int:
    """List the date columns whose day/month order is ambiguous or inconsistent."""
    delivery = _read_delivery(spark, options)
    uncertain_df = Scratch(spark).keep(
        date_orders.filter_uncertain_orders(date_orders.date_orders(delivery.rows))
    )
    _write_or_show(uncertain_df, options)
    return _report_skipped_files(delivery.unreadable, options) or (
        0 if uncertain_df.isEmpty() else EXIT_NEEDS_ATTENTION
    )


def _load(spark: SparkSession, options: Namespace) -> int:
    """Clean, validate and upsert batch records. A file with a failing record is refused; the others are loaded."""
    config = _load_cleaning_lists(spark, options)
    result = load_batches(
        spark, options.source, options.warehouse, config, options.format, options.check
    )
    _write_or_show(result.table_counts(), options)
    return EXIT_NEEDS_ATTENTION if result.refused_files else 0


def _backfill(spark: SparkSession, options: Namespace) -> int:
    """Backfill the full history as one input, and list the quarantined rows."""
    result = backfill(
        _read_delivery(spark, options),
        options.warehouse,
        _load_cleaning_lists(spark, options),
    )
    _write_or_show(result.quarantine, options)
    return 0 if result.quarantine.isEmpty() else EXIT_NEEDS_ATTENTION


def _correct(spark: SparkSession, options: Namespace) -> int:
    """Apply late corrections to stored batches, and list the changed fact rows and any skipped files and rows."""
    warehouse = open_warehouse(spark, options.warehouse)
    delivery = _read_delivery(spark, options)
    resolved_df, _ = resolve_date_orders(
        delivery.rows,
        _load_cleaning_lists(spark, options),
        Scratch(spark).path("date_orders"),
    )
    delivery = delivery._replace(rows=resolved_df)
    _write_or_show(
        maintenance.correct_fact(warehouse, delivery.rows, options.date_formats).rows,
        options,
    )
    skipped_df = Scratch(spark).keep(
        maintenance.find_skipped_corrections(warehouse, delivery, options.date_formats)
    )
    if skipped_df.isEmpty():
        return 0
    _write_or_show(skipped_df, Namespace(output=options.skipped, rows=options.rows))
    return EXIT_NEEDS_ATTENTION


def _add_target(spark: SparkSession, options: Namespace) -> None:
    """Add a new version of a yield target. Earlier versions still apply to earlier batches."""
    target_row = (
        None,
        options.stage,
        options.dosage_form,
        options.percent,
        options.effective_date,
        options.notes,
    )
    maintenance.add_targets(
        open_warehouse(spark, options.warehouse),
        create_small_table(spark, [target_row], TARGETS.schema),
    )


def _retire(spark: SparkSession, options: Namespace) -> None:
    """Mark machines as out of service, preserving their history."""
    names_df = create_small_table(
        spark, ((name,) for name in options.machines), schema_of(machine_name=TEXT)
    )
    change = maintenance.retire_machines(
        open_warehouse(spark, options.warehouse), names_df
    )
    _write_or_show(change.rows.filter("action IS NOT NULL"), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each table into a single folder to speed up reports. The data is unchanged."""
    setup.compact_warehouse(open_warehouse(spark, options.warehouse))


def _layout(spark: SparkSession, options: Namespace) -> None:
    """Show how much of the fact table a correction would rewrite, per blending month. Compact if the cost is high."""
    _write_or_show(
        rewrite_cost_by_month(open_warehouse(spark, options.warehouse)), options
    )


def _bucket(spark: SparkSession, options: Namespace) -> None:
    """Write a bucketed copy of the batches, so loss and lead time queries avoid a shuffle until the next load."""
    bucket_batches(open_warehouse(spark, options.warehouse), options.buckets)


def _keep_totals(spark: SparkSession, options: Namespace) -> None:
    """Materialize the totals for the standard reports. Later loads refresh them, and the reports read from them."""
    enable_totals(open_warehouse(spark, options.warehouse))


def _audit(spark: SparkSession, options: Namespace) -> int:
    """List constraint violations in the stored tables, or with --since those introduced after that version."""
    with Scratch(spark) as scratch:
        if options.since is None:
            audit_df = audit.audit_constraints(open_star(spark, options.warehouse))
        else:
            audit_df = audit_changes(
                ChangedBatches(*_load_snapshot_pair(spark, options), scratch)
            )
        violations_df = scratch.keep(audit_df.filter("failures > 0"))
        _write_or_show(violations_df, options)
        return 0 if violations_df.isEmpty() else EXIT_NEEDS_ATTENTION


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the report tables of the analysis modules from a single warehouse snapshot."""
    short_names = (
        dict(options.short_names) if options.captions or options.short_names else None
    )
    paths = options.warehouse, options.destination
    _write_or_show(
        publish_reports(spark, *paths, options.year, options.modules, short_names),
        options,
    )


def _findings(spark: SparkSession, options: Namespace) -> None:
    """Write the stages, products and machines that breach the plant's thresholds to the management_findings table."""
    _write_or_show(
        publish_findings(
            spark, options.warehouse, options.destination, dict(options.short_names)
        ),
        options,
    )


def _restate(spark: SparkSession, options: Namespace) -> int:
    """Write the monthly metrics for an earlier and the latest warehouse version, and audit the changes."""
    restatement = publish_restatement(
        *_load_snapshot_pair(spark, options), options.destination, options.full_audit
    )
    _write_or_show(restatement.restated_months, options)
    return 0 if restatement.broken_constraints.isEmpty() else EXIT_NEEDS_ATTENTION


def _changes(spark: SparkSession, options: Namespace) -> None:
    """List the stored runs whose machine, date, output or yield has been overwritten, with old and new values."""
    before, after = _load_snapshot_pair(spark, options)
    _write_or_show(
        describe_corrections(
            Star(after.read), changed_rows(before, after, FACT, with_appended=False)
        ),
        options,
    )


def _anonymize(spark: SparkSession, options: Namespace) -> None:
    """Publish a copy with pseudonymized products and job orders, keyed by the LOTWISE_SECRET environment variable."""
    publish_anonymized(
        spark,
        options.warehouse,
        options.destination,
        os.fsencode(os.environ.get(SECRET_ENV_VAR, "")),
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query against the six warehouse tables."""
    _write_or_show(run_sql(spark, options.warehouse, options.question), options)


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show a published table, such as a warehouse's load_log or a report."""
    snapshot = Snapshot.open(spark, options.location, options.version)
    _write_or_show(current_rows(snapshot, snapshot.table(options.table)), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the predefined queries."""
    _write_or_show(named_queries()[options.name](spark, options.location), options)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load workbooks and exports into the warehouse as they arrive."""
    config = _load_cleaning_lists(spark, options)
    trigger = Pace(options.every, options.files_per_delivery)
    paths = options.inbox, options.warehouse
    watch_workbooks(
        spark, *paths, config, trigger, options.format, options.sweep_seconds
    ).awaitTermination()


def _feed(spark: SparkSession, options: Namespace) -> int:
    """Decode incoming workbooks and exports into DESTINATION/rows for `track` to consume, and list rejected files."""
    trigger = Pace(options.every, options.files_per_delivery)
    paths = options.inbox, options.destination
    feed_from_inbox(
        spark, *paths, trigger, options.format, options.sweep_seconds
    ).awaitTermination()
    rejected_df = Scratch(spark).keep(
        get_unresolved_rejections(spark, options.destination)
    )
    _write_or_show(rejected_df, options)
    return 0 if rejected_df.isEmpty() else EXIT_NEEDS_ATTENTION


def _track(spark: SparkSession, options: Namespace) -> int:
    """Update a monitoring table as Parquet files of sheet or fact rows arrive, and show it when the stream ends."""
    stream_args = (
        options.inbox,
        options.destination,
        Pace(options.every, options.files_per_delivery),
    )
    if options.table == "latest-job-orders":
        table = sheets.LATEST_JOB_ORDERS
        stream = sheets.track_latest_job_orders(spark, *stream_args)
    elif options.table == "sheet-quality":
        table = sheets.SHEET_QUALITY
        stream = sheets.track_sheet_quality(spark, *stream_args)
    elif not options.warehouse:
        raise ValueError(f"{options.table} needs --warehouse for its dimensions")
    elif options.table == "yield-alerts":
        table = runs.YIELD_ALERTS
        stream = runs.track_yield_alerts(
            open_star(spark, options.warehouse), *stream_args
        )
    else:
        table = runs.SLA_STATUSES
        stream = runs.track_sla_breaches(
            open_star(spark, options.warehouse), *stream_args
        )
    stream.awaitTermination()
    df = current_rows(Snapshot.open(spark, options.destination), table)
    _write_or_show(
        (
            runs.sla_breaches(df, options.reporting_day)
            if table is runs.SLA_STATUSES
            else df
        ),
        options,
    )
    return _report_skipped_files(
        files_hidden_from_streams(spark, options.inbox, Scratch(spark)), options
    )


def _option_group(*arguments: tuple[str, dict]) -> ArgumentParser:
    group = ArgumentParser(add_help=False)
    for name, kwargs in arguments:
        group.add_argument(name, **kwargs)
    return group


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lotwise", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default spark-submit's choice",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *groups: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=groups
        )
        subparser.set_defaults(run=handler)
        return subparser

    warehouse = _option_group(("warehouse", {"help": "location of the warehouse"}))
    lists = _option_group(
        (
            "--lists",
            {
                "help": "folder with the generic_corrections and coating_exemptions tables"
            },
        )
    )
    repeatable = {"action": "append", "default": []}
    date_format = {
        "dest": "date_formats",
        "metavar": "PATTERN",
        "help": "a further way to write dates, as d-MMM-yyyy",
    }
    date_order = {
        "action": "store_true",
        "help": "read 3/4/2026 day first where a file's other dates say so",
    }
    dates = _option_group(
        ("--date-format", repeatable | date_format), ("--infer-date-order", date_order)
    )
    since = _option_group(
        (
            "--since",
            {
                "metavar": "VERSION",
                "type": int,
                "help": "compare with this earlier version",
            },
        )
    )
    short_name = {
        "dest": "short_names",
        "nargs": 2,
        "metavar": ("GENERIC", "SHORT"),
        "help": "a generic's caption",
    }
    short_names = _option_group(("--short-name", repeatable | short_name))
    auto_detect = {
        "default": "any",
        "help": "by default each file is judged by its content",
    }
    source = _option_group(
        ("source", {"help": "folder of batch records"}),
        ("--format", auto_detect | {"choices": SOURCE_FORMATS}),
    )
    inbox_format = _option_group(("--format", auto_detect | {"choices": INBOX_FORMATS}))
    output = _option_group(
        (
            "--output",
            {
                "help": "write the whole result to this new Parquet folder instead of showing it"
            },
        ),
        ("--rows", {"type": int, "default": 50, "help": "how many rows to show"}),
    )
    inbox = _option_group(
        ("inbox", {"help": "folder into which complete files are moved"}),
        (
            "--every",
            {
                "help": "keep running and look at this interval, such as '5 minutes'; by default catch up once"
            },
        ),
        (
            "--files-per-delivery",
            {"type": int, "help": "work off a backlog in steps of this many files"},
        ),
    )
    sweep_interval = {
        "type": float,
        "default": 0,
        "help": "search for files not from `land` only so often",
    }
    sweep = _option_group(("--sweep-seconds", sweep_interval))

    create = add_command("create", _create, warehouse)
    create.add_argument(
        "--take-over",
        metavar="FOLDER",
        help="start from the <table>.parquet tables in this folder",
    )
    create.add_argument(
        "--targets-from",
        metavar="DATE",
        type=date.fromisoformat,
        default=plant.CALENDAR_START,
    )
    land = add_command("land", _land)
    land.add_argument("archive", help="Parquet table of source_file and file_bytes")
    land.add_argument("inbox")
    ingest = add_command("ingest", _ingest, inbox_format, output)
    ingest.add_argument("source", help="folder of batch records")
    ingest.add_argument(
        "destination", help="new folder for the raw table and the verdicts"
    )
    add_command("validate", _validate, source, lists, dates, output).add_argument(
        "--findings", action="store_true"
    )
    add_command("trail", _trail, source, lists, dates, output)
    add_command("dates", _dates, source, output)
    load = add_command("load", _load, source, warehouse, lists, dates, output)
    load.add_argument(
        "--check",
        action="store_true",
        help="audit the written rows before publishing them",
    )
    add_command("backfill", _backfill, source, warehouse, lists, dates, output)
    correct = add_command("correct", _correct, source, warehouse, dates, output)
    correct.set_defaults(lists=None)
    correct.add_argument(
        "--skipped",
        metavar="FOLDER",
        help="write all that was skipped to this new Parquet folder",
    )
    add_target = add_command("add-target", _add_target, warehouse)
    add_target.add_argument("stage", choices=plant.STAGES)
    add_target.add_argument("dosage_form", choices=plant.DOSAGE_FORMS)
    add_target.add_argument("percent", type=Decimal)
    add_target.add_argument("effective_date", type=date.fromisoformat)
    add_target.add_argument("--notes")
    add_command("retire", _retire, warehouse, output).add_argument(
        "machines", nargs="+"
    )
    add_command("compact", _compact, warehouse)
    add_command("layout", _layout, warehouse, output)
    add_command("bucket", _bucket, warehouse).add_argument(
        "--buckets", type=int, help="by default, by the fact's size"
    )
    add_command("keep-totals", _keep_totals, warehouse)
    add_command("audit", _audit, warehouse, since, output)
    publish = add_command("publish", _publish, warehouse, short_names, output)
    publish.add_argument("destination", help="location of the published reports")
    publish.add_argument("--year", type=int, default=plant.REPORT_YEAR)
    publish.add_argument(
        "--modules",
        type=int,
        nargs="+",
        choices=REPORT_MODULES,
        default=tuple(REPORT_MODULES),
    )
    publish.add_argument(
        "--captions",
        action="store_true",
        help="add stage_label and generic_name_short for charts",
    )
    add_command("findings", _findings, warehouse, short_names, output).add_argument(
        "destination", help="where to publish them"
    )
    restate = add_command("restate", _restate, warehouse, since, output)
    restate.add_argument(
        "destination", help="where to publish restated_months and broken_constraints"
    )
    restate.add_argument(
        "--full-audit",
        action="store_true",
        help="audit all batches, not only the changed ones",
    )
    add_command("changes", _changes, warehouse, since, output)
    add_command("anonymize", _anonymize, warehouse).add_argument(
        "destination", help="location of the copy"
    )
    add_command("sql", _sql, warehouse, output).add_argument("question")
    show = add_command("show", _show, output)
    show.add_argument(
        "location", help="a warehouse, or the destination of publish or track"
    )
    show.add_argument("table")
    show.add_argument(
        "--version", type=int, help="an earlier version instead of the newest"
    )
    query = add_command("query", _query, output)
    query.add_argument(
        "name",
        metavar="NAME",
        choices=sorted(named_queries()),
        help="one of: %(choices)s",
    )
    query.add_argument(
        "location", help="a warehouse, or a folder of <table>.parquet tables"
    )
    add_command("watch", _watch, inbox, inbox_format, sweep, warehouse, lists, dates)
    add_command("feed", _feed, inbox, inbox_format, sweep, output).add_argument(
        "destination", help="location of the feed"
    )
    track = add_command("track", _track, inbox, output)
    track.add_argument("destination", help="location of the table")
    track.add_argument(
        "table",
        choices=("latest-job-orders", "sheet-quality", "yield-alerts", "sla-breaches"),
    )
    track.add_argument(
        "--warehouse",
        help="where yield-alerts and sla-breaches find machines and products",
    )
    track.add_argument(
        "--reporting-day", metavar="DATE", type=date.fromisoformat, default=date.today()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lotwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        return options.run(spark, options) or 0
    except (
        FileNotFoundError,
        ValueError,
        AnalysisException,
        IntegrityError,
        ConcurrentWriteError,
    ) as error:
        print(f"lotwise: {error}", file=sys.stderr)
        return EXIT_FAILURE
