"""Command-line interface with one subcommand per scheduled or ad hoc job."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from cardsift.operators.questions import answer_question
from cardsift.operators.reads import QueryRefusedError
from cardsift.operators.reports import MAX_REPORT_ROWS
from cardsift.plans import bronze, gold, publish, silver
from cardsift.plans.analysts import refresh_dashboard, serve_and_log
from cardsift.plans.gate import IngestionHistory, fingerprint_files
from cardsift.plans.handover import CatalogTarget, Target, hand_over
from cardsift.plans.landing import process_landing
from cardsift.plans.quarantine import quarantine_uploads
from cardsift.plans.steps import FILES_PER_STEP
from cardsift.plans.time_limits import READ_TIMEOUT_SECONDS, time_limit
from cardsift.plans.validation import validate_landing, validate_warehouse
from cardsift.schemas import (
    ANALYST_QUESTIONS,
    BATCH_KEY,
    QUEUE_FILTERS,
    REPORT_REQUESTS,
)
from cardsift.session import get_session
from cardsift.sources.exports import QueueExport, ReportExport
from cardsift.sources.inputs import read_inventory, stream_upload_notifications
from cardsift.sources.landing_folder import LandingFolder
from cardsift.sources.scratch import materialize
from cardsift.sources.warehouse import Warehouse
from cardsift.statuses import PASS, STRANDED
from cardsift.streaming.ingest import ingest_folder

# A command returns a truthy value if it ran but detected a failure.
Command = Callable[[Warehouse, Namespace], bool | None]

_MAX_FAILURES_SHOWN = 20
_PREVIEW_COLUMNS = (
    "transaction_id",
    "transaction_timestamp",
    "amount",
    "review_priority",
    "risk_reason",
)
# argparse settings for a repeatable NAME=VALUE argument.
_KEY_VALUE_ARG_OPTIONS = {
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
    "type": lambda text: text.partition("=")[::2],
}


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Process new landing files through every layer to Gold."""
    history = IngestionHistory.blank(warehouse.spark, args.start_after)
    process_landing(_get_landing_folder(warehouse, args), warehouse, history)
    warehouse.file_routes.read().groupBy("status").count().orderBy("status").show()


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Watch the landing folder and process new files through every layer."""
    history = IngestionHistory.blank(warehouse.spark, args.start_after)
    stream = ingest_folder(
        args.landing,
        warehouse,
        history,
        args.files_per_step,
        args.poll_seconds,
        inventory=(
            stream_upload_notifications(warehouse.spark, args.notices)
            if args.notices
            else None
        ),
        bronze_only=args.bronze_only,
    )
    stream.awaitTermination()


def _fingerprint(warehouse: Warehouse, args: Namespace) -> None:
    """Store each landing file's size, SHA-256 and header validation result without ingesting it."""
    fingerprints_df = fingerprint_files(_get_landing_folder(warehouse, args))
    warehouse.fingerprints.replace(fingerprints_df).groupBy("verdict").count().orderBy(
        "verdict"
    ).show()


def _quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """Quarantine malformed landing files and lines with their rejection reasons."""
    rejected_df = quarantine_uploads(_get_landing_folder(warehouse, args), warehouse)
    rejected_df.groupBy("reason").count().orderBy("reason").show()


def _validate_landing(warehouse: Warehouse, args: Namespace) -> bool:
    """Summarize landing files by pipeline stage and fail if any is stranded."""
    history = IngestionHistory.blank(warehouse.spark, args.start_after)
    results_df = validate_landing(
        _get_landing_folder(warehouse, args), warehouse, history
    )
    results_df.groupBy("result", "stage").count().orderBy("result", "stage").show()
    return _has_failures("landing", results_df.where(results_df.result == STRANDED))


def _show_batch(warehouse: Warehouse, args: Namespace) -> None:
    """Show the first transactions of one Silver batch without scanning other writes."""
    batch_df = warehouse.silver.read_batch(*args.batch).orderBy(
        "time", "transaction_id"
    )
    batch_df.select(*_PREVIEW_COLUMNS).show(args.rows, truncate=False)


def _load_bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Load well-formed landing files into Bronze without checking for duplicate files."""
    landing = _get_landing_folder(warehouse, args)
    if args.by_name:
        bronze.load_bronze_by_name(landing, warehouse).groupBy("status").count().show()
    else:
        bronze.load_bronze(landing, warehouse).groupBy("action").count().show()


def _build_silver(warehouse: Warehouse, args: Namespace) -> None:
    """Build Silver for the committed batches that are due."""
    print(f"Batches built: {silver.build_due_batches(warehouse, args.batch).count()}")


def _publish(warehouse: Warehouse, args: Namespace) -> bool:
    """Copy Silver batches to the serving table and verify their counts."""
    if args.batch:
        return _has_failures("serving", publish.publish_batch(warehouse, *args.batch))
    return _has_failures("serving", publish.publish_batches(warehouse))


def _hand_over(warehouse: Warehouse, args: Namespace) -> bool:
    """Stage Silver batches as CSV, load them into an external table, and reconcile."""
    target_cls, location = (
        (CatalogTarget, args.table) if args.table else (Target, args.target)
    )
    target = target_cls(location, args.format, dict(args.option), args.name)
    return _has_failures(target.name, hand_over(warehouse, target, args.batch))


def _withdraw(warehouse: Warehouse, _: Namespace) -> None:
    """Withdraw batches superseded by corrected files and restate Gold."""
    print(f"Transactions withdrawn: {publish.withdraw_superseded(warehouse).count()}")


def _refresh_gold(warehouse: Warehouse, args: Namespace) -> None:
    """Merge newly published batches into Gold, optionally restating dates, or run a full rebuild."""
    if args.rebuild:
        gold.refresh_gold(warehouse.gold)
    else:
        gold.merge_gold(warehouse.gold, args.restate)


def _validate(warehouse: Warehouse, _: Namespace) -> bool:
    """Reconcile every layer against its audit records and its upstream layer."""
    return any(
        [_has_failures(*check) for check in validate_warehouse(warehouse).items()]
    )


def _refresh_dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Write the dashboard panels for a Parquet table of analyst filter selections."""
    selections_df = warehouse.spark.read.schema(QUEUE_FILTERS).parquet(args.selections)
    refresh_dashboard(
        warehouse.gold.read().review_queue, selections_df, f"{warehouse.root}/dashboard"
    )


def _export_queue(warehouse: Warehouse, args: Namespace) -> None:
    """Export the review queue as CSV, in full or per selection, and print the output folder."""
    spark = warehouse.spark
    queue_df = warehouse.gold.review_queue(keep=BATCH_KEY)
    if not args.selections:
        print(_get_queue_export(warehouse, "review_queue").write(queue_df))
        return
    selections_df = spark.read.schema(QUEUE_FILTERS).parquet(args.selections)
    if args.filter_id is not None:
        selections_df = selections_df.where(selections_df.filter_id == args.filter_id)
    print(
        _get_queue_export(warehouse, "selections").write_selections(
            queue_df, selections_df
        )
    )


def _validate_exports(warehouse: Warehouse, args: Namespace) -> bool:
    """Validate the current queue exports against their control totals, or list obsolete exports."""
    exports = {
        name: _get_queue_export(warehouse, name)
        for name in ("review_queue", "selections")
    }
    if not args.obsolete:
        return any(
            [_has_failures(name, export.validate()) for name, export in exports.items()]
        )
    for export in exports.values():
        for version in export.obsolete().orderBy("version").toLocalIterator():
            print(version.folder)
    return False


def _serve_requests(warehouse: Warehouse, args: Namespace) -> None:
    """Serve and log pending questions and structured report requests."""
    questions_df = warehouse.spark.read.schema(ANALYST_QUESTIONS).parquet(
        args.questions
    )
    requests_df = warehouse.spark.read.schema(REPORT_REQUESTS).parquet(args.reports)
    log_df = serve_and_log(
        warehouse.gold.read(), questions_df, requests_df, f"{warehouse.root}/requests"
    )
    log_df.groupBy("request_kind", "outcome").count().orderBy(
        "request_kind", "outcome"
    ).show()


def _ask(warehouse: Warehouse, args: Namespace) -> bool:
    """Answer a natural-language question from Gold."""
    try:
        with time_limit(warehouse.spark, args.time_limit):
            answer_df = answer_question(
                warehouse.gold.read(), args.question, dict(args.filter)
            )
            answer_df = materialize(answer_df)
    except (QueryRefusedError, TimeoutError) as error:
        print(error, file=sys.stderr)
        return True
    if args.csv:
        export = ReportExport(warehouse.spark, f"{warehouse.root}/exports/answers")
        print(export.write(answer_df, ["row_position"]))
    else:
        answer_df.orderBy("row_position").show(MAX_REPORT_ROWS, truncate=False)
    return False


def _get_landing_folder(warehouse: Warehouse, args: Namespace) -> LandingFolder:
    inventory_df = (
        read_inventory(warehouse.spark, args.inventory) if args.inventory else None
    )
    return LandingFolder(warehouse.spark, args.landing, inventory_df)


def _get_queue_export(warehouse: Warehouse, name: str) -> QueueExport:
    return QueueExport(warehouse.spark, f"{warehouse.root}/exports/{name}")


def _has_failures(check_name: str, results_df: DataFrame) -> bool:
    failures = results_df.where(results_df.result != PASS).take(_MAX_FAILURES_SHOWN)
    print(f"{check_name}: {'FAIL' if failures else PASS}")
    for row in failures:
        print(f"  {row.asDict()}")
    return bool(failures)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cardsift", description="Card-payment risk review on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, reads_landing: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
        if reads_landing:
            subparser.add_argument(
                "--landing", required=True, help="folder that files arrive in"
            )
        return subparser

    run_parser = add_command("run", _run, True)
    watch_parser = add_command("watch", _watch, True)
    validate_landing_parser = add_command("validate-landing", _validate_landing, True)
    for subparser in (run_parser, watch_parser, validate_landing_parser):
        subparser.add_argument(
            "--start-after", type=_parse_timestamp, help="ignore older files (ISO, UTC)"
        )
    watch_parser.add_argument(
        "--poll-seconds", type=int, default=30, help="0 stops when nothing is new"
    )
    watch_parser.add_argument("--files-per-step", type=int, default=FILES_PER_STEP)
    watch_parser.add_argument(
        "--notices", help="folder of Parquet upload notices, in place of listing"
    )
    watch_parser.add_argument(
        "--bronze-only", action="store_true", help="leave the later layers for now"
    )
    inspection_parsers = add_command("fingerprint", _fingerprint, True), add_command(
        "quarantine", _quarantine, True
    )
    load_parser = add_command("load-bronze", _load_bronze, True)
    load_parser.add_argument(
        "--by-name",
        action="store_true",
        help="load each file name once, without identical rows",
    )
    for subparser in (
        run_parser,
        validate_landing_parser,
        load_parser,
        *inspection_parsers,
    ):
        subparser.add_argument(
            "--inventory", help="Parquet report of the files, in place of listing"
        )
    handover_parser = add_command("hand-over", _hand_over)
    target_group = handover_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--target", help="location of the outside table")
    target_group.add_argument("--table", help="its name in a catalog of the session")
    handover_parser.add_argument("--format", default=Target.format)
    handover_parser.add_argument(
        "--name", default=Target.name, help="tells several targets apart"
    )
    handover_parser.add_argument(
        "--option",
        **_KEY_VALUE_ARG_OPTIONS,
        help="an option of Spark's writer and reader",
    )
    for subparser in (
        add_command("build-silver", _build_silver),
        add_command("publish", _publish),
        handover_parser,
    ):
        subparser.add_argument(
            "--batch", nargs=2, metavar=("ID", "FILE"), help="only this batch"
        )
    show_parser = add_command("show-batch", _show_batch)
    show_parser.add_argument("--batch", nargs=2, metavar=("ID", "FILE"), required=True)
    show_parser.add_argument("--rows", type=int, default=10)
    refresh_parser = add_command("refresh-gold", _refresh_gold)
    refresh_parser.add_argument("--rebuild", action="store_true")
    refresh_parser.add_argument(
        "--restate", nargs="+", type=date.fromisoformat, default=[], help="dates"
    )
    add_command("withdraw-superseded", _withdraw)
    add_command("validate", _validate)
    add_command("refresh-dashboard", _refresh_dashboard).add_argument(
        "--selections", required=True
    )
    export_parser = add_command("export-queue", _export_queue)
    export_parser.add_argument(
        "--selections", help="Parquet table of selections to export one by one"
    )
    export_parser.add_argument(
        "--filter-id", type=int, help="only this one of the selections"
    )
    add_command("validate-exports", _validate_exports).add_argument(
        "--obsolete",
        action="store_true",
        help="print the folders that nobody needs any more",
    )
    serve_parser = add_command("serve-requests", _serve_requests)
    serve_parser.add_argument(
        "--questions", required=True, help="Parquet table of questions"
    )
    serve_parser.add_argument(
        "--reports", required=True, help="Parquet table of structured reads"
    )
    ask_parser = add_command("ask", _ask)
    ask_parser.add_argument("question")
    ask_parser.add_argument(
        "--filter",
        **_KEY_VALUE_ARG_OPTIONS,
        help="such as time_segment=Night or min_amount=5",
    )
    ask_parser.add_argument(
        "--csv", action="store_true", help="export the answer instead of showing it"
    )
    ask_parser.add_argument(
        "--time-limit",
        type=float,
        default=READ_TIMEOUT_SECONDS,
        help="seconds; 0 for none",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a check failed or a question could not be answered."""
    args = _build_parser().parse_args(argv)
    return 1 if args.command(Warehouse(get_session(), args.warehouse), args) else 0
