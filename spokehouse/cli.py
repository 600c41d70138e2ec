"""Command-line interface."""

import argparse
import inspect
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from spokehouse.catalog import find_jobs
from spokehouse.entities import STATIONS
from spokehouse.functions.clock import as_utc
from spokehouse.plans.ingestion.loader import Loader
from spokehouse.plans.ingestion.pipes import ALL_PIPES
from spokehouse.plans.ingestion.status import backlog_status
from spokehouse.plans.medallion import headline_figures
from spokehouse.session import build_session
from spokehouse.sources.scratch import scratch_space
from spokehouse.sources.stage import Stage
from spokehouse.streaming.audit import LoadAudit
from spokehouse.streaming.batches import TRIGGER_INTERVAL
from spokehouse.streaming.dimensions import FleetState, RiderHistory
from spokehouse.streaming.fact_task import FactMergeTask
from spokehouse.streaming.job import BYTES_PER_BATCH, StreamJob
from spokehouse.streaming.routing import DeliveryValidation, LateRiderMatch
from spokehouse.streaming.summaries import ChannelRevenue, StationStock
from spokehouse.streaming.windows import HourlyRentals, ShortTripBursts
from spokehouse.warehouse import Warehouse

# Streaming job factories. Each takes the warehouse, the job's own directory and the run time.
STREAMS: dict[str, Callable[[Warehouse, str, datetime], StreamJob]] = {
    "facts": lambda warehouse, job_dir, now: FactMergeTask(
        warehouse.spark, warehouse.curated.folder, warehouse.validated.dimensions
    ),
    "audit": lambda warehouse, job_dir, now: LoadAudit(warehouse.spark, job_dir),
    "validation": lambda warehouse, job_dir, now: DeliveryValidation(
        warehouse.spark, job_dir, warehouse.validated.dimensions
    ),
    "late-riders": lambda warehouse, job_dir, now: LateRiderMatch(
        warehouse.spark, job_dir
    ),
    "revenue": lambda warehouse, job_dir, now: ChannelRevenue(warehouse.spark, job_dir),
    "stock": lambda warehouse, job_dir, now: StationStock(
        warehouse.spark, job_dir, partial(warehouse.validated.read, STATIONS)
    ),
    "rider-history": lambda warehouse, job_dir, now: RiderHistory(
        warehouse.spark, job_dir
    ),
    "fleet": lambda warehouse, job_dir, now: FleetState(warehouse.spark, job_dir, now),
    "hourly": lambda warehouse, job_dir, now: HourlyRentals(warehouse.spark, job_dir),
    "bursts": lambda warehouse, job_dir, now: ShortTripBursts(warehouse.spark, job_dir),
}

# Options that `run` forwards to the job, keyed by the job's parameter name.
JOB_OPTIONS = {
    "work_dir": "--work-dir",
    "run_time": "--run-time",
    "year": "--year",
    "cutoff": "--cutoff",
    "zone": "--zone",
    "roles": "--role",
}

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


@contextmanager
def _session() -> Iterator[SparkSession]:
    """Yield a Spark session and clean up its intermediate results on exit."""
    spark = build_session()
    with scratch_space(spark):
        yield spark


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = find_jobs().get(arguments.job)
    if job is None:
        raise SystemExit(
            f"there is no job {arguments.job!r}; `spokehouse jobs` lists them"
        )
    options = {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if unsupported := [
        JOB_OPTIONS[name]
        for name in options
        if name not in inspect.signature(job).parameters
    ]:
        raise SystemExit(f"{arguments.job} takes no {' or '.join(unsupported)}")
    with _session() as spark:
        _write_or_show(job(spark, arguments.data_dir, **options), arguments.output)


def _ingest(arguments: argparse.Namespace) -> None:
    with _session() as spark:
        stage = Stage(spark, arguments.stage, arguments.max_bytes_per_batch)
        Loader(stage, Warehouse(spark, arguments.warehouse).raw).follow(
            ALL_PIPES, arguments.every
        )


def _status(arguments: argparse.Namespace) -> None:
    with _session() as spark:
        status_df = backlog_status(
            Stage(spark, arguments.stage),
            Warehouse(spark, arguments.warehouse).raw,
            ALL_PIPES,
        )
        _write_or_show(status_df.orderBy("pipe"), arguments.output)


def _run_scheduler(arguments: argparse.Namespace) -> None:
    with _session() as spark:
        warehouse = Warehouse(spark, arguments.warehouse)
        stage = Stage(spark, arguments.stage) if arguments.stage else None
        for cycle_number in count(1):
            next_run_at = time.monotonic() + 60 * arguments.minutes
            _write_or_show(
                headline_figures(warehouse.cycle(stage, datetime.now(UTC))), None
            )
            if cycle_number == arguments.cycles:
                return
            time.sleep(max(next_run_at - time.monotonic(), 0))


def _refresh(arguments: argparse.Namespace) -> None:
    with _session() as spark:
        warehouse = Warehouse(spark, arguments.warehouse)
        if arguments.stage:
            warehouse.catch_up(Stage(spark, arguments.stage))
        _write_or_show(
            headline_figures(warehouse.refresh(_resolve_run_time(arguments))),
            arguments.output,
        )


def _run_stream(arguments: argparse.Namespace) -> None:
    with _session() as spark:
        warehouse = Warehouse(spark, arguments.warehouse)
        job = STREAMS[arguments.stream](
            warehouse,
            f"{warehouse.folder}/streams/{arguments.stream}",
            _resolve_run_time(arguments),
        )
        _write_or_show(
            job.follow(
                warehouse.raw.folder, arguments.every, arguments.bytes_per_batch
            ).result(),
            arguments.output,
        )


def _query(arguments: argparse.Namespace) -> None:
    with _session() as spark:
        Warehouse(spark, arguments.warehouse).publish(
            arguments.role, _resolve_run_time(arguments)
        )
        _write_or_show(spark.sql(arguments.statement), arguments.output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=40)


def _resolve_run_time(arguments: argparse.Namespace) -> datetime:
    return arguments.run_time or datetime.now(UTC)


def _parse_utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    result_options = argparse.ArgumentParser(add_help=False)
    result_options.add_argument(
        "--run-time",
        type=_parse_utc_time,
        help="the time that the rules take for now, in UTC unless stated",
    )
    result_options.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    trigger_options = argparse.ArgumentParser(add_help=False)
    trigger_options.add_argument(
        "--every",
        default=TRIGGER_INTERVAL,
        help="the interval between batches (default: %(default)s)",
    )
    trigger_options.add_argument(
        "--drain",
        dest="every",
        action="store_const",
        help="stop once the backlog is processed",
    )

    parser = argparse.ArgumentParser(
        prog="spokehouse", description="A Spark warehouse for docked cycle hire."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    ingest = commands.add_parser(
        "ingest",
        parents=[trigger_options],
        help="load staged files into the raw layer as they land",
    )
    ingest.add_argument("stage")
    ingest.add_argument("warehouse")
    ingest.add_argument(
        "--max-bytes-per-batch",
        type=int,
        help="work off a backlog in batches of this size",
    )
    ingest.set_defaults(command=_ingest)

    status = commands.add_parser(
        "status", help="report on the loads, whichever process runs them"
    )
    status.add_argument("stage")
    status.add_argument("warehouse")
    status.add_argument(
        "--output", help="a new folder for the report; without it, the report is shown"
    )
    status.set_defaults(command=_status)

    operate = commands.add_parser(
        "operate",
        help="keep all layers current on a schedule, merging only what changed",
    )
    operate.add_argument("warehouse")
    operate.add_argument(
        "--stage",
        help="load this stage's new files in each cycle; leave out while `ingest` runs",
    )
    operate.add_argument(
        "--minutes",
        type=float,
        default=5,
        help="the interval between cycles (default: %(default)s)",
    )
    operate.add_argument("--cycles", type=int, help="stop after this many cycles")
    operate.set_defaults(command=_run_scheduler)

    refresh = commands.add_parser(
        "refresh",
        parents=[result_options],
        help="carry the raw layer through to the KPIs",
    )
    refresh.add_argument("warehouse")
    refresh.add_argument(
        "--stage",
        help="load the new files of this stage first; leave out while `ingest` is running",
    )
    refresh.set_defaults(command=_refresh)

    follow = commands.add_parser(
        "follow",
        parents=[result_options, trigger_options],
        help="run a streaming job on the raw layer",
    )
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument("warehouse")
    follow.add_argument(
        "--bytes-per-batch",
        type=int,
        default=BYTES_PER_BATCH,
        help="the size of a backlog's batches",
    )
    follow.set_defaults(command=_run_stream)

    query = commands.add_parser(
        "sql",
        parents=[result_options],
        help="query the tables and KPI views of a warehouse",
    )
    query.add_argument("warehouse")
    query.add_argument("statement")
    query.add_argument(
        "--role",
        default="ANALYST",
        help="whose masks and row policies apply (default: %(default)s)",
    )
    query.set_defaults(command=_query)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[result_options], help="run one job over a folder of raw tables"
    )
    run.add_argument("job")
    run.add_argument(
        "data_dir", help="the folder with the raw tables, such as WAREHOUSE/raw"
    )
    run.add_argument("--work-dir", help="where the job keeps its tables")
    run.add_argument("--year", type=int, help="the year to report on")
    run.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the day before which a model may learn",
    )
    run.add_argument("--zone", help="the time zone of wall-clock times")
    run.add_argument(
        "--role", dest="roles", action="append", help="a role to serve a secure view to"
    )
    run.set_defaults(command=_run)
    return parser
