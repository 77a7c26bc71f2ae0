"""Command-line interface for pipeline stages, reissues, streaming jobs and queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cabcarbon import queries
from cabcarbon.period import DEFAULT_PERIOD, Period, parse_month
from cabcarbon.plans.compaction import ROWS_PER_FILE, compact_table
from cabcarbon.plans.end_to_end import Settings, apply_reissues, run_all, run_stage
from cabcarbon.plans.load import LOOKUP_TABLE
from cabcarbon.plans.models import ENRICHED_FACT
from cabcarbon.schema import SERVICES
from cabcarbon.session import checkpoint, get_session
from cabcarbon.sources.monthly_files import NoReadableMonthError
from cabcarbon.sources.warehouse import MissingTableError, Warehouse
from cabcarbon.streaming import summaries, trips
from cabcarbon.streaming.sources import trip_stream

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

_MAX_DISPLAY_ROWS = 40
_STAGE_COMMANDS = {
    "run": "bring all stages in step with the source folder, then reconcile the layers",
    "load": "load the monthly files and the vehicle list",
    "clean": "remove impossible trips and verify the result",
    "transform": "build and test the facts",
    "analyze": "store and report the headline answers",
}
_PLAIN_STREAMS = {
    "distinct": trips.start_deduplication,
    "rules": trips.start_rule_monitor,
}
_CO2_STREAMS = {
    "enriched": trips.start_enrichment,
    "monthly": summaries.start_monthly_totals,
    "windows": summaries.start_zone_windows,
    "top": summaries.start_top_trips,
}


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_available_queries() -> dict[str, Query]:
    """Return all queries in :mod:`cabcarbon.queries`, keyed by name."""
    submodules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return discover_queries(
        *(importlib.import_module(module.name) for module in submodules)
    )


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--database", help="their catalog database (default: from the folder)"
    )


def _add_month_option(
    parser: argparse.ArgumentParser, name: str, **options: object
) -> None:
    parser.add_argument(name, type=parse_month, metavar="YYYY-MM", **options)


def _add_period_options(parser: argparse.ArgumentParser) -> None:
    _add_month_option(
        parser,
        "--first-month",
        default=DEFAULT_PERIOD.start,
        help="start of the period",
    )
    _add_month_option(
        parser, "--last-month", default=DEFAULT_PERIOD.last_day, help="its last month"
    )


def _add_stage_options(parser: argparse.ArgumentParser, command: str) -> None:
    add = parser.add_argument
    if command in ("run", "load"):
        add(
            "--source",
            required=True,
            help="folder with the monthly files and the vehicle list",
        )
        for service in SERVICES:
            _add_month_option(
                parser, f"--resume-{service.colour}", help="load no earlier file"
            )
    if command in ("run", "clean"):
        add(
            "--drop-duplicates",
            action="store_true",
            help="keep one of each set of equal trips",
        )
        add(
            "--drop-raw",
            action="store_true",
            help="drop the raw tables once cleaning is verified",
        )
    if command in ("run", "transform"):
        add(
            "--store-fact",
            action="store_true",
            help="also store the enriched fact as a table",
        )
    if command in ("run", "analyze"):
        add(
            "--fact",
            default=ENRICHED_FACT,
            help="view or table that the analysis reads",
        )
    if command == "run":
        add(
            "--from-scratch",
            action="store_true",
            help="also redo the stages that are stored",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabcarbon", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: as set by spark-submit)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for command, help_text in _STAGE_COMMANDS.items():
        stage = subparsers.add_parser(command, help=help_text)
        _add_warehouse_options(stage)
        _add_period_options(stage)
        _add_stage_options(stage, command)
        stage.set_defaults(action=_run_stages)

    reissue = subparsers.add_parser(
        "reissue", help="replace yellow months with republished files"
    )
    _add_warehouse_options(reissue)
    reissue.add_argument(
        "--rows", required=True, help="Parquet with source_month and revision"
    )
    reissue.set_defaults(action=_run_reissue)

    compact = subparsers.add_parser("compact", help="merge the small files of a table")
    compact.add_argument("table")
    _add_warehouse_options(compact)
    compact.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    compact.set_defaults(action=_run_compaction)

    leftovers = subparsers.add_parser(
        "leftovers", help="list the folders that no table uses"
    )
    _add_warehouse_options(leftovers)
    leftovers.set_defaults(action=_list_leftovers)

    stream = subparsers.add_parser(
        "stream", help="keep a table current while files arrive"
    )
    stream.add_argument("job", choices=[*_PLAIN_STREAMS, *_CO2_STREAMS])
    _add_warehouse_options(stream)
    _add_period_options(stream)
    stream.add_argument(
        "--inbox", required=True, help="folder with subfolders yellow and green"
    )
    stream.add_argument(
        "--every", help='interval such as "5 minutes" (default: catch up and stop)'
    )
    stream.set_defaults(action=_run_stream)

    query = subparsers.add_parser("query", help="run one query")
    query.add_argument("name", choices=get_available_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder with the input tables")
    query.add_argument(
        "--output", help="new folder for the result as Parquet (default: show it)"
    )
    query.set_defaults(action=_run_query)

    subparsers.add_parser("list", help="list the queries")
    return parser


def _run_stages(spark: SparkSession, args: argparse.Namespace) -> None:
    options = vars(args)
    settings = Settings(
        source_dir=options.get("source"),
        period=Period.of_months(args.first_month, args.last_month),
        resume_from={
            s: month for s in SERVICES if (month := options.get(f"resume_{s.colour}"))
        },
        drop_duplicates=options.get("drop_duplicates", False),
        drop_raw=options.get("drop_raw", False),
        store_fact=options.get("store_fact", False),
        fact_name=options.get("fact", ENRICHED_FACT),
    )
    warehouse = Warehouse(spark, args.warehouse, args.database)
    if args.command == "run":
        report = run_all(warehouse, settings, args.from_scratch)
    else:
        report = run_stage(warehouse, args.command, settings)
    report.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_reissue(spark: SparkSession, args: argparse.Namespace) -> None:
    apply_reissues(
        Warehouse(spark, args.warehouse, args.database), spark.read.parquet(args.rows)
    )


def _run_compaction(spark: SparkSession, args: argparse.Namespace) -> None:
    compact_table(
        Warehouse(spark, args.warehouse, args.database), args.table, args.rows_per_file
    )


def _list_leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Warehouse.open(spark, args.warehouse, args.database).leftovers():
        print(folder)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse, args.database)
    df = trip_stream(
        spark, {service: f"{args.inbox}/{service.colour}" for service in SERVICES}
    )
    period = Period.of_months(args.first_month, args.last_month)
    if args.job in _CO2_STREAMS:
        # Checkpoint the lookup table so the stream keeps running if a load overwrites its files.
        emission_factors = checkpoint(warehouse.read(LOOKUP_TABLE))
        query = _CO2_STREAMS[args.job](
            df, emission_factors, warehouse, period, args.every
        )
    else:
        query = _PLAIN_STREAMS[args.job](df, warehouse, period, args.every)
    query.awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = get_available_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        sorted_queries = sorted(get_available_queries().items())
        print(
            "\n".join(
                f"{name:28}{inspect.getdoc(query)}" for name, query in sorted_queries
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    logging.getLogger("cabcarbon").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or get_session(args.master), args)
    except (
        AnalysisException,
        FileExistsError,
        MissingTableError,
        NoReadableMonthError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
