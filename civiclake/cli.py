"""Load, clean and analyse a city's service requests."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from civiclake.jobs.ingest import MONTHS_PER_COMMIT, ingest_range, parse_day
from civiclake.jobs.warehouse import Warehouse
from civiclake.operators.pages import PAGE_SIZE
from civiclake.plans.catalog import QUERIES
from civiclake.session import build_session
from civiclake.sources.landing import LandingZone
from civiclake.sources.portal import Portal

_MAX_DISPLAY_ROWS = 200
_QUERY_OPTIONS = ("target", "portal", "as_of")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("civiclake").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civiclake", description=__doc__)
    commands = parser.add_subparsers(required=True)
    as_of_kwargs = {
        "type": datetime.fromisoformat,
        "help": 'the ISO time to take for "now"',
    }

    ingest = commands.add_parser("ingest", help="backfill a period into a landing zone")
    ingest.set_defaults(run=_run_ingest)
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--portal", type=Portal, help="the URL of the portal's CSV endpoint"
    )
    source.add_argument("--table", help="a Parquet table with the 41 landing columns")
    ingest.add_argument("--landing", required=True, help="the landing zone's folder")
    ingest.add_argument(
        "--start",
        required=True,
        type=_validate_day,
        help="first day, as day/month/year",
    )
    ingest.add_argument(
        "--end", required=True, type=_validate_day, help="first day that is not loaded"
    )
    ingest.add_argument(
        "--force", nargs="*", default=[], type=_parse_month, help="months, as yyyy-mm"
    )
    ingest.add_argument(
        "--loose-page-size", type=int, default=PAGE_SIZE, help="of existing pages"
    )
    ingest.add_argument("--months-per-commit", type=int, default=MONTHS_PER_COMMIT)

    refresh = commands.add_parser(
        "refresh", help="rebuild the warehouse from a landing zone"
    )
    refresh.set_defaults(run=_run_refresh)
    refresh.add_argument("--landing", required=True, help="the landing zone's folder")
    refresh.add_argument("--warehouse", required=True, help="the folder for the tables")
    refresh.add_argument(
        "--database", help="the catalog's database for the published tables"
    )
    refresh.add_argument("--as-of", **as_of_kwargs)

    query = commands.add_parser("query", help="run a ready-made query on an extract")
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--extract", required=True, help="the folder with the input tables"
    )
    query.add_argument(
        "--output", help="a new folder for the result; without it rows are shown"
    )
    query.add_argument(
        "--target", help="the folder for the tables that the query stores"
    )
    query.add_argument(
        "--portal", type=Portal, help="the URL of the portal's CSV endpoint"
    )
    query.add_argument("--as-of", **as_of_kwargs)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _validate_day(text: str) -> str:
    try:
        parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _run_ingest(options: argparse.Namespace) -> None:
    spark = build_session()
    months = ingest_range(
        options.portal or spark.read.parquet(options.table),
        LandingZone(spark, options.landing),
        options.start,
        options.end,
        force=options.force,
        loose_page_size=options.loose_page_size,
        months_per_commit=options.months_per_commit,
    )
    months.show(_MAX_DISPLAY_ROWS)


def _run_refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    zone = LandingZone(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse, options.database)
    warehouse.refresh(zone, options.as_of).summary().show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(options, name))
    }
    try:
        inspect.signature(query).bind(None, options.extract, **query_kwargs)
    except TypeError as error:
        raise SystemExit(f"{options.name}: {error}") from error
    result = query(build_session(), options.extract, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _list_queries(options: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:32} {inspect.getdoc(query)}" for name, query in QUERIES.items()
        )
    )
