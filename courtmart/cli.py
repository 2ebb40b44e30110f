"""Command-line interface for running layer loads, queries, streams, the export and ad hoc SQL on stored tables."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtmart.datasets import queries as datasets
from courtmart.matching import queries as matching
from courtmart.models import queries as models
from courtmart.pages.fetches import Only
from courtmart.plans import queries as plans
from courtmart.plans.export import export_star
from courtmart.plans.runs import Mart
from courtmart.plans.transform import read_archived_staging
from courtmart.reports import queries as reports
from courtmart.session import build_session
from courtmart.sources.landed import Landed
from courtmart.storage.database import URL_SETTING, Database
from courtmart.storage.tables import Area
from courtmart.streaming import queries as streaming
from courtmart.streaming.games import LiveMatches, Scoreboard
from courtmart.streaming.shots import ChartShots, FactFeed, WeeklyShooting

LAYERS = ("staging", "transform", "warehouse")
STREAMS = {
    job.name: job
    for job in (ChartShots, FactFeed, LiveMatches, Scoreboard, WeeklyShooting)
}
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, datasets, matching, reports, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    mart = Mart(Area(spark, options.store))
    landing_zone = Landed(spark, options.landed)
    loaders = {
        "staging": lambda: mart.staging.run(
            landing_zone, options.season, options.max_games
        ),
        "transform": mart.run_transform,
        "warehouse": mart.run_warehouse,
    }
    counts = {
        layer: load()
        for layer, load in loaders.items()
        if layer in (options.layer or LAYERS)
    }
    if options.plays:
        counts["plays"] = mart.run_plays(landing_zone, options.max_games)
    return mart.report(**counts)


def _load_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    team_names = Landed(spark, options.landed).read("team_names")
    return Mart(Area(spark, options.store)).run_files(
        options.feeds, options.team_file, team_names
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    mart = Mart(Area(spark, options.store))
    transform_counts = mart.run_transform(
        read_archived_staging(Landed(spark, options.landed))
    )
    return mart.report(transform=transform_counts, warehouse=mart.run_warehouse())


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    results_area = Area(spark, options.store).child("results")
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    query_kwargs = {"area": results_area} if "area" in parameters else {}
    page_filter = Only(options.team, options.season, options.date)
    if "only" in parameters:
        query_kwargs["only"] = page_filter
    elif (
        "season" in parameters
        and len(page_filter.seasons) == 1
        and not (page_filter.teams or page_filter.dates)
    ):
        query_kwargs["season"] = options.season[0]
    elif page_filter.teams or page_filter.seasons or page_filter.dates:
        raise SystemExit(f"{options.name} cannot be narrowed in that way")
    results_area.keep(options.name, query(spark, options.landed, **query_kwargs))
    return results_area.read(options.name)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    landing_zone = Landed(spark, options.landed)
    job_class = STREAMS[options.name]
    area = Mart(Area(spark, options.store)).warehouse.area
    job = (
        LiveMatches(area, landing_zone.read("team_names"))
        if job_class is LiveMatches
        else job_class(area)
    )
    job.start(
        landing_zone.stream(job.source, options.files_per_batch), options.every
    ).awaitTermination()
    return job.result()


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return export_star(
        Mart(Area(spark, options.store)).warehouse, Database.configured(spark)
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    area = Area(spark, options.store).child(options.layer)
    for name in area.table_names():
        area.read(name).createOrReplaceTempView(name)
    return spark.sql(options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="list the queries and what they return"
    ).set_defaults(run=None)

    def add_command(
        name: str, handler: Callable, summary: str, reads_landed: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--store", required=True, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        if reads_landed:
            subparser.add_argument(
                "--landed", required=True, help="folder of the landed tables"
            )
        return subparser

    load = add_command(
        "load", _load, "take feeds, team file and pages into the warehouse"
    )
    load.add_argument(
        "--season",
        type=int,
        default=plans.SEASON,
        help="the season whose rosters are staged",
    )
    load.add_argument(
        "--layer",
        action="append",
        choices=LAYERS,
        help="run only this layer; may be repeated",
    )
    load.add_argument("--max-games", type=int, help="stage only the earliest games")
    load.add_argument(
        "--plays", action="store_true", help="also stage and clean the play-by-play"
    )

    load_files = add_command(
        "load-files",
        _load_files,
        "take raw JSON schedules and a team file into the warehouse",
    )
    load_files.add_argument(
        "--feeds",
        required=True,
        help="folder of JSON downloads, with a subfolder per site",
    )
    load_files.add_argument("--team-file", required=True)

    add_command(
        "backfill", _backfill, "take what earlier staging runs left into the warehouse"
    )

    query = add_command(
        "query", _query, "run a query and store its result and rejects under results/"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    for name, arg_type in (
        ("team", str),
        ("season", int),
        ("date", datetime.date.fromisoformat),
    ):
        query.add_argument(
            f"--{name}",
            type=arg_type,
            action="append",
            default=[],
            help=f"only this {name}; repeatable",
        )

    stream = add_command(
        "stream", _stream, "keep a warehouse table current as input lands"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    add_command(
        "export",
        _export,
        f"publish the star schema to the database in {URL_SETTING}",
        reads_landed=False,
    )

    sql = add_command(
        "sql",
        _sql,
        "run Spark SQL over the stored tables of one layer",
        reads_landed=False,
    )
    sql.add_argument("statement")
    sql.add_argument("--layer", choices=(*LAYERS, "results"), default="warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courtmart").setLevel(logging.INFO)
    options.run(build_session(), options).show(options.show, truncate=False)
