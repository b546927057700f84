"""Turn landed files into staging tables, and analyse them."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakestage.feeds import FEEDS
from lakestage.lake import Lake
from lakestage.plans.landing import jobs as landing
from lakestage.plans.landing.routing import find_name_conflicts
from lakestage.plans.pipeline import jobs as pipeline
from lakestage.plans.pipeline.export import (
    export_tables,
    export_landed_files,
    export_structured_files,
)
from lakestage.plans.pipeline.run import reset_checkpoint, run_pipeline
from lakestage.plans.reports import jobs as reports
from lakestage.plans.staging import jobs as staging
from lakestage.plans.staging.database import load_new_files, mirror_staging
from lakestage.plans.staging.loading import RefusedRecordsError
from lakestage.plans.steps import lines as line_steps
from lakestage.plans.steps import loads as load_steps
from lakestage.plans.steps import reports as report_steps
from lakestage.plans.temperatures import jobs as temperatures
from lakestage.plans.tweets import jobs as tweets
from lakestage.session import build_session
from lakestage.sinks.relational import Database
from lakestage.sources.documents import Decoder, each_document, json_tables
from lakestage.sources.tables import read_table
from lakestage.storage import Folder
from lakestage.streaming import jobs as streaming

JDBC_URL_ENV_VAR = "LAKESTAGE_JDBC_URL"

_JOB_MODULES = (pipeline, landing, staging, reports, temperatures, tweets, streaming)
_STEP_MODULES = (report_steps, line_steps, load_steps)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_JOB_MODULES, *_STEP_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _decoder(name: str) -> Decoder:
    try:
        return (
            json_tables if name == "json" else each_document(pkgutil.resolve_name(name))
        )
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_database() -> Database | None:
    url = os.environ.get(JDBC_URL_ENV_VAR)
    return Database(url) if url else None


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake.at(spark, args.zones, args.staging, args.seed)
    for feed in FEEDS:
        if feed.zone in args.redo:
            reset_checkpoint(lake, feed)
    summary = run_pipeline(
        Folder.at(spark, args.landing), lake, args.decoder, strict=args.strict
    )
    summary.show(truncate=False)
    conflicts = find_name_conflicts(lake).select("landed_path", "modified_at", "sha256")
    if n_conflicts := conflicts.count():
        print(
            f"{n_conflicts} file(s) were not loaded, because other bytes hold their name:"
        )
        conflicts.orderBy("modified_at", ascending=False).show(truncate=False)
    if database := _get_database():
        for table, n_rows in mirror_staging(lake, database).items():
            print(f"{table}: {n_rows} rows added to the database")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake.at(spark, args.staging, args.staging)
    files = read_table(spark, args.tables, "structured_files")
    for feed in FEEDS:
        n_files, counts = load_new_files(files, lake, _get_database(), feed)
        print(
            f"{feed.table}: {n_files} new files, {counts.inserted} rows added", end=", "
        )
        print(f"{counts.refused} refused")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    export_tables(
        Lake.at(spark, args.zones, args.staging, args.seed), args.tables, args.decoder
    )


def _pack(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.landing:
        export_landed_files(spark, Folder.at(spark, args.landing), args.tables)
    else:
        export_structured_files(spark, Folder.at(spark, args.structured), args.tables)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    options = {
        "lake": args.zones and Lake.at(spark, args.zones, args.staging, args.seed),
        "decoder": args.decoder,
        "database": _get_database(),
    }
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        args.tables,
        **{k: v for k, v in options.items() if v and k in job_params},
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _add_lake_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--zones", required=required, help="folder of the raw and structured files"
    )
    parser.add_argument(
        "--staging", required=required, help="folder of the stored tables"
    )
    parser.add_argument(
        "--seed", help="folder of Parquet tables that staging starts from"
    )
    parser.add_argument(
        "--decoder",
        type=_decoder,
        required=required,
        help="how reports are read: json, or module:function for a call into your PDF library",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakestage", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser(
        "run", help="take newly landed files all the way to staging"
    )
    run.add_argument("--landing", required=True, help="folder in which files land")
    run.add_argument(
        "--strict", action="store_true", help="stop at a feed with a refused record"
    )
    run.add_argument(
        "--redo",
        action="append",
        default=[],
        choices=[feed.zone for feed in FEEDS],
        help="structure and load all raw files of this kind again",
    )
    _add_lake_options(run, required=True)
    run.set_defaults(action=_run)

    load = commands.add_parser("load", help="load new structured files into a database")
    load.add_argument(
        "--tables", required=True, help="folder that holds structured_files"
    )
    load.add_argument(
        "--staging", required=True, help="folder for its records and the quarantine"
    )
    load.set_defaults(action=_load)

    export = commands.add_parser(
        "export", help="write a lake as the tables that the jobs read"
    )
    export.add_argument(
        "--tables", required=True, help="folder to write the Parquet tables to"
    )
    _add_lake_options(export, required=True)
    export.set_defaults(action=_export)

    pack = commands.add_parser(
        "pack", help="write a folder of files as a table of files"
    )
    pack.add_argument(
        "--tables", required=True, help="folder to write the Parquet table to"
    )
    source = pack.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="folder that becomes landed_files")
    source.add_argument(
        "--structured", help="structured zone that becomes structured_files"
    )
    pack.set_defaults(action=_pack)

    job = commands.add_parser("job", help="run one job on a folder of Parquet tables")
    job.add_argument("name", help="a job from `lakestage list`")
    job.add_argument("--tables", required=True, help="folder of the input tables")
    job.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    _add_lake_options(job, required=False)
    job.set_defaults(action=_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "job" and args.name not in JOBS:
        parser.error(f"there is no job {args.name!r}; see `lakestage list`")
    if args.command == "job" and bool(args.zones) != bool(args.staging):
        parser.error("--zones and --staging go together")
    if args.command == "load" and not _get_database():
        parser.error(f"set {JDBC_URL_ENV_VAR} to the database's JDBC URL")
    logging.basicConfig()
    logging.getLogger("lakestage").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except (FileNotFoundError, RefusedRecordsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
