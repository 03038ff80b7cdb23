"""Command-line interface, run as ``python -m stakeline <command>`` or via ``spark-submit``."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from stakeline.analysis import sketches
from stakeline.errors import StakelineError
from stakeline.operators.history import History
from stakeline.plans import backfill, build
from stakeline.plans.discover import discover
from stakeline.plans.merge import merge_new_loads
from stakeline.plans.project import Project
from stakeline.plans.pull import pull
from stakeline.plans.refresh import refresh
from stakeline.plans.status import profile_columns, status
from stakeline.runtime.scratch import temporary_tables
from stakeline.runtime.session import get_or_create_session
from stakeline.sources.registry import read_registry
from stakeline.sources.tables import read_snapshot_tables, read_table
from stakeline.sources.vocabulary import read_vocabulary
from stakeline.streaming.alerts import TransitionAlerts
from stakeline.streaming.monitor import LoadMonitor
from stakeline.streaming.ownership import OwnershipFeatures
from stakeline.streaming.pages import PageIngest
from stakeline.streaming.ratings import ConformedQuality, CurrentAgencies

QUERY_PACKAGES = ("plans", "operators", "analysis", "network", "models", "streaming")
STREAMING_JOBS = {
    job.name: job
    for job in (
        PageIngest,
        ConformedQuality,
        CurrentAgencies,
        OwnershipFeatures,
        TransitionAlerts,
        LoadMonitor,
    )
}
MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--project": {
        "required": True,
        "help": "folder of the snapshot store and all outputs",
    },
    "--data": {"required": True, "help": "folder of the landed input tables"},
    "--files": {
        "required": True,
        "help": "folder of <source_key>__<date>.parquet files",
    },
    "--registry": {
        "help": "JSON file of sources, in place of the source_registry table"
    },
    "--vocabulary": {
        "help": "JSON file of phrases and header aliases, which the project keeps"
    },
    "--pull-date": {
        "type": dt.date.fromisoformat,
        "help": "use only this date's catalogs",
    },
    "--max-pages": {
        "type": int,
        "default": 0,
        "help": "pages per dataset; 0 means all",
    },
    "--replace-complete": {
        "action": "store_true",
        "help": "let a capped pull replace a full one",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail instead of skipping what is unusable",
    },
    "--out": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "--interval": {
        "help": "such as '10 minutes'; without it the job ends when it has caught up"
    },
    "job": {"choices": STREAMING_JOBS, "help": "the table to keep current"},
    "name": {"help": "one of the names that the list command prints"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stakeline").setLevel(logging.INFO)
    try:
        with temporary_tables():
            args.run(args)
    except StakelineError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"stakeline.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    catalog_options = ["--project", "--data", "--registry", "--pull-date", "--strict"]
    pull_options = ["--max-pages", "--replace-complete", "--vocabulary"]
    commands = {
        "refresh": (_refresh, [*catalog_options, *pull_options]),
        "discover": (_discover, catalog_options),
        "pull": (_pull, ["--project", "--data", *pull_options]),
        "build": (_build, ["--project", "--vocabulary"]),
        "status": (_status, ["--project"]),
        "profile": (_profile, ["--project"]),
        "merge": (_merge, ["--project", "--data", "--vocabulary"]),
        "sketch": (_sketch, ["--project"]),
        "stream": (_stream, ["job", "--project", "--interval", "--vocabulary"]),
        "build-archive": (
            _build_archive,
            ["--project", "--data", "--strict", "--vocabulary"],
        ),
        "import-tables": (_import_tables, ["--project", "--data"]),
        "import-files": (_import_files, ["--project", "--files"]),
        "query": (_query, ["name", "--data", "--out"]),
        "list": (_list, []),
    }
    parser = argparse.ArgumentParser(prog="stakeline")
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (handler, options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _refresh(args: argparse.Namespace) -> None:
    """Discover, pull and build in one go."""
    project = _open_project(args)
    tables = (*_read_catalog_inputs(args), _read_input_table(args, "api_pages"))
    refresh(project, *tables, args.max_pages, args.strict, args.replace_complete)
    _show(build.read_summary(project))


def _discover(args: argparse.Namespace) -> None:
    """Resolve the registered sources to dataset ids and save them."""
    _show(discover(_open_project(args), *_read_catalog_inputs(args), args.strict))


def _pull(args: argparse.Namespace) -> None:
    """Store the landed pages of the saved dataset ids as snapshots."""
    project = _open_project(args)
    pages = _read_input_table(args, "api_pages")
    fields = project.vocabulary().fields
    replace_complete = args.replace_complete
    _show(
        pull(project, pages, args.max_pages, fields, replace_complete=replace_complete)
    )


def _build(args: argparse.Namespace) -> None:
    """Publish the panel and its summary from the stored snapshots."""
    project = _open_project(args)
    build.build_from_store(project)
    _show(build.read_summary(project))


def _status(args: argparse.Namespace) -> None:
    """Show what the store holds and whether the panel is built."""
    _show(status(_open_project(args)))


def _profile(args: argparse.Namespace) -> None:
    """Show how full and how varied the stored columns are, newest snapshot first."""
    profile = profile_columns(_open_project(args).store)
    _show(profile.orderBy(desc("snapshot_date"), "source_key", "column_name"))


def _merge(args: argparse.Namespace) -> None:
    """Merge the rows loaded since the last merge into the panel, and publish it."""
    project = _open_project(args)
    merged = merge_new_loads(project, History.from_tables(project.spark, args.data))
    _show(merged.groupBy("change_kind").count())


def _sketch(args: argparse.Namespace) -> None:
    """Merge newly stored rosters into the project's sketches of distinct owners."""
    project = _open_project(args)
    _show(
        sketches.approx_distinct_owners(
            sketches.merge_new_rosters(project, project.history())
        )
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the files that land in the project's inbox."""
    job = STREAMING_JOBS[args.job](_open_project(args))
    job.start(args.interval).awaitTermination()


def _build_archive(args: argparse.Namespace) -> None:
    """Publish the panel and its summary from archived releases."""
    project = _open_project(args)
    archive = _read_input_table(args, "archive_rows")
    build.build_from_archive(project, archive, args.strict)
    _show(build.read_summary(project))


def _import_tables(args: argparse.Namespace) -> None:
    """Copy the landed snapshots, measure periods, scores and reviews into the project."""
    project = _open_project(args)
    snapshots = read_snapshot_tables(project.spark, args.data)
    backfill.import_snapshot_tables(project.store, snapshots)
    backfill.import_side_tables(project, args.data)
    _status(args)


def _import_files(args: argparse.Namespace) -> None:
    """Copy snapshots kept as one Parquet file each into the store."""
    backfill.import_snapshot_files(_open_project(args).store, args.files)
    _status(args)


def _query(args: argparse.Namespace) -> None:
    """Run a query over the landed tables, or an analysis over a project's store."""
    queries = discover_queries()
    if args.name not in queries:
        raise StakelineError(
            f"There is no query {args.name!r}. The list command names them."
        )
    result = queries[args.name](get_or_create_session(), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        _show(result)


def _list(args: argparse.Namespace) -> None:
    """Name and describe every query."""
    for name, query in discover_queries().items():
        print(f"{name:30} {query.__doc__}")


def _open_project(args: argparse.Namespace) -> Project:
    project = Project(get_or_create_session(), args.project)
    if getattr(args, "vocabulary", None):
        project.save_vocabulary(read_vocabulary(project.spark, args.vocabulary))
    return project


def _read_input_table(args: argparse.Namespace, name: str) -> DataFrame:
    return read_table(get_or_create_session(), args.data, name)


def _read_catalog_inputs(args: argparse.Namespace) -> tuple[DataFrame, DataFrame]:
    documents = _read_input_table(args, "catalog_docs")
    if args.pull_date:
        documents = documents.where(col("pull_date") == args.pull_date)
    if args.registry:
        return read_registry(documents.sparkSession, args.registry), documents
    return _read_input_table(args, "source_registry"), documents


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
