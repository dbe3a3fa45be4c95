"""The command line: fill and load tables, run the check suite, a single query or a streaming job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from twinsift.arguments import positive_count
from twinsift.jobs import loading, publishing
from twinsift.jobs.check_suite import check_tables
from twinsift.jobs.loading import ID_COLUMNS, LoadMode
from twinsift.operators.fuzzy import firstname_matches
from twinsift.queries import (
    checks,
    estimates,
    learned,
    loads,
    matching,
    persons,
    reports,
    streams,
    upkeep,
)
from twinsift.session import build_session, create_local_session
from twinsift.sources.json_lines import (
    DOCUMENT_LINE_FIELDS,
    PASSENGER_LINE_FIELDS,
    write_json_lines,
)
from twinsift.sources.schemas import (
    FULL_NAME_SCHEMA,
    PASSENGER_DOCUMENTS_SCHEMA,
    PASSENGERS_SCHEMA,
    TABLE_SCHEMAS,
)
from twinsift.sources.stored_table import StoredTable
from twinsift.sources.synthetic import generate_name_dictionary
from twinsift.sources.tables import read_with_schema, read_registry_table
from twinsift.streaming import changes, lines, registrations, timed
from twinsift.streaming.replay import read_feed

_LINE_FORMATS = {"passengers": PASSENGER_LINE_FIELDS, "documents": DOCUMENT_LINE_FIELDS}
_STREAM_JOBS = {
    "ingest": lines.PassengerLineIngest,
    "two-feeds": lines.TwoFeedPassportDuplicates,
    "name-duplicates": registrations.NameDuplicates,
    "firstname-pairs": registrations.FirstnamePairs,
    "first-registrations": registrations.FirstRegistrations,
    "screen": registrations.RegistrationScreen,
    "repeats": timed.RepeatRegistrations,
    "daily-rate": timed.DailyDuplicateRate,
    "changes": changes.DuplicatesUnderChanges,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("twinsift").setLevel(logging.INFO)
    try:
        options.action(options)
    except (ValueError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the query modules, by name."""
    return {
        name: function
        for module in (
            checks,
            matching,
            persons,
            reports,
            estimates,
            learned,
            loads,
            upkeep,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="twinsift", description="Find duplicate people in a passenger registry."
    )
    parser.add_argument(
        "--local",
        type=positive_count,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    parser.add_argument("--memory", default="8g", help="memory for --local")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    _add_load_arguments(command(_generate), command(_load), command(_ingest))
    _add_publish_arguments(command(_publish))
    _add_check_arguments(
        command(_check), command(_firstnames), command(_query), command(_stream)
    )
    command(_list)
    return parser


def _add_load_arguments(
    generate: argparse.ArgumentParser,
    load: argparse.ArgumentParser,
    ingest: argparse.ArgumentParser,
) -> None:
    generate.add_argument(
        "-r",
        "--rows",
        type=positive_count,
        default=loading.DEFAULT_ROWS,
        help="passengers",
    )
    generate.add_argument(
        "--dictionary", help="table of known names; without it, names are invented"
    )
    generate.add_argument("--seed", type=int, default=0)
    generate.add_argument(
        "--typo-rate",
        type=float,
        default=0.0,
        help="share of name values that get a typo",
    )
    load.add_argument("--data", required=True, help="folder of the two input tables")
    for writer in (generate, load):
        writer.add_argument(
            "--output", required=True, help="folder of the two stored tables"
        )
        writer.add_argument("-b", "--batch", type=positive_count, help="rows per batch")
        modes = writer.add_mutually_exclusive_group()
        for mode in (LoadMode.DROP, LoadMode.TRUNCATE):
            modes.add_argument(
                f"--{mode}",
                dest="mode",
                action="store_const",
                const=mode,
                help=f"{mode} tables first",
            )
        writer.set_defaults(mode=LoadMode.APPEND)

    ingest.add_argument("kind", choices=_LINE_FORMATS)
    ingest.add_argument("--lines", required=True, help="file or folder of JSON lines")
    ingest.add_argument("--table", required=True, help="stored table to append to")


def _add_publish_arguments(publish: argparse.ArgumentParser) -> None:
    publish.add_argument("--table", required=True, help="stored table")
    targets = publish.add_mutually_exclusive_group(required=True)
    targets.add_argument("--name", help="name to give it in the catalog")
    targets.add_argument("--output", help="new folder for plain Parquet")


def _column_names(text: str) -> dict[str, str]:
    names = dict(pair.strip().split("=", 1) for pair in text.split(","))
    if unknown := names.keys() - {
        *PASSENGERS_SCHEMA.names,
        *PASSENGER_DOCUMENTS_SCHEMA.names,
    }:
        raise argparse.ArgumentTypeError(f"no check reads {', '.join(sorted(unknown))}")
    return names


def _add_check_arguments(
    check: argparse.ArgumentParser,
    firstnames: argparse.ArgumentParser,
    query: argparse.ArgumentParser,
    stream: argparse.ArgumentParser,
) -> None:
    for reader in (check, firstnames):
        reader.add_argument(
            "--passengers",
            required=True,
            help="stored table, Parquet path or catalog:NAME",
        )
        reader.add_argument(
            "--columns",
            type=_column_names,
            help="your names for columns: firstname=given_name,...",
        )
    check.add_argument(
        "--documents", help="likewise; without it, only the checks on names run"
    )
    check.add_argument(
        "--output",
        required=True,
        help="folder for the results; the same folder resumes a stopped run",
    )
    check.add_argument(
        "-c", "--cases", help="comma-separated case numbers; all by default"
    )

    firstnames.add_argument("--max-distance", type=int, required=True)

    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the registry's tables")
    query.add_argument(
        "--store", help="folder in which to keep the tables that the query writes"
    )

    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--data",
        required=True,
        help="folder of the tables and of one landing folder per feed",
    )
    stream.add_argument(
        "--store", required=True, help="folder of the job's tables and checkpoints"
    )
    stream.add_argument(
        "--every",
        help="keep running, with this time between batches, such as '1 minute'",
    )

    for reporter in (firstnames, query, stream):
        reporter.add_argument(
            "--output",
            help="new folder for JSON lines; without it, the first rows are shown",
        )


def _generate(options: argparse.Namespace) -> None:
    """Fill the passengers and documents tables with synthetic people."""
    if options.dictionary:
        dictionary = read_with_schema(
            _create_session(options),
            options.dictionary,
            TABLE_SCHEMAS["name_dictionary"],
        )
    else:
        dictionary = generate_name_dictionary(_create_session(options))
    loading.generate(
        dictionary,
        options.output,
        options.rows,
        options.batch,
        options.mode,
        options.seed,
        options.typo_rate,
    )


def _load(options: argparse.Namespace) -> None:
    """Load the passengers and documents tables. Repeating a load in batches, without a mode, resumes it."""
    spark = _create_session(options)
    tables = loading.registry_tables(spark, options.output)
    sources = {name: read_registry_table(spark, options.data, name) for name in tables}
    for table in tables.values():
        loading.prepare_table(table, options.mode)
    for name, table in tables.items():
        if options.batch:
            for number in loading.load_in_batches(
                table, sources[name], ID_COLUMNS[name], options.batch
            ):
                print(f"{name}: batch {number} is complete")
        else:
            loading.load(table, sources[name])
    loading.log_contents(tables)


def _ingest(options: argparse.Namespace) -> None:
    """Append the valid JSON lines to a table and quarantine the others."""
    fields = _LINE_FORMATS[options.kind]
    table, quarantine = loading.ingest_files(
        _create_session(options), options.lines, fields, options.table
    )
    loading.log_contents({table.path: table, quarantine.path: quarantine})


def _publish(options: argparse.Namespace) -> None:
    """Write a stored table's current rows as plain Parquet, under a catalog name or into a folder."""
    table = StoredTable.at(_create_session(options), options.table)
    if table is None:
        raise ValueError(f"{options.table} is not a stored table")
    if options.name:
        print(publishing.publish(table, options.name))
    else:
        publishing.export(table, options.output)


def _check(options: argparse.Namespace) -> None:
    """Run the numbered duplicate checks and write each result as JSON lines."""
    tables = options.passengers, options.documents
    outcomes = check_tables(
        _create_session(options),
        *tables,
        options.output,
        options.columns,
        options.cases,
    )
    layout = "{:>4}  {:38}{:>14}{:>14}{:>5}{:>10}"
    print(layout.format("case", "check", "rows", "records", "run", "seconds"))
    for *figures, seconds, missing in outcomes:
        if missing:
            print(f"{figures[0]:>4}  {figures[1]:38}needs {missing}")
        else:
            print(layout.format(*figures, f"{seconds:.1f}"))
    if outcomes and all(outcome.missing_columns for outcome in outcomes):
        raise ValueError(
            "the tables lack columns for every selected check; name yours with --columns"
        )


def _firstnames(options: argparse.Namespace) -> None:
    """Run the first-name check on any passengers table with any distance limit."""
    passengers = read_with_schema(
        _create_session(options), options.passengers, FULL_NAME_SCHEMA, options.columns
    )
    _write_or_show(firstname_matches(passengers, options.max_distance), options.output)


def _query(options: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    query = discover_queries()[options.name]
    if options.store and "output" not in inspect.signature(query).parameters:
        raise ValueError(f"{options.name} has nothing to store")
    storing = {"output": options.store} if options.store else {}
    _write_or_show(
        query(_create_session(options), options.data, **storing), options.output
    )


def _stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job. Without --every, it takes in what has landed and stops."""
    spark = _create_session(options)
    kind = _STREAM_JOBS[options.job]
    job = kind(
        spark,
        options.store,
        *(read_registry_table(spark, options.data, name) for name in kind.tables),
    )
    feeds = [
        read_feed(spark, f"{options.data}/{name}", TABLE_SCHEMAS[name])
        for name in kind.feeds
    ]
    if options.every:
        job.start(*feeds, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(*feeds)
    _write_or_show(job.result(), options.output)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in discover_queries().items():
        print(f"{name:40}{inspect.getdoc(function).splitlines()[0]}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return (
        create_local_session(options.local, options.memory)
        if options.local
        else build_session()
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        write_json_lines(result, output)
    else:
        result.show(truncate=False)
