"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from ambit.jobs.cluster_tables import cluster_and_label, refresh_centers
from ambit.jobs.clustering_report import direct_report, two_round_report
from ambit.jobs.ingest import ingest_points, ingest_transactions
from ambit.jobs.popularity_tables import upsert_transaction_files
from ambit.jobs.retail_report import retail_report
from ambit.operators.retail.purchases import audit_lines
from ambit.session import NARROW_ROW_SETTINGS, build_session
from ambit.sources.lines import open_lines
from ambit.sources.store import Store
from ambit.sources.transactions import parse_transactions
from ambit.streaming.points import file_coreset_stream
from ambit.streaming.retail import ingest_stream, leaderboard_stream
from ambit.streaming.runner import StreamJob


def _make_int_parser(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


_ARGUMENTS = {
    "path": {
        "help": "a text file, folder or pattern, or a table of lines ending in .parquet"
    },
    "table": {"help": "a Parquet table with point_id and vec"},
    "output": {"help": "the folder that holds the job's tables"},
    "n_shares": {
        "type": _make_int_parser(1),
        "metavar": "K",
        "help": "shares of the customers in the two-stage count",
    },
    "h": {
        "type": _make_int_parser(0),
        "metavar": "H",
        "help": "number of top products; in a report, 0 lists all",
    },
    "country": {"help": "a country exactly as the files spell it, or 'all'"},
    "k": {"type": _make_int_parser(1), "help": "most centers"},
    "z": {"type": _make_int_parser(0), "help": "outliers to ignore"},
    "n_buckets": {
        "type": _make_int_parser(1),
        "metavar": "L",
        "help": "buckets, each reduced to k+z+1 points",
    },
    "size": {"type": _make_int_parser(1), "help": "picks per file"},
    "dimension": {"type": _make_int_parser(1), "help": "coordinates per point"},
    "--dimension": {
        "type": _make_int_parser(1),
        "help": "coordinates per point (default: the most frequent count)",
    },
    "--skip-unreadable": {
        "action": "store_true",
        "help": "skip unreadable lines instead of stopping",
    },
    "--every": {
        "help": "keep running with this interval, such as '1 minute' (default: catch up and stop)"
    },
}


def _run_retail(spark: SparkSession, **arguments) -> Iterable[str]:
    """Report the products with the most distinct buyers."""
    return retail_report(spark, **arguments).text()


def _run_direct(spark: SparkSession, **arguments) -> Iterable[str]:
    """Find k centers ignoring z outliers by searching all points."""
    return direct_report(spark, **arguments).text()


def _run_two_round(spark: SparkSession, **arguments) -> Iterable[str]:
    """Find k centers ignoring z outliers through weighted coresets."""
    return two_round_report(spark, **arguments).text()


def _run_audit(spark: SparkSession, path: str, country: str) -> Iterable[str]:
    """Tell for each transaction file what a strict run would keep and where it would stop."""
    audit_df = audit_lines(parse_transactions(open_lines(spark, path).lines()), country)
    yield "\t".join(audit_df.columns)
    yield from (
        "\t".join(map(str, row))
        for row in audit_df.orderBy("file_name").toLocalIterator()
    )


def _run_ingest_transactions(spark: SparkSession, **arguments) -> Iterable[str]:
    """Load transaction files into a typed table and a quarantine."""
    return _format_row_counts(ingest_transactions(spark, **arguments))


def _run_ingest_points(spark: SparkSession, **arguments) -> Iterable[str]:
    """Load point files into a point table and a quarantine."""
    return _format_row_counts(ingest_points(spark, **arguments))


def _run_merge_popularity(spark: SparkSession, **arguments) -> Iterable[str]:
    """Merge transaction files into stored pair and popularity tables."""
    outcome_counts_df = (
        upsert_transaction_files(spark, **arguments).groupBy("outcome").count()
    )
    return [
        f"{outcome}: {count} products"
        for outcome, count in sorted(outcome_counts_df.collect())
    ]


def _run_label(spark: SparkSession, table: str, **arguments) -> Iterable[str]:
    """Cluster a point table and publish the centers and every point's label."""
    return _format_row_counts(cluster_and_label(spark.read.parquet(table), **arguments))


def _run_refresh_centers(spark: SparkSession, **arguments) -> Iterable[str]:
    """Summarize new and replaced point files and publish fresh centers."""
    return _format_row_counts(refresh_centers(spark, **arguments))


def _run_stream_transactions(
    spark: SparkSession, path: str, every: str | None, **arguments
) -> Iterable[str]:
    """Load transaction files as they arrive."""
    return _run_streaming_job(
        ingest_stream(open_lines(spark, path).stream(), **arguments), every
    )


def _run_stream_leaderboard(
    spark: SparkSession, path: str, every: str | None, **arguments
) -> Iterable[str]:
    """Keep a country's top products current as transaction files arrive."""
    return _run_streaming_job(
        leaderboard_stream(open_lines(spark, path).stream(), **arguments), every
    )


def _run_stream_coresets(
    spark: SparkSession, path: str, every: str | None, **arguments
) -> Iterable[str]:
    """Store a weighted coreset of every point file that arrives."""
    return _run_streaming_job(
        file_coreset_stream(open_lines(spark, path), **arguments), every
    )


_COMMANDS = {
    "retail": (_run_retail, "n_shares h country path --skip-unreadable"),
    "direct": (_run_direct, "path k z --dimension"),
    "two-round": (_run_two_round, "path k z n_buckets --dimension"),
    "audit": (_run_audit, "path country"),
    "ingest-transactions": (_run_ingest_transactions, "path output"),
    "ingest-points": (_run_ingest_points, "path output --dimension"),
    "merge-popularity": (_run_merge_popularity, "path output"),
    "label": (_run_label, "table k z n_buckets output --dimension"),
    "refresh-centers": (_run_refresh_centers, "path k z dimension output"),
    "stream-transactions": (_run_stream_transactions, "path output --every"),
    "stream-leaderboard": (_run_stream_leaderboard, "path h country output --every"),
    "stream-coresets": (_run_stream_coresets, "path size dimension output --every"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv`` and print its report. Exit before starting Spark on invalid arguments."""
    parser = argparse.ArgumentParser(
        prog="ambit", description="Product reach and k-center clustering on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    arguments = vars(parser.parse_args(argv))
    try:
        for line in arguments.pop("run")(
            build_session("ambit", settings=NARROW_ROW_SETTINGS), **arguments
        ):
            print(line)
    except (AnalysisException, SparkRuntimeException) as error:
        # A missing path or malformed line needs only the error message, not a traceback.
        parser.exit(1, f"ambit: {error.getMessage()}\n")
    except ValueError as validation_error:
        parser.exit(1, f"ambit: {validation_error}\n")


def _run_streaming_job(job: StreamJob, every: str | None) -> Iterable[str]:
    if every is None:
        return _format_row_counts(job.catch_up())
    job.start(every).awaitTermination()
    return []


def _format_row_counts(store: Store) -> Iterable[str]:
    return [f"{table}: {store.read(table).count()} rows" for table in store]
