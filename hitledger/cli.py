"""The command line: ``python -m hitledger --help``."""

import argparse
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from hitledger.jobs import analysis, load, retention
from hitledger.plans.catalog import QUERIES
from hitledger.sources.store import Store
from hitledger.streaming import alerts, ingest, traffic
from hitledger.streaming.feed import Feed

FEED_JOBS = {
    "requests": ingest.CleanRequests,
    "health": ingest.FeedHealth,
    "statuses": traffic.StatusWindows,
    "daily": traffic.DailyRequestsPerHost,
    "endpoints": traffic.TopEndpoints,
    "sessions": traffic.HostSessions,
    "alerts": alerts.NotFoundAlerts,
    "recovery": alerts.ErrorRecovery,
}


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("hitledger").setLevel(logging.INFO)
    result = args.command(args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=80)


def list_queries(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{query.topic:12} {name:31} {query.purpose}")


def run_query(args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of input tables."""
    return QUERIES[args.name].run(_session(), args.data_dir)


def analyse(args: argparse.Namespace) -> DataFrame:
    """Give all standard reports on a folder of log files."""
    reports = analysis.analyse_logs(_session(), args.folder, args.pattern).reports
    return reports.orderBy("report", col("item").try_cast("int"), desc("amount"))


def load_logs(args: argparse.Namespace) -> DataFrame:
    """Add a folder of log files to a store's request table; files loaded before are replaced."""
    store = Store(_session(), args.store)
    load.load_request_table(store, args.folder, args.pattern)
    return load.load_summary(store).orderBy("target", "log_date")


def expire(args: argparse.Namespace) -> DataFrame:
    """Fold the loaded requests before a cutoff, such as 2024-02-01, into hourly totals."""
    store = Store(_session(), args.store)
    retention.expire_requests(store, args.cutoff, load.REQUESTS)
    for folder in store.retired_folders(load.REQUESTS):
        print(f"No longer in the table, but on disk until you purge it: {folder}")
    return retention.retention_summary(store, load.REQUESTS).orderBy(
        "hour_start", "status"
    )


def follow(args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on a feed folder, until it has caught up or, with --every, for good."""
    feed = Feed(args.feed, args.max_disorder)
    job = FEED_JOBS[args.job](feed, Store(_session(), args.store))
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
    return job.result()


def _session() -> SparkSession:
    return SparkSession.builder.appName("hitledger").getOrCreate()


def _parser() -> argparse.ArgumentParser:
    arguments = {
        "name": {"choices": QUERIES, "metavar": "name"},
        "data_dir": {"help": "folder of the input tables"},
        "folder": {"help": "folder of the log files"},
        "store": {"help": "folder of the stored tables"},
        "cutoff": {"type": datetime.fromisoformat},
        "job": {"choices": FEED_JOBS},
        "feed": {"help": "folder in which the messages arrive"},
        "--pattern": {
            "default": "*.gz",
            "help": "names of the log files (default: *.gz)",
        },
        "--max-disorder": {
            "type": int,
            "help": "seconds by which messages may be out of order",
        },
        "--every": {"help": "interval between batches, such as '1 minute'"},
        "--output": {
            "help": "write the result to this new Parquet folder instead of showing it"
        },
        "--rows": {"type": int, "default": 300, "help": "rows to show (default: 300)"},
    }
    result = ["--output", "--rows"]
    streaming = ["--max-disorder", "--every"]
    commands = {
        "list": (list_queries, []),
        "query": (run_query, ["name", "data_dir", *result]),
        "analyse": (analyse, ["folder", "--pattern", *result]),
        "load": (load_logs, ["folder", "store", "--pattern", *result]),
        "expire": (expire, ["store", "cutoff", *result]),
        "follow": (follow, ["job", "feed", "store", *streaming, *result]),
    }
    parser = argparse.ArgumentParser(
        prog="hitledger", description="Analyse web access logs."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (command, taken) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in taken:
            subparser.add_argument(argument, **arguments[argument])
    return parser
