"""The command line: the study, the stored and streaming jobs, and the ready-made queries."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.votes import VOTE_THRESHOLD
from aislewise.jobs.load import ReviewLoader
from aislewise.jobs.product_totals import ProductTotals
from aislewise.jobs.study import run_report, run_study
from aislewise.jobs.upsert import ReviewStore
from aislewise.plans import inputs
from aislewise.plans.index import QUERIES
from aislewise.session import get_session
from aislewise.sources.json_lines import watch_lines
from aislewise.sources.scratch import clear_scratch, store
from aislewise.sources.tables import load_table, watch_table
from aislewise.streaming.intake import FileIngestion, ReviewDeduplicator
from aislewise.streaming.market import (
    DailyVolume,
    LiveScorecard,
    NewReviewers,
    TrendingProducts,
)
from aislewise.streaming.sessions import ReviewerSessions
from aislewise.streaming.votes import EarlyVotes, VoteThreshold

# Jobs available to the `follow` command: name -> (job class, streaming input tables).
STREAM_JOBS = {
    "first-reviews": (ReviewDeduplicator, ["review_feed"]),
    "scorecard": (LiveScorecard, ["review_feed"]),
    "daily-volume": (DailyVolume, ["review_feed"]),
    "trending": (TrendingProducts, ["review_feed"]),
    "new-reviewers": (NewReviewers, ["review_feed"]),
    "sessions": (ReviewerSessions, ["review_feed"]),
    "vote-threshold": (VoteThreshold, ["vote_readings"]),
    "early-votes": (EarlyVotes, ["review_feed", "vote_readings"]),
}

Action = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _run_study_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the categories and recommend one; write the comparison, audit and chart data."""
    return run_study(
        spark, dict(options.locations), options.output, options.more_than
    ).comparison


def _run_report_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write every figure of one or more categories as one long table."""
    return run_report(spark, dict(options.locations), options.output, options.more_than)


def _run_load_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the valid reviews of these categories into a table and quarantine the other lines."""
    loader = ReviewLoader(spark, options.output)
    loader.load(dict(options.locations))
    return loader.summary()


def _run_watch_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take in the files that have landed in each category's folder since the last run."""
    job = FileIngestion(spark, options.output, options.every)
    job.run(watch_lines(spark, dict(options.locations)))
    return job.result()


def _run_follow_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring a streaming job up to date with the files added to the feed or the vote readings."""
    job_class, tables = STREAM_JOBS[options.job]
    static_inputs = (
        {"archive": inputs.load_archive(spark, options.data_dir)}
        if job_class is NewReviewers
        else {}
    )
    job = job_class(spark, options.output, interval=options.every, **static_inputs)
    job.run(*[watch_table(spark, options.data_dir, table) for table in tables])
    return job.result()


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the feed into the stored reviews, which the first run builds from the archive."""
    review_store = ReviewStore(spark, options.output)
    if not review_store.exists():
        review_store.create(inputs.load_deduped_reviews(spark, options.data_dir))
    review_store.merge(load_table(spark, options.data_dir, "review_feed"))
    return (
        review_store.read()
        .groupBy("category", "action")
        .count()
        .orderBy("category", "action")
    )


def _run_totals_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the feed to the stored product totals, which the first run builds from the archive."""
    totals = ProductTotals(spark, options.output)
    if not totals.exists():
        totals.add_archive(inputs.load_archive(spark, options.data_dir))
    totals.add_feed(load_table(spark, options.data_dir, "review_feed"))
    return totals.read()


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    result = QUERIES[options.name].run(spark, options.data_dir)
    return store(result, options.output) if options.output else result


def _parse_location(argument: str) -> tuple[str, str]:
    category, _, path = argument.partition("=")
    if not category or not path:
        raise argparse.ArgumentTypeError(f"expected CATEGORY=ADDRESS, got {argument!r}")
    return category, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aislewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, action: Action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--show", type=int, default=40, metavar="N", help="rows to print"
        )
        subparser.set_defaults(action=action)
        return subparser

    study = add_command("study", _run_study_command)
    report = add_command("report", _run_report_command)
    load = add_command("load", _run_load_command)
    watch = add_command("watch", _run_watch_command)
    merge = add_command("merge", _merge)
    totals = add_command("totals", _run_totals_command)
    follow = add_command("follow", _run_follow_command)
    query = add_command("query", _run_query_command)

    follow.add_argument("job", choices=STREAM_JOBS)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see `aislewise list`"
    )
    query.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    for subparser in (study, report, load, watch):
        subparser.add_argument(
            "locations", nargs="+", type=_parse_location, metavar="CATEGORY=ADDRESS"
        )
    for subparser in (merge, totals, follow, query):
        subparser.add_argument(
            "data_dir", metavar="DATA_DIR", help="the folder of the tables"
        )
    for subparser in (study, report, load, watch, merge, totals, follow):
        subparser.add_argument("--output", required=True, help="the folder to write to")
    for subparser in (watch, follow):
        subparser.add_argument(
            "--every", metavar="INTERVAL", help='keep running, e.g. "1 minute"'
        )
    for subparser in (study, report):
        subparser.add_argument(
            "--more-than",
            type=int,
            default=VOTE_THRESHOLD,
            metavar="VOTES",
            help="reviews with more votes than this are well voted (default: %(default)s)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.purpose}")
        return
    locations = getattr(options, "locations", [])
    if len(dict(locations)) < len(locations):
        parser.error(
            "give each category one address; a folder or a pattern can cover many files"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    spark = get_session()
    try:
        options.action(spark, options).show(options.show, truncate=80)
    finally:
        clear_scratch(spark)
