"""Run the jobs and reports of a lake."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from daybook.analytics.loads import count_rows_by_layer
from daybook.days import Day, day_range, parse_days
from daybook.feeds import FEEDS, USERS, feed_from_toml
from daybook.plans.corrections import rebuild_history, reprocess_quarantine
from daybook.plans.derived import update_derived_tables
from daybook.plans.erasure import (
    IncompleteErasure,
    find_closed_accounts,
    erase_closed_accounts,
)
from daybook.plans.housekeeping import compact, get_load_statuses
from daybook.plans.ingest import LostColumns, ingest, ingest_feeds, land, refine, resume
from daybook.plans.verification import refine_stale_days
from daybook.plans.warehouse import SegmentedPlays, StarSchema
from daybook.queries.catalog import LAKE_REPORTS
from daybook.session import build_session
from daybook.sources.drops import MissingDrop, export_drops, stream_drops
from daybook.sources.lake import Lake
from daybook.spec import DimensionFeed, FactFeed, Feed
from daybook.streaming.layers import StreamedFeed
from daybook.streaming.runner import run_available_now, start


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Exit with 1 for a missing or rejected drop or an incomplete erasure, 2 for invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "through" in args and args.through:
        if len(args.days) > 1 or args.through < args.days[0]:
            parser.error(
                "--through needs a single --snapshot-date that is not after it"
            )
        args.days = day_range(args.days[0], args.through)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    spark = build_session(f"daybook {args.command}", dict(args.conf))
    try:
        args.run(Lake(spark, args.output_dir), args)
    except (MissingDrop, LostColumns, IncompleteErasure) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _ingest(lake: Lake, args: Namespace) -> None:
    """Take drops of one feed through Bronze to Silver and quarantine, and show what each layer got."""
    job = resume if args.resume else ingest
    job(lake, args.feed, args.source, args.days, args.run_time, args.strict)
    count_rows_by_layer(lake.read_layers(args.feed, args.days), args.days).orderBy(
        "snapshot_date"
    ).show(len(args.days))


def _daily(lake: Lake, args: Namespace) -> None:
    """Ingest plays and users, day after day, from SOURCE/<feed>/<day>."""
    ingest_feeds(lake, FEEDS, args.source, args.days, args.run_time)


def _land(lake: Lake, args: Namespace) -> None:
    """Copy drops into Bronze without refining them."""
    land(lake, args.feed, args.source, args.days, args.run_time)


def _refine(lake: Lake, args: Namespace) -> None:
    """Derive Silver and quarantine from days that have been landed."""
    refine(lake, args.feed, args.days)


def _stream(lake: Lake, args: Namespace) -> None:
    """Ingest the files that are new since the last run, or keep watching for more."""
    read_options = (
        {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}
    )
    sinks = StreamedFeed(lake, args.feed).ingest(
        stream_drops(lake.spark, args.feed, args.source, **read_options)
    )
    if args.every:
        for query in start(lake.spark, sinks, processingTime=args.every):
            query.awaitTermination()
    else:
        run_available_now(lake.spark, sinks)


def _repair(lake: Lake, args: Namespace) -> None:
    """Check Silver events and their quarantine against Bronze, and refine again the days that disagree."""
    print(
        "refined again:",
        ", ".join(refine_stale_days(lake, args.feed, args.days)) or "no day",
    )


def _rebuild(lake: Lake, args: Namespace) -> None:
    """Build a dimension's history afresh from Bronze."""
    rebuild_history(lake, args.feed)


def _release(lake: Lake, args: Namespace) -> None:
    """Move quarantined events that pass the feed's present rules into Silver."""
    reprocess_quarantine(lake, args.feed)


def _derive(lake: Lake, args: Namespace) -> None:
    """Bring the tables derived from Silver up to date with some new or corrected drops."""
    update_derived_tables(lake, args.days)
    SegmentedPlays(lake).update(args.days)


def _star(lake: Lake, args: Namespace) -> None:
    """Load some drops of both feeds into the star schema."""
    StarSchema(lake).update(args.days)


def _erase(lake: Lake, args: Namespace) -> None:
    """Erase the accounts that the latest user extracts no longer list."""
    if args.dry_run:
        print(
            "closed accounts:",
            find_closed_accounts(lake.bronze(USERS).read(), args.recent_drops).count(),
        )
    else:
        erase_closed_accounts(lake, args.recent_drops)


def _compact(lake: Lake, args: Namespace) -> None:
    """Merge the small files of some days."""
    compact(lake, args.feed, args.days)


def _status(lake: Lake, args: Namespace) -> None:
    """Show how far each day has been loaded, and any staged copies that stopped runs left behind."""
    for day, status in get_load_statuses(lake, args.feed).items():
        print(day, status)
    for table in lake.layers(args.feed).values():
        for path in table.leftovers():
            print("left over:", path)


def _export(lake: Lake, args: Namespace) -> None:
    """Write days of Silver events as JSON drops."""
    silver = lake.facts(args.feed)
    days = set(args.days).intersection(silver.days())
    export_drops(
        silver.read(days).select(*args.feed.columns, "snapshot_date"), args.target, days
    )


def _report(lake: Lake, args: Namespace) -> None:
    """Show the first rows of a report, or save all of it."""
    report_df = LAKE_REPORTS[args.name](lake.spark, lake.root)
    if args.save:
        report_df.write.parquet(args.save)
    else:
        report_df.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Lake, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument(
            "--output-dir",
            default="data",
            help="the lake's folder (default: %(default)s)",
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        subparser.set_defaults(run=handler)
        return subparser

    days_parser = ArgumentParser(add_help=False)
    days_parser.add_argument(
        "--snapshot-date",
        dest="days",
        type=_day,
        nargs="+",
        required=True,
        metavar="YYYY-MM-DD",
    )
    days_parser.add_argument(
        "--through",
        type=_day,
        metavar="YYYY-MM-DD",
        help="also every later day up to this one",
    )
    source_parser = ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source", required=True, help="the folder in which drops arrive"
    )
    run_time_parser = ArgumentParser(add_help=False)
    run_time_parser.add_argument(
        "--run-time",
        type=_instant,
        help="the ingested_at to stamp, in UTC unless it has a zone",
    )

    ingest_parser = add_command(
        "ingest",
        _ingest,
        _build_feed_parser(Feed),
        source_parser,
        days_parser,
        run_time_parser,
    )
    ingest_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse a drop that has lost a required column",
    )
    ingest_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the days that an earlier run finished",
    )
    add_command("daily", _daily, source_parser, days_parser, run_time_parser)
    add_command(
        "land",
        _land,
        _build_feed_parser(Feed),
        source_parser,
        days_parser,
        run_time_parser,
    )
    add_command("refine", _refine, _build_feed_parser(Feed), days_parser)
    stream_parser = add_command(
        "stream", _stream, _build_feed_parser(Feed), source_parser
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "5 minutes" or so',
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )
    add_command("repair", _repair, _build_feed_parser(FactFeed), days_parser)
    add_command("rebuild", _rebuild, _build_feed_parser(DimensionFeed))
    add_command("release", _release, _build_feed_parser(FactFeed))
    add_command("derive", _derive, days_parser)
    add_command("star", _star, days_parser)
    erase_parser = add_command("erase", _erase)
    erase_parser.add_argument(
        "--recent-drops",
        type=int,
        default=3,
        help="extracts to be absent from (default: %(default)s)",
    )
    erase_parser.add_argument(
        "--dry-run", action="store_true", help="only count the accounts"
    )
    add_command("compact", _compact, _build_feed_parser(Feed), days_parser)
    add_command("status", _status, _build_feed_parser(Feed))
    export_parser = add_command(
        "export", _export, _build_feed_parser(FactFeed), days_parser
    )
    export_parser.add_argument(
        "--target", required=True, help="the folder that gets one drop per day"
    )
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name", choices=sorted(LAKE_REPORTS), metavar="NAME", help="one of: %(choices)s"
    )
    report_parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to show (default: %(default)s)",
    )
    report_parser.add_argument(
        "--save", metavar="FOLDER", help="a new folder for the whole report, as Parquet"
    )
    return parser


def _build_feed_parser(feed_type: type[Feed]) -> ArgumentParser:
    builtin_feeds = {feed.name: feed for feed in FEEDS}

    def read_feed(text: str) -> Feed:
        try:
            feed = builtin_feeds.get(text) or feed_from_toml(
                Path(text).read_text(encoding="utf-8")
            )
        except (OSError, TypeError, ValueError) as error:
            raise ArgumentTypeError(str(error)) from error
        if not isinstance(feed, feed_type):
            raise ArgumentTypeError(f"{feed.name} is not a {feed_type.__name__}")
        return feed

    parser = ArgumentParser(add_help=False)
    feed_names = ", ".join(
        name for name, feed in builtin_feeds.items() if isinstance(feed, feed_type)
    )
    parser.add_argument(
        "--feed",
        type=read_feed,
        required=True,
        help=f"{feed_names}, or the path of a TOML description",
    )
    return parser


def _day(text: str) -> Day:
    try:
        return parse_days(text)[0]
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
