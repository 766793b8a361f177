"""Command line: run a report or job, or the continuous feed.

    python -m feedstream list
    python -m feedstream run REPORT --tables DIR [--out PATH [--lines]] [--show N]
    python -m feedstream feed --listings DIR --root DIR [--trigger "10 seconds"]

Writes go under the session's ``spark.checkpoint.dir`` (``--checkpoint-dir``
sets it when the session has none).
"""

from __future__ import annotations

import argparse
import sys

from feedstream.plans.catalog import reports
from feedstream.session import build_session
from feedstream.sources.lines import write_lines


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedstream")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for job state and outputs")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding the landed tables")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--lines", action="store_true", help="write the bare text of a report of lines, not Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    feed = sub.add_parser("feed", help="run ingest, count and table queries until stopped")
    feed.add_argument("--listings", required=True, help="folder of landed listing polls (Parquet)")
    feed.add_argument("--root", required=True, help="folder for the feed's topics, tables and checkpoints")
    feed.add_argument("--trigger", default="10 seconds")
    args = parser.parse_args(argv)

    catalog = reports()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, **conf)
    if args.command == "run":
        if args.report not in catalog:
            print(f"unknown report {args.report!r}; see 'list'", file=sys.stderr)
            return 2
        df = catalog[args.report](spark, args.tables)
        if args.out and args.lines:
            write_lines(df, args.out)
        elif args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0

    from feedstream.streaming.feed import FeedLayout, start_feed

    queries = start_feed(spark, args.listings, FeedLayout(args.root), trigger={"processingTime": args.trigger})
    spark.streams.awaitAnyTermination()
    for q in queries:
        q.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
