"""Command line: run a named query, the loader jobs or the live recorder.

    python -m jamcurve query congestion_profile --data /data/traffic --param start=2024-03-11 --out /out/profile
    python -m jamcurve load-base --data /data/traffic --start 2024-03-11 --end 2024-03-25 --base /store/base30
    python -m jamcurve refresh-base --data /data/traffic --load-date 2024-04-29 --base /store/base30
    python -m jamcurve record --data /data/traffic --store /store/live --trigger "5 minutes"
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from jamcurve.jobs import base_load
from jamcurve.plans import blocks, indicators, jobs, live, maps, profiles, quality, streams
from jamcurve.plans.common import alias_streets, aliases
from jamcurve.session import build_session
from jamcurve.sources import tables
from jamcurve.streaming import recorder

MODULES = (profiles, blocks, indicators, maps, quality, live, streams, jobs)


def query_function(name: str):
    """The named query function of the plans modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def _params(pairs: list[str]) -> dict[str, object]:
    """key=value pairs; whole numbers become ints (e.g. top=10), anything else stays text."""
    out: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jamcurve")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a named query")
    q.add_argument("name")
    q.add_argument("--data", required=True, help="folder holding the input tables")
    q.add_argument("--param", action="append", default=[], help="query parameter key=value")
    q.add_argument("--out", help="write the result as Parquet to this new folder (default: print it)")

    lb = sub.add_parser("load-base", help="build the 30-minute base of a local date range")
    lb.add_argument("--data", required=True)
    lb.add_argument("--start", required=True)
    lb.add_argument("--end", required=True)
    lb.add_argument("--base", required=True, help="stored base folder")

    rb = sub.add_parser("refresh-base", help="rebuild the bucket dates touched by new load partitions")
    rb.add_argument("--data", required=True)
    rb.add_argument("--load-date", action="append", required=True, help="YYYY-MM-DD of a new load partition")
    rb.add_argument("--base", required=True)

    rec = sub.add_parser("record", help="run the live recorder continuously")
    rec.add_argument("--data", required=True, help="folder with the feed landing table and the alias file")
    rec.add_argument("--store", required=True, help="folder for the live log, snapshot, quarantine, checkpoint")
    rec.add_argument("--trigger", default="5 minutes")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "query":
        df = query_function(args.name)(spark, args.data, **_params(args.param))
        if args.out:
            df.write.parquet(args.out)   # fails rather than replace an existing folder
        else:
            df.show(50, truncate=False)
    elif args.command == "load-base":
        base_load.load_base_range(spark, args.data, aliases(spark, args.data), args.base, args.start, args.end)
    elif args.command == "refresh-base":
        dates = [dt.date.fromisoformat(d) for d in args.load_date]
        touched = base_load.refresh_base(spark, args.data, aliases(spark, args.data), args.base, dates)
        print("rebuilt bucket dates:", ", ".join(d.isoformat() for d in touched))
    elif args.command == "record":
        store = args.store.rstrip("/")
        q = recorder.start_recorder(spark, tables.table_path(args.data, "feed_docs"), alias_streets(spark, args.data),
                                    f"{store}/log", f"{store}/snapshot", f"{store}/quarantine",
                                    f"{store}/checkpoint", available_now=False, processing_time=args.trigger)
        q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
