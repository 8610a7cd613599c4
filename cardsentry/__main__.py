"""Command line: run one job over a table folder and save or show its result.

    python -m cardsentry list
    python -m cardsentry run top_mcc_by_rate /data/cards [--out /data/reports/top_mcc] [--show 20]

The session comes from ``spark-submit`` when there is one; otherwise a local session is
started.  Jobs that save models or stream state use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from cardsentry.plans import alerts, dashboard, evaluation, history, ingest, modelling, pages, reports, requests, sampling

MODULES = (alerts, dashboard, history, reports, evaluation, sampling, ingest, modelling, requests, pages)


def jobs() -> dict:
    """Every public job: a function of (spark, data_dir) defined in a plans module."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame and fn.__doc__:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cardsentry")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    table = jobs()
    if args.cmd == "list":
        for name in sorted(table):
            print(f"{name:32s} {table[name].__doc__.strip().splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or SparkSession.builder.appName(f"cardsentry-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
