"""Run one job from the command line.

    python -m aerostat list
    python -m aerostat <job> --data /data/aq [--output /out/result] [--show 20]
                       [--checkpoint-dir /shared/aerostat] [--master local[8]]
    python -m aerostat serve --landing /landing --model /models/aqi --work /shared/aerostat/service
                       [--once]
    python -m aerostat pack --landing /landing --output /landing-packed

A job is any function of ``(spark, data_dir)`` in :mod:`aerostat.plans`. With
``--output`` the result is written as Parquet; otherwise ``--show`` rows are
printed. ``serve`` runs the streaming collector, scorer and latest-state
table over a landing folder until stopped (``--once``: drain and stop).
``pack`` copies the documents of many small landed files into few large ones.
Under ``spark-submit`` leave ``--master`` out and let the cluster manager
decide.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from aerostat.config import build_session
from aerostat.plans import (
    collector,
    dashboard,
    files,
    formats,
    monitoring,
    observations,
    producer,
    reconciliation,
    training,
    trends,
    tuning,
    verification,
)
from aerostat.sources.packing import pack_landing
from aerostat.streaming.service import ServicePaths, await_all, start_service

_MODULES = (collector, files, formats, producer, monitoring, dashboard, observations, training, trends, tuning, verification, reconciliation)


def jobs() -> dict[str, Callable]:
    """Every public ``(spark, data_dir, ...)`` function of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and run one job, the job list, or the streaming service."""
    parser = argparse.ArgumentParser(prog="aerostat", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--data", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet; pack: the packed folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job output")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    parser.add_argument("--landing", help="serve, pack: the landing root (holding landing/)")
    parser.add_argument("--model", help="serve: the saved model's folder")
    parser.add_argument("--work", help="serve: folder for the service's tables and checkpoints")
    parser.add_argument("--once", action="store_true", help="serve: drain what has landed, then stop")
    args = parser.parse_args(argv)

    if args.job == "serve":
        if not (args.landing and args.model and args.work):
            parser.error("serve needs --landing, --model and --work")
        conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
        spark = build_session(args.master, "aerostat-serve", conf)
        await_all(start_service(spark, args.landing, args.model, ServicePaths.under(args.work),
                                available_now=args.once))
        return 0

    if args.job == "pack":
        if not (args.landing and args.output):
            parser.error("pack needs --landing and --output")
        files = pack_landing(build_session(args.master, "aerostat-pack"), args.landing, args.output)
        files.select("file_path", "documents").show(args.show, truncate=False)
        return 0

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.data:
        parser.error("--data is required")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"aerostat-{args.job}", conf)
    result = available[args.job](spark, args.data)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
