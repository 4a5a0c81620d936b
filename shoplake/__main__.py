"""Run one job from the command line.

    python -m shoplake list
    python -m shoplake <job> <snapshot_dir> [--output PATH] [--format parquet|json|csv] [--show N]
    python -m shoplake refresh <snapshot_dir> <lake_root> [--run-id ID] [--tables t1,t2] [--derive-calendar]
                               [--incremental-fact] [--max-jobs N]

A job is any ``<name>_job(spark, snapshot_dir)`` function of the plan and streaming
modules.  Its result is written to ``--output`` (replacing what is there) or shown.
The session comes from ``spark-submit``/the environment; set ``spark.shoplake.lakeRoot``
or ``spark.checkpoint.dir`` to a shared folder for the jobs that write.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = (
    "shoplake.plans.checks",
    "shoplake.plans.processed",
    "shoplake.plans.raw",
    "shoplake.plans.seed",
    "shoplake.plans.serving",
    "shoplake.plans.warehouse",
    "shoplake.plans.warehouse_sql",
    "shoplake.plans.reports",
    "shoplake.plans.analytics",
    "shoplake.plans.refresh",
    "shoplake.streaming.jobs",
)


def available_jobs() -> dict[str, object]:
    """Every job of the form ``<name>_job(spark, snapshot_dir)``, by name."""
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == name:
                params = list(inspect.signature(fn).parameters.values())
                named = [p.name for p in params[:2]] == ["spark", "source_dir"]
                if named and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                    jobs[attr.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Run the command line."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] in {"-h", "--help"}:
        print(__doc__)
        return 0
    if argv[0] == "list":
        for name in sorted(available_jobs()):
            print(name)
        return 0

    from shoplake.session import build_session

    if argv[0] == "refresh":
        parser = argparse.ArgumentParser(prog="shoplake refresh")
        parser.add_argument("snapshot_dir")
        parser.add_argument("lake_root")
        parser.add_argument("--run-id")
        parser.add_argument("--tables")
        parser.add_argument("--derive-calendar", action="store_true")
        parser.add_argument("--incremental-fact", action="store_true")
        parser.add_argument("--max-jobs", type=int, default=None)
        args = parser.parse_args(argv[1:])
        from shoplake.plans.refresh import refresh_warehouse

        spark = build_session("shoplake-refresh")
        tables = args.tables.split(",") if args.tables else None
        options = {"max_jobs": args.max_jobs} if args.max_jobs else {}
        refresh_warehouse(
            spark,
            args.snapshot_dir,
            args.lake_root,
            tables=tables,
            derive_calendar=args.derive_calendar,
            run_id=args.run_id,
            incremental_fact=args.incremental_fact,
            **options,
        ).show(100, truncate=False)
        return 0

    parser = argparse.ArgumentParser(prog="shoplake")
    parser.add_argument("job")
    parser.add_argument("snapshot_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m shoplake list'")
    spark = build_session(f"shoplake-{args.job}")
    result = jobs[args.job](spark, args.snapshot_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
