"""Run one audit job from the command line.

    python -m leakaudit list
    python -m leakaudit run SOURCE_DIR JOB [--as-of DATE] [--stall-days N] [--format csv] [--out PATH] [--show N]

``run`` builds the job over the tables in SOURCE_DIR and either writes the
result as parquet to PATH or prints its first N rows.
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import replace
from datetime import date

from leakaudit.config import DEFAULT_CONFIG
from leakaudit.plans import jobs, runs


def available_jobs() -> dict:
    out = {}
    for module in (jobs, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source_dir"]:
                    out[name] = fn
    return dict(sorted(out.items()))


def job_options(job, args: argparse.Namespace) -> dict:
    """The given settings as the job takes them; one that it doesn't take must be left at its default."""
    cfg = replace(DEFAULT_CONFIG, as_of=args.as_of, stall_days=args.stall_days)
    given = {"cfg": (cfg, DEFAULT_CONFIG), "fmt": (args.format, "parquet")}
    known = inspect.signature(job).parameters
    if unused := [name for name, (value, default) in given.items() if name not in known and value != default]:
        raise SystemExit(f"{job.__name__} has no setting for {', '.join(unused)}")
    return {name: value for name, (value, _) in given.items() if name in known}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leakaudit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("source_dir")
    run.add_argument("job")
    run.add_argument("--as-of", type=date.fromisoformat, default=DEFAULT_CONFIG.as_of, help="audit date, as 2026-05-31")
    run.add_argument("--stall-days", type=int, default=DEFAULT_CONFIG.stall_days, help="days after which an open deal counts as stalled")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="how the tables in source_dir are stored")
    run.add_argument("--out", help="write the result as parquet here (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.command == "list":
        print("\n".join(table))
        return
    from leakaudit.session import build_session

    spark = build_session()
    result = table[args.job](spark, args.source_dir, **job_options(table[args.job], args))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
