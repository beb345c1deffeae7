"""Command line: list the jobs, or run one over a folder of input tables.

    python -m hangarflow list
    python -m hangarflow run station_performance /data/maintenance --show 20
    python -m hangarflow run overview_kpis /data/maintenance --param ac_typ=NB220
    python -m hangarflow run build_master_view /data/maintenance --out /shared/master
"""

from __future__ import annotations

import argparse
import inspect

from hangarflow.plans import forecasting, intake, jobs, streams

MODULES = (jobs, forecasting, intake, streams)


def available_jobs() -> dict:
    """Every public job function of (spark, tables_dir, ...) by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def typed_options(job, options: dict[str, str]) -> dict:
    """Convert option texts to the types that the job's parameters declare."""
    declared = inspect.signature(job).parameters
    read = {"int": int, "float": float, "bool": lambda v: {"true": True, "false": False}[v.lower()]}
    return {k: read.get(str(declared[k].annotation).split(" ")[0], str)(v) if k in declared else v
            for k, v in options.items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hangarflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--param", action="append", default=[], help="option as name=value")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.command == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from hangarflow.session import build_session

    spark = build_session(f"hangarflow-{args.job}", args.master)
    options = dict(p.split("=", 1) for p in args.param)
    result = found[args.job](spark, args.tables_dir, **typed_options(found[args.job], options))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
