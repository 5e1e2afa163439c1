"""Run one job from the command line, for ``spark-submit`` or a scheduler.

    spark-submit fleetledger/__main__.py fine_report --base /data/warehouse \\
        --ds 2025-08-01 --de 2025-09-01 --out /data/reports/fines-2025-08

or, with PySpark installed locally, ``python -m fleetledger fine_report ...``.

Every job takes the folder of input tables (``--base``) and the parameters its
``run_*`` function takes; a job that returns rows writes them as Parquet to
``--out`` (or prints a sample when ``--out`` is not given).
"""

from __future__ import annotations

import argparse
import inspect

from fleetledger.plans import (
    dashboards,
    digest,
    fines,
    forecast,
    ingest,
    ledger,
    links,
    lookups_audit,
    partners,
    profiling,
    riders,
    settlement,
)
from fleetledger.session import build_session

_MODULES = [fines, ledger, partners, digest, ingest, links, dashboards, profiling, settlement, riders, forecast, lookups_audit]


def available_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                jobs[name.removeprefix("run_")] = fn
    return jobs


def typed(value: str, default: object) -> object:
    """A parameter's text as the type of its default: a whole number, or a list parted by commas."""
    if isinstance(default, int):
        return int(value)
    if isinstance(default, tuple | list):
        return tuple(part.strip() for part in value.split(","))
    return value


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="fleetledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--base", required=True, help="folder holding one Parquet file per table")
    parser.add_argument("--out", help="write the job's rows here as Parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter such as ds=2025-08-01 (repeatable)")
    for flag in ("ds", "de", "as_of", "ledger_path", "outbox_path", "export_path", "location"):
        parser.add_argument(f"--{flag}")
    args = parser.parse_args(argv)

    run = jobs[args.job]
    accepted = inspect.signature(run).parameters
    params = {k: v for k, v in vars(args).items() if k in accepted and v is not None and k not in ("base",)}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = value
    unknown = set(params) - set(accepted)
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    params = {name: typed(value, accepted[name].default) for name, value in params.items()}

    spark = build_session(f"fleetledger-{args.job}")
    result = run(spark, args.base, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
