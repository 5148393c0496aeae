"""Command line: run one store's export, or any named job, against a shop folder.

    python -m orderloom export --shop /data/shop --out /shared/exports --store US
    python -m orderloom job product_sales --shop /data/shop --out /shared/reports/product_sales

On a cluster, submit with ``spark-submit -m orderloom ...`` settings of your
own; locally the session runs on all cores.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json

from orderloom.plans import analytics, export_lines, exports, quality
from orderloom.profiles import profile_for
from orderloom.session import submitted_session
from orderloom.sources.shop import read_shop


def _jobs() -> dict:
    jobs = {}
    for module in (analytics, export_lines, quality, exports):
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
                if needed == ["spark", "shop_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="orderloom")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("export", help="run one store's export")
    run.add_argument("--shop", required=True, help="folder holding <table>.parquet for the seven tables")
    run.add_argument("--out", required=True, help="export destination: feeds, ledger runs, work folders")
    run.add_argument("--store", default="US")
    run.add_argument("--run-ts", help="run time, ISO format; default now")
    run.add_argument("--run-id")
    job = sub.add_parser("job", help="run a named job and write its result as Parquet")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--shop", required=True)
    job.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = submitted_session()
    if args.command == "export":
        run_ts = dt.datetime.fromisoformat(args.run_ts) if args.run_ts else dt.datetime.now().replace(microsecond=0)
        summary = exports.export_run(spark, read_shop(spark, args.shop), profile_for(args.store),
                                     exports.ExportLayout(args.out), run_ts, args.run_id)
        print(json.dumps(summary))
    else:
        _jobs()[args.name](spark, args.shop).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
