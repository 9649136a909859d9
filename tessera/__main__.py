"""Run one job over a folder of tables and write its result as Parquet.

    python -m tessera plans.prices.price_series_summary --tables /data/tables --out /data/out/summary

The job is named by its module path under ``tessera`` and must take ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module.startswith(("plans.", "streaming.")):
        raise SystemExit(f"unknown job {job!r}: expected plans.<module>.<job>")
    fn = getattr(importlib.import_module(f"tessera.{module}"), name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    ap.add_argument("job", help="for example plans.prices.price_series_summary")
    ap.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    ap.add_argument("--out", required=True, help="Parquet folder for the result (replaced)")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(f"tessera {args.job}", master=args.master)
    resolve(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
