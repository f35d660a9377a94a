"""Command line: run the warehouse build or print one named report.

    python -m basketlens build SOURCE_DIR WAREHOUSE_DIR MODEL_DIR [--format csv]
    python -m basketlens report NAME SOURCE_DIR [--rows N]
    python -m basketlens list
"""

from __future__ import annotations

import argparse
import inspect

from basketlens.plans import jobs
from basketlens.session import build_session


def report_names() -> list[str]:
    """Names of the reports in :mod:`basketlens.plans.jobs`."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        signature = inspect.signature(fn)
        if list(signature.parameters)[:2] == ["spark", "source_dir"] and signature.return_annotation == "DataFrame":
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketlens")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build the warehouse tables and models")
    build.add_argument("source_dir")
    build.add_argument("warehouse_dir")
    build.add_argument("model_dir")
    build.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the source files")
    report = sub.add_parser("report", help="print one named report")
    report.add_argument("name", choices=report_names())
    report.add_argument("source_dir")
    report.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the report names")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "build":
        from basketlens.plans.build import build_warehouse, written_row_counts
        result = build_warehouse(spark, args.source_dir, args.warehouse_dir, args.model_dir, args.format)
        written_row_counts(spark, args.warehouse_dir).show(truncate=False)
        print("sentiment hold-out:", result.sentiment_metrics)
        print("churn hold-out:", result.churn_metrics)
        return 0
    getattr(jobs, args.name)(spark, args.source_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
