"""Command line: run the main jobs on a folder of raw inputs.

    python -m hearth rebuild --data DIR --out DIR
    python -m hearth scores  --data DIR --out DIR
    python -m hearth lookup  --data DIR --zip 30301
    python -m hearth top     --data DIR --state georgia --limit 10 [--out DIR]

``lookup`` and ``top`` take ``--warehouse DIR`` in place of ``--data`` to answer from the
tables that ``rebuild`` stored there.  ``--repair`` turns on the opt-in data repairs.

The Spark session comes from the environment (spark-submit or local defaults);
``spark.checkpoint.dir`` should name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hearth import jobs
from hearth.operators import serving
from hearth.options import RepairFlags, ScoringOptions
from hearth.plans import warehouse
from hearth.session import materialize


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hearth", description="ZIP-level housing affordability jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("rebuild", "scores", "lookup", "top"):
        p = sub.add_parser(name)
        served = name in ("lookup", "top")
        source = p.add_mutually_exclusive_group(required=True) if served else p
        source.add_argument("--data", required=not served, help="folder holding the raw input tables")
        if served:
            source.add_argument("--warehouse", help="folder that rebuild wrote")
        p.add_argument("--repair", action="store_true", help="turn on the opt-in data repairs")
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        p.add_argument("--out", help="output folder (must not exist for scores and top)")
        if name == "lookup":
            p.add_argument("--zip", required=True)
        if name == "top":
            p.add_argument("--state", required=True)
            p.add_argument("--limit", type=int, default=10)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"hearth-{args.command}").getOrCreate()
    repairs = RepairFlags.all_on() if args.repair else RepairFlags()
    if getattr(args, "warehouse", None):
        view = warehouse.WarehouseStore(spark, args.warehouse).publish_view()
    else:
        build = jobs.build_from_dir(spark, args.data, ScoringOptions(repairs=repairs), fmt=args.format)
        view = build.view if args.command in ("lookup", "top") else None
    if args.command == "rebuild":
        out = args.out or jobs.output_dir(spark, None, "warehouse")
        warehouse.rebuild(build, warehouse.WarehouseStore(spark, out)).show(truncate=False)
        print(f"warehouse: {out}")
    elif args.command == "scores":
        if not args.out:
            parser.error("scores needs --out")
        build.metrics.write.mode("errorifexists").parquet(args.out)
        print(f"scores: {args.out}")
    elif args.command == "lookup":
        serving.lookup_zip(view, args.zip).show(truncate=False, vertical=True)
    else:
        top = materialize(serving.top_affordable_zips(view, args.state, args.limit, repairs.fold_state_case))
        if args.out:
            warehouse.write_top_csv(top, args.state, args.limit, args.out).show(truncate=False)
        else:
            top.show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
