"""Command line: run one layer job or report over a folder of tables.

    python -m strata <job> <folder> [--warehouse PATH] [--allow-list A,B,...]

Jobs: ``bronze`` (land the page table), ``silver`` (type the landed tables),
``gold`` (publish the subset), ``layers`` (all three from the page table),
or the name of any report function in :mod:`strata.plans`, such as
``page_cutoff`` or ``column_profile``.  With ``--warehouse`` the layer jobs
write there (rerunnable); otherwise into a fresh folder under
``spark.checkpoint.dir``.  The result is printed.
"""

from __future__ import annotations

import argparse
import sys

from strata.operators.subset import DEFAULT_ALLOW_LIST
from strata.plans import analytics, bronze, gold, medallion, pages, quality, silver
from strata.session import build_session, fresh_location
from strata.sources.tables import read_pages, read_tables
from strata.sources.warehouse import Warehouse
from strata.streaming import jobs as streaming

REPORT_MODULES = (pages, silver, gold, quality, analytics, bronze, medallion, streaming)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder", help="folder of Parquet tables, <folder>/<table>.parquet")
    parser.add_argument("--warehouse", help="warehouse folder the layer jobs write to")
    parser.add_argument("--allow-list", help="comma-separated organisation ids for Gold")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)

    spark = build_session()
    allow = args.allow_list.split(",") if args.allow_list else list(DEFAULT_ALLOW_LIST)
    wh = Warehouse(spark, args.warehouse or fresh_location(spark, "warehouse"))
    if args.job == "bronze":
        result = bronze.land(spark, read_pages(spark, args.folder), wh)
    elif args.job == "silver":
        result, _ = silver.refine_all(spark, read_tables(spark, args.folder), wh)
    elif args.job == "gold":
        result = spark.createDataFrame(gold.publish(spark, read_tables(spark, args.folder), wh, allow), gold.STATUS_SCHEMA)
    elif args.job == "layers":
        result = medallion.run_layers(spark, read_pages(spark, args.folder), wh, allow)
    else:
        fn = next((getattr(m, args.job) for m in REPORT_MODULES if callable(getattr(m, args.job, None))), None)
        if fn is None:
            parser.error(f"unknown job {args.job!r}")
        result = fn(spark, args.folder)
    result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
