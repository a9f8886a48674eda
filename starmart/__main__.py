"""Run one query over a folder of raw tables: ``python -m starmart QUERY ROOT [--out DIR] [--show N]``."""

from __future__ import annotations

import argparse

from starmart.registry import QUERIES
from starmart.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("root", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: as submitted")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = QUERIES[args.query](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
