"""Command line: run one named report over a folder of input tables.

    python -m rulebatch REPORT ROOT [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the report is written
as Parquet to PATH. Reports that hold passwords are only written, never printed.
"""

from __future__ import annotations

import argparse

from rulebatch.catalog import REPORTS
from rulebatch.session import build_session

WRITTEN_ONLY = ("employee_credentials", "employee_initial_passwords")


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rulebatch", description=__doc__)
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the report as Parquet here")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(arguments)
    if args.report in WRITTEN_ONLY and not args.out:
        parser.error(f"{args.report} holds passwords; name a place for it with --out")
    spark = build_session()
    df = REPORTS[args.report](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
