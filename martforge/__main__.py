"""Run the sales-mart load: ``python -m martforge SOURCE MART``, or this file through ``spark-submit``.

Prints what each step handled and the control row. A failed load ends the
command with an error, after its control row is written.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from martforge.config import PROCESS_NAME, build_session
from martforge.plans.sales_mart import run_sales_mart, step_rows
from martforge.plans.store import MartStore
from martforge.sources.tables import Sources


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martforge", description="Load the sales mart from a folder of source tables.")
    parser.add_argument("source", help="folder with one Parquet table for each source table")
    parser.add_argument("mart", help="folder of the mart; created by the first load")
    parser.add_argument("--cutoff", type=datetime.fromisoformat, help="first order date to load (default: the bookmark)")
    parser.add_argument("--process-name", default=PROCESS_NAME, help="whose bookmark and control row to use")
    given = parser.parse_args(arguments)
    spark = build_session("sales-mart")
    report = run_sales_mart(spark, Sources.from_dir(spark, given.source), given.mart, cutoff=given.cutoff,
                            process_name=given.process_name)
    for step, rows in step_rows(MartStore(spark, given.mart), report).items():
        print(f"{step}: {rows}")
    print(report.control.first().asDict())


if __name__ == "__main__":
    main()
