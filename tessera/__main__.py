"""Command-line entry points, for ``spark-submit`` or ``python -m tessera``.

    python -m tessera retail --input RAW --work-dir DIR [--tasks ingest,eda,analytics] [--csv]
    python -m tessera text --input CORPUS [--top 10] [--min-length 4] [--output DIR] [--format csv|parquet]
    python -m tessera efficiency --players P --salaries S --stats T --output DIR [--top 5] [--csv]
    python -m tessera salary --input ROWS --table DIR [--season 2016] [--workbooks]

With --replace, a job takes the place of what an earlier run left at its output folder; without
it, the folder must be new. Nothing is deleted: see ``tessera.sources.outputs``.
Inputs are Parquet unless ``--csv`` (or ``--workbooks`` for .xlsx files) says otherwise.
Reports are printed as the first rows of each result; every result is also a
DataFrame returned by the matching ``tessera.plans`` function.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera import workspace
from tessera.sources.outputs import replace_output


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("tessera")
    for key, value in workspace.recommended_conf().items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _show(tables: dict, rows: int = 20) -> None:
    for name, df in tables.items():
        print(f"== {name}")
        df.show(rows, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    jobs = parser.add_subparsers(dest="job", required=True)

    r = jobs.add_parser("retail", help="ingest raw sales lines, profile them, build the reports")
    r.add_argument("--input", required=True)
    r.add_argument("--work-dir", required=True)
    r.add_argument("--tasks", default="ingest,eda,analytics")
    r.add_argument("--csv", action="store_true", help="input is the Latin-1 CSV export")

    t = jobs.add_parser("text", help="top terms of a corpus")
    t.add_argument("--input", required=True)
    t.add_argument("--top", type=int, default=10)
    t.add_argument("--min-length", type=int, default=4)
    t.add_argument("--output")
    t.add_argument("--format", choices=["csv", "parquet"], default="csv")

    e = jobs.add_parser("efficiency", help="build the efficiency table and rank best value per season")
    e.add_argument("--players", required=True)
    e.add_argument("--salaries", required=True)
    e.add_argument("--stats", required=True)
    e.add_argument("--output", required=True)
    e.add_argument("--top", type=int, default=5)
    e.add_argument("--csv", action="store_true")

    s = jobs.add_parser("salary", help="load salary rows season by season into the versioned table")
    s.add_argument("--input", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--season", type=int, default=2016)
    s.add_argument("--workbooks", action="store_true", help="input is a folder of .xlsx workbooks")

    for job in (r, t, e):
        job.add_argument("--replace", action="store_true", help="take the place of an earlier run's output")

    args = parser.parse_args(argv)
    spark = _session()

    def written(path: str | None, write):
        """Run a job that writes to ``path``, or to a new folder that replaces what is there."""
        return replace_output(spark, path, write) if path and args.replace else write(path)

    if args.job == "retail":
        from tessera.plans import retail
        from tessera.sources.csv import read_sales_csv

        raw = read_sales_csv(spark, args.input) if args.csv else spark.read.parquet(args.input)
        _show(written(args.work_dir, lambda folder: retail.run_retail_tasks(raw, folder, tuple(args.tasks.split(",")))))
    elif args.job == "text":
        from tessera.plans import text

        fmt = "parquet" if args.input.rstrip("/").endswith(".parquet") else "text"

        def report(folder):
            return text.run_term_report(
                spark, args.input, top=args.top, min_length=args.min_length, output=folder, fmt=args.format, input_format=fmt
            )

        _show({"top_terms": written(args.output, report)})
    elif args.job == "efficiency":
        from tessera.plans import efficiency

        if args.csv:
            sources = efficiency.read_sources_csv(spark, args.players, args.salaries, args.stats)
        else:
            sources = tuple(spark.read.parquet(p) for p in (args.players, args.salaries, args.stats))

        def ranking(folder):
            folder = folder.rstrip("/")
            efficiency.run_efficiency_table(*sources, f"{folder}/efficiency")
            return efficiency.run_efficiency_ranking(spark, f"{folder}/efficiency", args.top, f"{folder}/top_players")

        _show(written(args.output, ranking), 200)
    elif args.job == "salary":
        from tessera.operators import salary as salary_ops
        from tessera.plans import salary
        from tessera.sources.workbook import read_workbooks

        if args.workbooks:
            raw = read_workbooks(spark, args.input, salary_ops.WORKBOOK_HEADERS).withColumnRenamed(
                "Register Value", "register_value"
            )
        else:
            raw = spark.read.parquet(args.input)
        result = salary.run_salary_history(raw, args.table, season=args.season)
        _show(result.reports)


if __name__ == "__main__":
    main()
