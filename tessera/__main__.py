"""Command line.

    python -m tessera list
    python -m tessera run revenue_by_city /data/tables [--out /data/out/revenue] [--show 20]
    python -m tessera run hotels_in_city /data/tables --param city=Lyon
    python -m tessera word-count /data/books /data/out/word_counts
    python -m tessera inventory /data/books
    python -m tessera relay /data/incoming /data/work
    python -m tessera import-cells /data/products.csv ROW_KEY,cf:date,cf:price --out /data/cells
    python -m tessera flight-report /data/flights.csv /data/out/flights
    python -m tessera staff-report /data/employees.txt /data/department.txt /data/out/staff
    python -m tessera movie-report /data/movies.tsv /data/users /data/out/movies

``run`` runs a job over a folder of ``<table>.parquet`` datasets; the other commands work on
files. The session comes from ``spark-submit`` or the environment (the web UI is left
off); set ``spark.checkpoint.dir`` to a shared folder for the jobs that write intermediate
data.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.jobs import JOBS


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"tessera-{name}").config("spark.ui.enabled", "false").getOrCreate()


def _params(pairs: list[str]) -> dict[str, object]:
    params: dict[str, object] = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param expects NAME=VALUE, got {pair!r}")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs over table folders")
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    run.add_argument("--out", help="write the result here as Parquet (the path must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="a job parameter, such as city=Lyon or above=30 (integers are read as numbers)",
    )
    wc = sub.add_parser("word-count", help="count the words of text files into word<TAB>count lines")
    wc.add_argument("input")
    wc.add_argument("output", help="output folder; must not exist")
    inv = sub.add_parser("inventory", help="size, lines and read splits of every file under a folder")
    inv.add_argument("input")
    relay = sub.add_parser("relay", help="carry lines of files arriving in a folder through a record stream")
    relay.add_argument("input")
    relay.add_argument("work", help="folder for the channel, the output and the checkpoints")
    relay.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    cells = sub.add_parser("import-cells", help="read a delimited bulk-load file of keyed cells")
    cells.add_argument("input")
    cells.add_argument("columns", help="comma-separated field names: ROW_KEY and family:qualifier")
    cells.add_argument("--sep", default=",")
    cells.add_argument("--out", required=True, help="write the cells here as Parquet")
    fr = sub.add_parser("flight-report", help="flight analysis from the 29-column flight file")
    fr.add_argument("input")
    fr.add_argument("output", help="folder for the four outputs; must not exist")
    sr = sub.add_parser("staff-report", help="employee reports from the employee and department files")
    sr.add_argument("employees")
    sr.add_argument("departments")
    sr.add_argument("output", help="folder for the reports; must not exist")
    mr = sub.add_parser("movie-report", help="movie and rating reports from the movie file and JSON user files")
    mr.add_argument("movies")
    mr.add_argument("users", help="JSON-lines user file or folder of them")
    mr.add_argument("output", help="folder for the reports; must not exist")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = _session(args.command if args.command != "run" else args.job)
    if args.command == "run":
        result = JOBS[args.job](spark, args.data_dir, **_params(args.param))
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "word-count":
        from tessera.plans.text import word_count_job

        word_count_job(spark, args.input, args.output)
    elif args.command == "inventory":
        from tessera.sources.text import file_inventory

        file_inventory(spark, args.input).orderBy("file_name").show(1000, truncate=False)
    elif args.command == "relay":
        from tessera.streaming.relay import stream_file_relay

        queries = stream_file_relay(
            spark, args.input, f"{args.work}/channel", f"{args.work}/out", f"{args.work}/checkpoints",
            available_now=not args.continuous,
        )
        if args.continuous:
            spark.streams.awaitAnyTermination()
        for q in queries:
            q.awaitTermination()
    elif args.command == "import-cells":
        from tessera.sources.cell_tables import read_cells_file

        read_cells_file(spark, args.input, args.columns.split(","), sep=args.sep).write.mode("errorifexists").parquet(args.out)
    elif args.command == "flight-report":
        from tessera.plans.flights import read_flights_csv, run_flight_report

        for name, path in run_flight_report(read_flights_csv(spark, args.input), args.output).items():
            print(f"{name}\t{path}")
    elif args.command == "staff-report":
        from tessera.plans.employees import run_staff_reports
        from tessera.sources.files import read_departments, read_employees

        emp = read_employees(spark, args.employees)
        dept = read_departments(spark, args.departments)
        for name, path in run_staff_reports(emp, dept, args.output).items():
            print(f"{name}\t{path}")
    elif args.command == "movie-report":
        from tessera.plans.movies import run_movie_report
        from tessera.sources.files import read_movies
        from tessera.sources.users_json import read_user_lines

        paths = run_movie_report(spark, read_movies(spark, args.movies), read_user_lines(spark, args.users), args.output)
        for name, path in paths.items():
            print(f"{name}\t{path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
