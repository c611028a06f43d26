"""Command line: run a report, the cleaning job, the whole batch, demand scoring or the trip stream.

    python -m farebox.plans.cli report daily_summary --tables /data/taxi --out /warehouse/daily
    python -m farebox.plans.cli clean --tables /data/taxi --out /warehouse/taxi/run-1 --table clean_trips
    python -m farebox.plans.cli batch --source /landing/in --landing /landing/raw --out /warehouse/taxi/run-1
    python -m farebox.plans.cli predict --tables /data/taxi --model /warehouse/taxi/run-1/models/<name> --out /warehouse/scores
    python -m farebox.plans.cli stream --source /landing/stream --out /warehouse/stream --checkpoint /chk/stream

Spark settings come from spark-submit or spark-defaults; writing jobs expect
spark.checkpoint.dir to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from farebox.plans import batch, reports
from farebox.sources.tables import read_table, read_trip_records
from farebox.streaming import trip_stream


def _report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_") and name != "clean"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox")
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("report", help="compute one report over a folder of tables")
    report.add_argument("name", choices=_report_names())
    report.add_argument("--tables", required=True)
    report.add_argument("--out", help="write the result as Parquet here instead of printing it")

    clean = commands.add_parser("clean", help="clean trip_records, write Parquet and publish the table")
    clean.add_argument("--tables", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--table", default=batch.CLEAN_TABLE)

    run = commands.add_parser("batch", help="land, clean, load, summarize and train in one run")
    run.add_argument("--source", required=True)
    run.add_argument("--landing", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--table", default=batch.CLEAN_TABLE)

    predict = commands.add_parser("predict", help="score demand_requests with a saved model")
    predict.add_argument("--tables", required=True)
    predict.add_argument("--model", required=True)
    predict.add_argument("--out", required=True)

    stream = commands.add_parser("stream", help="clean raw trip files incrementally as they arrive")
    stream.add_argument("--source", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--files-per-batch", type=int, default=1)
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"farebox-{args.command}").getOrCreate()
    if args.command == "report":
        result = getattr(reports, args.name)(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    elif args.command == "clean":
        _, counts = batch.run_clean_job(spark, read_trip_records(spark, args.tables), args.out, args.table)
        print(counts)
    elif args.command == "batch":
        batch.run_batch(spark, args.source, args.landing, args.out, args.table).show(truncate=False)
    elif args.command == "predict":
        batch.score_requests(read_table(spark, args.tables, "demand_requests"), args.model, args.out)
    else:
        raw = trip_stream.raw_trip_stream(spark, args.source, args.files_per_batch)
        query = trip_stream.start_trip_stream(raw, args.out, args.checkpoint, available_now=args.once)
        query.awaitTermination()


if __name__ == "__main__":
    main()
