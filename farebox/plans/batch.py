"""Batch jobs that write their results: cleaning, summaries, dashboard, demand model, full run.

Jobs write each intermediate result they reuse (clean trips, demand groups) and
read it back, which cuts the lineage: later stages and retried tasks start from
the written table instead of recomputing from the raw input. Outputs live in a
folder per run under the shared folder the session names in spark.checkpoint.dir.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import cleaning, dashboard, demand, durations, exports, hotspots, routes, summaries, surges
from farebox.sources import landing, raw_csv, sinks
from farebox.sources.files import exists as _exists
from farebox.sources.storage import new_run_dir, shared_dir
from farebox.sources.tables import read_table, read_trip_records

CLEAN_TABLE, REJECTED_TABLE = "clean_trips", "rejected_trips"


def run_clean_job(
    spark: SparkSession, raw: DataFrame, out_dir: str, table: str | None = CLEAN_TABLE
) -> tuple[DataFrame, dict]:
    """Clean raw trips, write them as Parquet and load the catalog table as a full refresh.

    Quality counts are written beside the clean rows. They come from an aggregate
    of their own, so that tasks run again after a lost executor count no row
    twice. The catalog table is then pointed at the written dataset. Returns the
    written clean trips and the counts (raw_rows, original_rows, valid_rows, removed_rows).
    """
    clean = sinks.write_parquet(cleaning.clean_trips(raw), f"{out_dir}/clean_trips")
    counts = sinks.write_parquet(cleaning.row_counts(raw), f"{out_dir}/quality_counts").first().asDict()
    if table:
        sinks.publish_table(spark, table, f"{out_dir}/clean_trips")
    return clean, counts


def run_landed_clean_job(
    spark: SparkSession, landing_dir: str, out_dir: str, table: str | None = CLEAN_TABLE, line_breaks: bool = False
) -> tuple[DataFrame, dict]:
    """The cleaning job over landed CSV files. It reads its rows twice, so they are parsed once and kept as Parquet."""
    raw = sinks.write_parquet(raw_csv.read_raw_trips(spark, landing_dir, line_breaks), f"{out_dir}/raw_trips")
    return run_clean_job(spark, raw, out_dir, table)


def clean_landed_trips(spark: SparkSession, landing_dir: str, line_breaks: bool = False) -> DataFrame:
    """The clean trip table built from landed CSV files, as written by the cleaning job."""
    clean, _ = run_landed_clean_job(spark, landing_dir, new_run_dir(spark, "clean_trips"), line_breaks=line_breaks)
    return clean


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the rows that cleaning drops, with the first rule each breaks, in the table rejected_trips."""
    path = f"{new_run_dir(spark, 'rejected_trips')}/rejected_trips"
    rejected = sinks.write_parquet(cleaning.rejected_trips(read_trip_records(spark, tables_dir)), path)
    sinks.publish_table(spark, REJECTED_TABLE, path)
    return rejected


def clean_published_files(spark: SparkSession, landing_dir: str, line_breaks: bool = False) -> DataFrame:
    """Clean trip files as they are published, without row ids, and write the result.

    Of copies, the first one stays: by file name, then from top to bottom. Columns that
    the trip schema doesn't name follow at the end, as texts.
    """
    raw, unknown = raw_csv.read_published_trips(spark, landing_dir, line_breaks, cleaning.DERIVED_COLUMNS)
    clean = cleaning.clean_trips(raw, "source_order")
    known = [c for c in clean.columns if c not in unknown and c != "source_order"]
    return sinks.write_parquet(clean.select(*known, *unknown), f"{new_run_dir(spark, 'clean_published_files')}/clean_trips")


def written_clean_trips(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Clean trips written once, for jobs that read them more than once."""
    return sinks.write_parquet(cleaning.clean_trips(read_trip_records(spark, tables_dir)), f"{new_run_dir(spark, job)}/clean_trips")


def refresh_trip_table(spark: SparkSession, tables_dir: str, batch_rows: int = 5_000_000) -> DataFrame:
    """Clean trips loaded into the catalog table in files of bounded size, read back from the table."""
    clean = cleaning.clean_trips(read_trip_records(spark, tables_dir))
    return sinks.refresh_table(spark, clean, CLEAN_TABLE, f"{new_run_dir(spark, 'refresh_trip_table')}/clean_trips", batch_rows)


def route_fare_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that cost more than twice what their route usually costs."""
    return routes.route_fare_outliers(written_clean_trips(spark, tables_dir, "route_fare_outliers"))


def demand_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and dates with far more pickups than usual there."""
    return surges.demand_surges(written_clean_trips(spark, tables_dir, "demand_surges"))


def pickup_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy pickup cells, joined with their busy neighbours into areas."""
    cells = hotspots.pickup_cells(cleaning.clean_trips(read_trip_records(spark, tables_dir)))
    return hotspots.join_busy_cells(sinks.write_parquet(cells, f"{new_run_dir(spark, 'pickup_hotspots')}/cells"))


def estimate_trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the latest month's trip minutes by a model of all earlier trips, saved and loaded before it scores."""
    run = new_run_dir(spark, "estimate_trip_duration")
    clean = sinks.write_parquet(cleaning.clean_trips(read_trip_records(spark, tables_dir)), f"{run}/clean_trips")
    training, latest = durations.split_latest_month(clean)
    if training.isEmpty():
        return durations.without_estimates(latest)
    durations.fit_duration_model(training).write().save(f"{run}/model")
    return durations.estimate_durations(PipelineModel.load(f"{run}/model"), training, latest)


def export_tables(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write every export as one CSV file and return their lines read back: report, line_no, label, value."""
    lines = []
    for report, build in exports.EXPORTS.items():
        path = sinks.write_ordered_csv(build(clean), f"{out_dir}/{report}.csv", ["label", "value"], "place")
        read = sinks.read_ordered_csv(clean.sparkSession, path, "label string, value double")
        lines.append(read.select(F.lit(report).alias("report"), "line_no", "label", "value"))
    return reduce(DataFrame.unionByName, lines)


def export_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = written_clean_trips(spark, tables_dir, "export_summaries")
    return export_tables(clean, new_run_dir(spark, "export_summaries"))


def summarize(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the daily and period-by-payment summaries; return the overall summary row."""
    summaries.daily_summary(clean).write.mode("overwrite").parquet(f"{out_dir}/daily_summary")
    by_payment = summaries.period_payment_summary(clean)
    if by_payment is not None:
        by_payment.write.mode("overwrite").parquet(f"{out_dir}/period_payment_summary")
    return summaries.trip_summary(clean)


def summarize_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "summarize_trips")
    clean, _ = run_clean_job(spark, read_trip_records(spark, tables_dir), run, table=None)
    return summarize(clean, run)


def refresh_dashboard(clean: DataFrame, selections: DataFrame, out_dir: str) -> DataFrame:
    """Write every per-selection dashboard table; return headline figures and anomalies per selection."""
    side = {
        "hourly_demand": dashboard.hourly_demand,
        "weekday_demand": dashboard.weekday_demand,
        "payment_share": dashboard.payment_share,
        "vendor_performance": dashboard.vendor_performance,
        "anomaly_report": dashboard.selection_anomaly_report,
        "pickup_density": dashboard.selection_pickup_density,
    }
    for name, build in side.items():
        build(clean, selections).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return dashboard.dashboard_summary(clean, selections)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "dashboard_refresh")
    clean, _ = run_clean_job(spark, read_trip_records(spark, tables_dir), run, table=None)
    selections = read_table(spark, tables_dir, "dashboard_selections")
    return refresh_dashboard(clean, selections, run)


def _fingerprint(rows: DataFrame) -> str:
    """A content hash of a small table, independent of row order and partitioning."""
    digest = rows.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h")
    ).first()
    return hashlib.sha1(f"{digest['n']}:{digest['h']}".encode()).hexdigest()[:16]


def split_demand_groups(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the demand groups with their train/test marks and read them back."""
    split = demand.demand_split(demand.demand_features(demand.demand_table(clean)))
    return sinks.write_parquet(split, f"{out_dir}/demand_split")


def demand_model(spark: SparkSession, split: DataFrame, model_root: str) -> tuple[PipelineModel, str]:
    """The model for these demand groups: loaded if one was saved for the same rows, else fitted and saved.

    The model folder is named by a content hash of the groups and the model's
    settings, so a model is fitted once for both and reused by scoring jobs.
    """
    settings = hashlib.sha1(repr(sorted(demand.GBT_PARAMS.items())).encode()).hexdigest()[:8]
    path = f"{model_root.rstrip('/')}/{_fingerprint(split)}-{settings}"
    complete = f"{path}-complete"  # written last, so a half-saved model is fitted again
    if not _exists(complete):
        demand.fit_demand_model(split).write().overwrite().save(path)
        spark.range(1).write.mode("overwrite").parquet(complete)
    return PipelineModel.load(path), path


def record_model(spark: SparkSession, tables_dir: str, model_path: str) -> None:
    """Note which model was saved last for a folder of tables, for jobs that only score."""
    spark.createDataFrame([(model_path,)], "path string").write.mode("overwrite").parquet(_model_record(spark, tables_dir))


def recorded_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The model saved last for a folder of tables. It fails if none was saved."""
    return PipelineModel.load(spark.read.parquet(_model_record(spark, tables_dir)).first()["path"])


def _model_record(spark: SparkSession, tables_dir: str) -> str:
    return f"{_model_root(spark)}/last-{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _model_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/farebox/demand_models"


def _split_from_tables(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    clean, _ = run_clean_job(spark, read_trip_records(spark, tables_dir), run, table=None)
    return split_demand_groups(spark, clean, run)


def train_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on train groups, save, reload and score every group with the reloaded model."""
    split = _split_from_tables(spark, tables_dir, "train_demand_model")
    model, path = demand_model(spark, split, _model_root(spark))
    record_model(spark, tables_dir, path)
    return demand.score(model, split).select("hora", "dia_semana", "zona", "demanda", "is_test", "prediction")


def evaluate_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _split_from_tables(spark, tables_dir, "evaluate_demand_model")
    model, _ = demand_model(spark, split, _model_root(spark))
    return demand.evaluate_demand_model(demand.score(model, split))


def score_requests(requests: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score demand requests with a saved model, reading no trips; invalid requests are also written aside."""
    scored = sinks.write_parquet(demand.predict_demand(PipelineModel.load(model_path), requests), f"{out_dir}/predictions")
    scored.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{out_dir}/invalid_requests")
    return scored


def predict_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score demand requests with the model for all trips of the folder, fitted first if none is saved."""
    run = new_run_dir(spark, "predict_demand")
    clean, _ = run_clean_job(spark, read_trip_records(spark, tables_dir), run, table=None)
    split = split_demand_groups(spark, clean, run)
    _, model_path = demand_model(spark, split, _model_root(spark))
    return score_requests(read_table(spark, tables_dir, "demand_requests"), model_path, run)


def forecast_requested_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast a week for every requested zone with the model that train_demand_model saved last. It reads no trips."""
    return demand.forecast_week(recorded_model(spark, tables_dir), read_table(spark, tables_dir, "demand_requests"))


def backtest_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the latest year's demand from the year before, beside that year's own counts."""
    groups, prior = demand.last_two_years(written_clean_trips(spark, tables_dir, "backtest_demand_model"))
    run = new_run_dir(spark, "backtest_demand_model")
    return demand.backtest(sinks.write_parquet(groups, f"{run}/groups"), sinks.write_parquet(prior, f"{run}/prior"))


def run_batch(
    spark: SparkSession, source_dir: str, landing_dir: str, out_dir: str, table: str | None = CLEAN_TABLE, line_breaks: bool = False
) -> DataFrame:
    """The whole batch: land raw files once, clean and load trips, write summaries, train the model.

    Returns one row per stage with the rows it counted. Any failing stage raises.
    """
    landed = landing.land_raw_files(spark, source_dir, landing_dir).first()["file_count"]
    clean, counts = run_landed_clean_job(spark, landing_dir, out_dir, table, line_breaks)
    summarize(clean, out_dir).write.mode("overwrite").parquet(f"{out_dir}/trip_summary")
    summaries.overall_metrics(clean).write.mode("overwrite").parquet(f"{out_dir}/overall_metrics")
    summaries.duration_percentiles(clean).write.mode("overwrite").parquet(f"{out_dir}/duration_percentiles")
    demand_groups = sinks.write_parquet(demand.demand_table(clean), f"{out_dir}/demand_table")
    split = sinks.write_parquet(demand.demand_split(demand.demand_features(demand_groups)), f"{out_dir}/demand_split")
    _, model_path = demand_model(spark, split, f"{out_dir}/models")
    daily_rows = spark.read.parquet(f"{out_dir}/daily_summary").count()
    stages = [
        ("landed_files", landed),
        ("raw_rows", counts["raw_rows"]),
        ("timed_rows", counts["original_rows"]),
        ("valid_rows", counts["valid_rows"]),
        ("clean_rows", clean.count()),
        ("daily_rows", daily_rows),
        ("demand_groups", demand_groups.count()),
        ("model_rows", split.count()),
    ]
    return spark.createDataFrame(stages, "stage string, rows bigint")
