"""Read-only reports over the input tables.

Each function reads the raw tables from tables_dir, cleans the trips and returns
the lazy result; nothing runs until the caller acts on it.
"""

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import cleaning, dashboard, demand, fleet, freshness, release, sharing, summaries
from farebox.sources.tables import read_table, read_trip_records


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips derived from the raw trip_records table."""
    return cleaning.clean_trips(read_trip_records(spark, tables_dir))


def _selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_selections")


# Cleaning traces


def parse_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.trip_times(read_trip_records(spark, tables_dir))


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rejected_trips(read_trip_records(spark, tables_dir))


def rejection_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rejection_reason_counts(read_trip_records(spark, tables_dir))


def quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quality_counts(read_trip_records(spark, tables_dir))


def quality_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quality_counts_by_file(read_trip_records(spark, tables_dir))


def duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_trips(read_trip_records(spark, tables_dir))


def clean_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(spark, tables_dir)


def labelled_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.labelled_trips(clean(spark, tables_dir))


# Summaries


def overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.overall_metrics(clean(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_summary(clean(spark, tables_dir))


def period_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.period_payment_summary(clean(spark, tables_dir))


def duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.duration_percentiles(clean(spark, tables_dir))


def distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.distinct_years(clean(spark, tables_dir))


def distinct_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.distinct_periods(clean(spark, tables_dir))


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.yearly_summary(clean(spark, tables_dir))


def weekend_vs_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.weekend_vs_weekday(clean(spark, tables_dir))


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.period_summary(clean(spark, tables_dir))


def revenue_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.revenue_by_rate_code(clean(spark, tables_dir))


def distance_duration_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.distance_duration_matrix(clean(spark, tables_dir))


def avg_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.avg_speed_by_hour(clean(spark, tables_dir))


def revenue_per_min_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.revenue_per_min_by_hour(clean(spark, tables_dir))


def revenue_per_mile_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.revenue_per_mile_by_distance(clean(spark, tables_dir))


def duration_percentiles_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.duration_percentiles_by_distance(clean(spark, tables_dir))


def vendor_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.vendor_daily_share(clean(spark, tables_dir))


def payment_mix_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.payment_mix_by_period(clean(spark, tables_dir))


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.passenger_count_distribution(clean(spark, tables_dir))


def daily_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_anomaly_summary(clean(spark, tables_dir))


def anomaly_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.anomaly_rate_by_hour(clean(spark, tables_dir))


def anomaly_rate_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.anomaly_rate_by_vendor(clean(spark, tables_dir))


def tip_pct_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.tip_pct_by_payment(clean(spark, tables_dir))


def monthly_revenue_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_revenue_by_vendor(clean(spark, tables_dir))


def busiest_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.busiest_hour_per_day(clean(spark, tables_dir))


def hour_weekday_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.hour_weekday_heatmap(clean(spark, tables_dir))


def daily_revenue_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_revenue_rolling(clean(spark, tables_dir))


def yoy_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.yoy_daily_revenue(clean(spark, tables_dir))


def pickup_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.pickup_density(clean(spark, tables_dir))


def hot_cell_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.hot_cell_share_by_hour(clean(spark, tables_dir))


def pickup_dropoff_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.pickup_dropoff_flows(clean(spark, tables_dir))


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_duration_percentiles(clean(spark, tables_dir))


def approx_median_duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_median_duration_by_hour(clean(spark, tables_dir))


def approx_distinct_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.approx_distinct_cells(clean(spark, tables_dir))


# Dashboard


def selected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.selected_trips(clean(spark, tables_dir), _selections(spark, tables_dir))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.headline_kpis(clean(spark, tables_dir), _selections(spark, tables_dir))


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.hourly_demand(clean(spark, tables_dir), _selections(spark, tables_dir))


def weekday_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.weekday_demand(clean(spark, tables_dir), _selections(spark, tables_dir))


def payment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.payment_share(clean(spark, tables_dir), _selections(spark, tables_dir))


def vendor_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.vendor_performance(clean(spark, tables_dir), _selections(spark, tables_dir))


def anomaly_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.anomaly_count(clean(spark, tables_dir), _selections(spark, tables_dir))


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.anomaly_report(clean(spark, tables_dir))


# Demand


def demand_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.demand_table(clean(spark, tables_dir))


def demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.demand_features(demand.demand_table(clean(spark, tables_dir)))


def demand_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.demand_split(demand.demand_features(demand.demand_table(clean(spark, tables_dir))))


def high_demand_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.high_demand_groups(demand.demand_table(clean(spark, tables_dir)))


def cell_demand_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.cell_demand_table(clean(spark, tables_dir))


def zone_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.zone_code_collisions(clean(spark, tables_dir))


def top_demand_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.top_demand_zones(clean(spark, tables_dir))


def top_zones_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.top_zones_by_hour(clean(spark, tables_dir))


# Landing


def file_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freshness.file_freshness(read_table(spark, tables_dir, "landing_files"), read_trip_records(spark, tables_dir))


def late_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freshness.late_rows_by_day(file_freshness(spark, tables_dir))


def peak_cabs_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.peak_cabs_by_day(clean(spark, tables_dir))


def daily_revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freshness.daily_revenue_revisions(read_table(spark, tables_dir, "landing_files"), read_trip_records(spark, tables_dir))


# Routes


def shared_ride_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sharing.shared_ride_savings(clean(spark, tables_dir))


def release_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release.release_trip_groups(clean(spark, tables_dir))
