"""Summaries of clean trips: overall metrics, calendar, period, category and share tables.

Every summary is a partial-then-final aggregate over clean trips, so each task
pre-aggregates its rows before the shuffle and a hot key costs one row per task.
Shares divide by totals computed over the small aggregated result, never over
the trips. Each function has a DuckDB statement beside it that states the same
result over a clean_trips relation; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import cell, payment_label, vendor_label, weekday_label, day_order
from farebox.operators.percentiles import exact_percentiles

PICKUP = "tpep_pickup_datetime"
QUANTILES = (0.5, 0.9, 0.95)


def _revenue(col: str = "total_amount"):
    return F.coalesce(F.sum(col), F.lit(0.0))


def _count():
    return F.count(F.lit(1))


def _tip_share():
    """tip / total over rows with both present and a non-zero total."""
    return F.try_divide(F.col("tip_amount"), F.when(F.col("total_amount") != 0, F.col("total_amount")))


def _percentile_columns(values: str, prefix: str = "p") -> list:
    return [F.col(values)[i].alias(f"{prefix}{int(q * 100)}_duration") for i, q in enumerate(QUANTILES)]


def labelled_trips(clean: DataFrame) -> DataFrame:
    """Clean trips with payment, vendor and weekday display labels."""
    return clean.withColumns(
        {
            "payment_label": payment_label(F.col("payment_type")),
            "empresa_tech": vendor_label(F.col("VendorID")),
            "weekday_pt": weekday_label(F.col(PICKUP)),
        }
    )


LABELLED_TRIPS_SQL = """
SELECT *,
       CASE payment_type WHEN 1 THEN 'Cartão' WHEN 2 THEN 'Dinheiro' WHEN 3 THEN 'Isento'
            WHEN 4 THEN 'Disputa' WHEN 5 THEN 'Desconhecido' WHEN 6 THEN 'Cancelado' ELSE 'Outros' END AS payment_label,
       CASE VendorID WHEN 1 THEN 'Creative Mobile' WHEN 2 THEN 'Verifone' ELSE 'Outros' END AS empresa_tech,
       ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(tpep_pickup_datetime)] AS weekday_pt
FROM clean_trips
"""


def _metric_columns(clean: DataFrame) -> list:
    """Overall metric aggregates; the tip share only when the table has a tip column."""
    metrics = [
        _count().alias("total_trips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_duration_min").alias("avg_duration"),
        _revenue().alias("total_revenue"),
    ]
    if "tip_amount" in clean.columns:
        metrics.append(F.avg(_tip_share()).alias("avg_tip_pct"))
    return metrics


def overall_metrics(clean: DataFrame) -> DataFrame:
    return clean.agg(*_metric_columns(clean))


OVERALL_METRICS_SQL = """
SELECT count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_fare,
       avg(trip_duration_min) AS avg_duration, coalesce(sum(total_amount), 0) AS total_revenue,
       avg(tip_amount / nullif(total_amount, 0)) AS avg_tip_pct
FROM clean_trips
"""


def duration_percentiles(clean: DataFrame) -> DataFrame:
    """Exact percentiles of trip minutes, with linear interpolation between neighbouring values."""
    return exact_percentiles(clean, "trip_duration_min", {f"p{int(q * 100)}_duration": q for q in QUANTILES})


DURATION_PERCENTILES_SQL = """
SELECT quantile_cont(trip_duration_min, 0.5) AS p50_duration, quantile_cont(trip_duration_min, 0.9) AS p90_duration,
       quantile_cont(trip_duration_min, 0.95) AS p95_duration
FROM clean_trips
"""


def trip_summary(clean: DataFrame) -> DataFrame:
    """The overall summary row: metrics, then exact duration percentiles. Both inputs of the join are one row."""
    return overall_metrics(clean).join(duration_percentiles(clean), how="cross")


TRIP_SUMMARY_SQL = """
SELECT count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_fare,
       avg(trip_duration_min) AS avg_duration, coalesce(sum(total_amount), 0) AS total_revenue,
       avg(tip_amount / nullif(total_amount, 0)) AS avg_tip_pct,
       quantile_cont(trip_duration_min, 0.5) AS p50_duration, quantile_cont(trip_duration_min, 0.9) AS p90_duration,
       quantile_cont(trip_duration_min, 0.95) AS p95_duration
FROM clean_trips
"""


def daily_summary(clean: DataFrame) -> DataFrame:
    """Per pickup date; total_trips counts trips that have a distance."""
    return clean.groupBy(F.to_date(PICKUP).alias("date")).agg(
        F.count("trip_distance").alias("total_trips"),
        _revenue().alias("total_revenue"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_duration_min").alias("avg_duration"),
    )


DAILY_SUMMARY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(trip_distance) AS total_trips,
       coalesce(sum(total_amount), 0) AS total_revenue, avg(total_amount) AS avg_fare,
       avg(trip_duration_min) AS avg_duration
FROM clean_trips GROUP BY 1
"""


def period_payment_summary(clean: DataFrame) -> DataFrame | None:
    """Per period and raw payment code; None when the table has no payment column."""
    if "payment_type" not in clean.columns:
        return None
    return (
        clean.where(F.col("payment_type").isNotNull())
        .groupBy("period", "payment_type")
        .agg(F.count("trip_distance").alias("total_trips"), _revenue().alias("total_revenue"))
    )


PERIOD_PAYMENT_SUMMARY_SQL = """
SELECT period, payment_type, count(trip_distance) AS total_trips, coalesce(sum(total_amount), 0) AS total_revenue
FROM clean_trips WHERE payment_type IS NOT NULL GROUP BY 1, 2
"""


def distinct_years(clean: DataFrame) -> DataFrame:
    return clean.select(F.year(PICKUP).alias("year")).distinct()


DISTINCT_YEARS_SQL = "SELECT DISTINCT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year FROM clean_trips"


def distinct_periods(clean: DataFrame) -> DataFrame:
    return clean.select("period").distinct()


DISTINCT_PERIODS_SQL = "SELECT DISTINCT period FROM clean_trips"


def _trip_profile():
    return [
        _count().alias("trips"),
        _revenue().alias("revenue"),
        F.avg("total_amount").alias("avg_fare"),
        F.avg("trip_duration_min").alias("avg_duration"),
        F.avg("trip_distance").alias("avg_distance"),
    ]


_TRIP_PROFILE_SQL = """count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue, avg(total_amount) AS avg_fare,
       avg(trip_duration_min) AS avg_duration, avg(trip_distance) AS avg_distance"""


def yearly_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.year(PICKUP).alias("year")).agg(*_trip_profile())


YEARLY_SUMMARY_SQL = f"""
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, {_TRIP_PROFILE_SQL}
FROM clean_trips GROUP BY 1
"""


def weekend_vs_weekday(clean: DataFrame) -> DataFrame:
    return clean.groupBy("is_weekend").agg(*_trip_profile())


WEEKEND_VS_WEEKDAY_SQL = f"SELECT is_weekend, {_TRIP_PROFILE_SQL} FROM clean_trips GROUP BY 1"


def period_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("period").agg(
        _count().alias("trips"),
        _revenue().alias("revenue"),
        F.avg("trip_duration_min").alias("avg_duration"),
        F.avg("tip_amount").alias("avg_tip"),
    )


PERIOD_SUMMARY_SQL = """
SELECT period, count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue,
       avg(trip_duration_min) AS avg_duration, avg(tip_amount) AS avg_tip
FROM clean_trips GROUP BY 1
"""


def revenue_by_rate_code(clean: DataFrame) -> DataFrame:
    """Trips, revenue and mean fare per raw RatecodeID; unknown codes and null are rows of their own."""
    return clean.groupBy("RatecodeID").agg(
        _count().alias("trips"), _revenue().alias("revenue"), F.avg("total_amount").alias("avg_fare")
    )


REVENUE_BY_RATE_CODE_SQL = """
SELECT RatecodeID, count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue, avg(total_amount) AS avg_fare
FROM clean_trips GROUP BY 1
"""


def distance_duration_matrix(clean: DataFrame) -> DataFrame:
    return clean.groupBy("distance_category", "duration_category").agg(_count().alias("trips"))


DISTANCE_DURATION_MATRIX_SQL = """
SELECT distance_category, duration_category, count(*) AS trips FROM clean_trips GROUP BY 1, 2
"""


def avg_speed_by_hour(clean: DataFrame) -> DataFrame:
    """Mean of per-trip miles per minute, not total distance over total time."""
    speed = F.try_divide(F.col("trip_distance"), F.col("trip_duration_min"))
    return clean.groupBy("hour").agg(_count().alias("trips"), F.avg(speed).alias("avg_speed"))


AVG_SPEED_BY_HOUR_SQL = """
SELECT hour, count(*) AS trips, avg(trip_distance / nullif(trip_duration_min, 0)) AS avg_speed
FROM clean_trips GROUP BY 1
"""


def revenue_per_min_by_hour(clean: DataFrame) -> DataFrame:
    return clean.groupBy("hour").agg(
        _count().alias("trips"),
        F.avg("revenue_per_min").alias("avg_revenue_per_min"),
        F.avg("revenue_per_mile").alias("avg_revenue_per_mile"),
    )


REVENUE_PER_MIN_BY_HOUR_SQL = """
SELECT hour, count(*) AS trips, avg(revenue_per_min) AS avg_revenue_per_min,
       avg(revenue_per_mile) AS avg_revenue_per_mile
FROM clean_trips GROUP BY 1
"""


def revenue_per_mile_by_distance(clean: DataFrame) -> DataFrame:
    return clean.groupBy("distance_category").agg(
        _count().alias("trips"), F.avg("revenue_per_mile").alias("avg_revenue_per_mile")
    )


REVENUE_PER_MILE_BY_DISTANCE_SQL = """
SELECT distance_category, count(*) AS trips, avg(revenue_per_mile) AS avg_revenue_per_mile
FROM clean_trips GROUP BY 1
"""


def duration_percentiles_by_distance(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("distance_category")
        .agg(_count().alias("trips"), F.percentile("trip_duration_min", list(QUANTILES)).alias("_q"))
        .select("distance_category", "trips", *_percentile_columns("_q"))
    )


DURATION_PERCENTILES_BY_DISTANCE_SQL = """
SELECT distance_category, count(*) AS trips, quantile_cont(trip_duration_min, 0.5) AS p50_duration,
       quantile_cont(trip_duration_min, 0.9) AS p90_duration, quantile_cont(trip_duration_min, 0.95) AS p95_duration
FROM clean_trips GROUP BY 1
"""


def _with_share(counts: DataFrame, within: list[str], value: str, out: str = "share") -> DataFrame:
    """value divided by its total within each group of an already aggregated, small table."""
    total = F.sum(value).over(Window.partitionBy(*within))
    return counts.withColumn(out, F.try_divide(F.col(value).cast("double"), total))


def vendor_daily_share(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy(F.to_date(PICKUP).alias("date"), vendor_label(F.col("VendorID")).alias("empresa_tech")).agg(
        _count().alias("trips")
    )
    return _with_share(counts, ["date"], "trips")


VENDOR_DAILY_SHARE_SQL = """
SELECT date, empresa_tech, trips, trips / sum(trips) OVER (PARTITION BY date) AS share FROM (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date,
         CASE VendorID WHEN 1 THEN 'Creative Mobile' WHEN 2 THEN 'Verifone' ELSE 'Outros' END AS empresa_tech,
         count(*) AS trips
  FROM clean_trips GROUP BY 1, 2)
"""


def payment_mix_by_period(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("period", payment_label(F.col("payment_type")).alias("payment_label")).agg(
        _count().alias("trips")
    )
    return _with_share(counts, ["period"], "trips")


_PAYMENT_LABEL_SQL = """CASE payment_type WHEN 1 THEN 'Cartão' WHEN 2 THEN 'Dinheiro' WHEN 3 THEN 'Isento'
         WHEN 4 THEN 'Disputa' WHEN 5 THEN 'Desconhecido' WHEN 6 THEN 'Cancelado' ELSE 'Outros' END"""
_VENDOR_LABEL_SQL = "CASE VendorID WHEN 1 THEN 'Creative Mobile' WHEN 2 THEN 'Verifone' ELSE 'Outros' END"

PAYMENT_MIX_BY_PERIOD_SQL = f"""
SELECT period, payment_label, trips, trips / sum(trips) OVER (PARTITION BY period) AS share FROM (
  SELECT period, {_PAYMENT_LABEL_SQL} AS payment_label, count(*) AS trips
  FROM clean_trips GROUP BY 1, 2)
"""


def passenger_count_distribution(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("passenger_count").agg(_count().alias("trips"))
    return _with_share(counts, [], "trips")


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, trips, trips / sum(trips) OVER () AS share FROM (
  SELECT passenger_count, count(*) AS trips FROM clean_trips GROUP BY 1)
"""


def daily_anomaly_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.to_date(PICKUP).alias("date")).agg(
        _count().alias("trips"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.coalesce(F.sum(F.when(F.col("is_anomaly"), F.col("total_amount"))), F.lit(0.0)).alias("anomaly_revenue"),
    )


DAILY_ANOMALY_SUMMARY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS trips, count_if(is_anomaly) AS anomalies,
       coalesce(sum(CASE WHEN is_anomaly THEN total_amount END), 0) AS anomaly_revenue
FROM clean_trips GROUP BY 1
"""


def _anomaly_rate(clean: DataFrame, key) -> DataFrame:
    return (
        clean.groupBy(key)
        .agg(_count().alias("trips"), F.count_if("is_anomaly").alias("anomalies"))
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("trips"))
    )


def anomaly_rate_by_hour(clean: DataFrame) -> DataFrame:
    return _anomaly_rate(clean, F.col("hour"))


ANOMALY_RATE_BY_HOUR_SQL = """
SELECT hour, count(*) AS trips, count_if(is_anomaly) AS anomalies, count_if(is_anomaly) / count(*) AS anomaly_rate
FROM clean_trips GROUP BY 1
"""


def anomaly_rate_by_vendor(clean: DataFrame) -> DataFrame:
    return _anomaly_rate(clean, vendor_label(F.col("VendorID")).alias("empresa_tech"))


ANOMALY_RATE_BY_VENDOR_SQL = f"""
SELECT {_VENDOR_LABEL_SQL} AS empresa_tech, count(*) AS trips, count_if(is_anomaly) AS anomalies,
       count_if(is_anomaly) / count(*) AS anomaly_rate
FROM clean_trips GROUP BY 1
"""


def tip_pct_by_payment(clean: DataFrame) -> DataFrame:
    return clean.groupBy(payment_label(F.col("payment_type")).alias("payment_label")).agg(
        _count().alias("trips"), F.avg(_tip_share()).alias("avg_tip_pct")
    )


TIP_PCT_BY_PAYMENT_SQL = f"""
SELECT {_PAYMENT_LABEL_SQL} AS payment_label, count(*) AS trips, avg(tip_amount / nullif(total_amount, 0)) AS avg_tip_pct
FROM clean_trips GROUP BY 1
"""


def monthly_revenue_by_vendor(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        F.trunc(F.to_date(PICKUP), "month").alias("month"), vendor_label(F.col("VendorID")).alias("empresa_tech")
    ).agg(_count().alias("trips"), _revenue().alias("revenue"), F.avg("tip_amount").alias("avg_tip"))


MONTHLY_REVENUE_BY_VENDOR_SQL = f"""
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS month, {_VENDOR_LABEL_SQL} AS empresa_tech,
       count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue, avg(tip_amount) AS avg_tip
FROM clean_trips GROUP BY 1, 2
"""


def busiest_hour_per_day(clean: DataFrame) -> DataFrame:
    """Per date, the hour with most trips; the smallest hour wins a tie."""
    per_hour = clean.groupBy(F.to_date(PICKUP).alias("date"), "hour").agg(_count().alias("hour_trips"))
    rank_key = F.col("hour_trips") * F.lit(24) + (F.lit(23) - F.col("hour"))
    return per_hour.groupBy("date").agg(
        F.sum("hour_trips").alias("day_trips"),
        F.max_by("hour", rank_key).alias("busiest_hour"),
        F.max("hour_trips").alias("hour_trips"),
    )


BUSIEST_HOUR_PER_DAY_SQL = """
SELECT date, sum(hour_trips) OVER (PARTITION BY date) AS day_trips, hour AS busiest_hour, hour_trips FROM (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date, hour, count(*) AS hour_trips FROM clean_trips GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY hour_trips DESC, hour) = 1
"""


def hour_weekday_heatmap(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        day_order(F.col(PICKUP)).alias("day_order"), weekday_label(F.col(PICKUP)).alias("weekday_pt"), "hour"
    ).agg(_count().alias("trips"))


_WEEKDAY_PT_SQL = """['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][isodow(tpep_pickup_datetime)]"""

HOUR_WEEKDAY_HEATMAP_SQL = f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_order, {_WEEKDAY_PT_SQL} AS weekday_pt, hour,
       count(*) AS trips
FROM clean_trips GROUP BY 1, 2, 3
"""


def daily_revenue(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.to_date(PICKUP).alias("date")).agg(_revenue().alias("revenue"))


def daily_revenue_rolling(clean: DataFrame) -> DataFrame:
    """Daily revenue and its trailing seven-calendar-day total.

    Each day's revenue is sent to itself and the six following dates, then
    summed per date: a distributed range sum with no single-task window.
    """
    daily = daily_revenue(clean)
    spread = (
        daily.select("date", "revenue", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_ahead"))
        .groupBy(F.date_add("date", F.col("_ahead")).alias("date"))
        .agg(F.sum("revenue").alias("revenue_7d"))
    )
    return daily.join(spread, "date", "left")


DAILY_REVENUE_ROLLING_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, coalesce(sum(total_amount), 0) AS revenue
           FROM clean_trips GROUP BY 1)
SELECT a.date, a.revenue, (SELECT sum(b.revenue) FROM d b WHERE b.date BETWEEN a.date - 6 AND a.date) AS revenue_7d
FROM d a
"""


def yoy_daily_revenue(clean: DataFrame) -> DataFrame:
    """Each day against the same weekday 364 days earlier."""
    daily = daily_revenue(clean)
    prior = daily.select(F.col("date").alias("prior_date"), F.col("revenue").alias("prior_revenue"))
    return (
        daily.withColumn("prior_date", F.date_sub("date", 364))
        .join(prior, "prior_date", "left")
        .select(
            "date",
            "revenue",
            "prior_date",
            "prior_revenue",
            F.try_divide(F.col("revenue") - F.col("prior_revenue"), F.when(F.col("prior_revenue") != 0, F.col("prior_revenue"))).alias("change"),
        )
    )


YOY_DAILY_REVENUE_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, coalesce(sum(total_amount), 0) AS revenue
           FROM clean_trips GROUP BY 1)
SELECT a.date, a.revenue, CAST(a.date - 364 AS DATE) AS prior_date, b.revenue AS prior_revenue,
       (a.revenue - b.revenue) / nullif(b.revenue, 0) AS change
FROM d a LEFT JOIN d b ON b.date = a.date - 364
"""


def pickup_points(clean: DataFrame) -> DataFrame:
    """Pickup coordinates where both are present, one row per trip (repeats stay)."""
    return clean.select(F.col("pickup_latitude").alias("lat"), F.col("pickup_longitude").alias("lon")).dropna()


def pickup_density(clean: DataFrame) -> DataFrame:
    """Clean trips per 0.01-degree pickup cell; a hot cell is pre-aggregated in every task."""
    return (
        clean.where(F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
        .groupBy(cell(F.col("pickup_latitude")).alias("lat_cell"), cell(F.col("pickup_longitude")).alias("lon_cell"))
        .agg(_count().alias("trips"))
    )


PICKUP_DENSITY_SQL = """
SELECT CAST(round(pickup_latitude * 100.0::DOUBLE) AS BIGINT) AS lat_cell,
       CAST(round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS lon_cell, count(*) AS trips
FROM clean_trips WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL GROUP BY 1, 2
"""


def hot_cell_share_by_hour(clean: DataFrame) -> DataFrame:
    """Per pickup hour: clean trips, trips from the busiest pickup cell overall, and their share.

    The busiest cell has the most clean trips over all history (ties go to the
    smallest lat_cell, then lon_cell). One aggregation per (hour, cell) feeds
    both the hour totals and the cell ranking; the chosen cell is a one-row
    table, so joining it is a broadcast of one row.
    """
    per = clean.groupBy(
        "hour", cell(F.col("pickup_latitude")).alias("lat_cell"), cell(F.col("pickup_longitude")).alias("lon_cell")
    ).agg(_count().alias("trips"))
    cells = (
        per.where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull())
        .groupBy("lat_cell", "lon_cell")
        .agg(F.sum("trips").alias("cell_trips"))
    )
    rank = F.row_number().over(Window.orderBy(F.desc("cell_trips"), "lat_cell", "lon_cell"))
    top = cells.withColumn("_rank", rank).where("_rank = 1").select("lat_cell", "lon_cell")
    hot = per.join(F.broadcast(top), ["lat_cell", "lon_cell"]).select("hour", F.col("trips").alias("hot_trips"))
    hours = per.groupBy("hour").agg(F.sum("trips").alias("trips"))
    return hours.join(hot, "hour", "left").select(
        "hour",
        "trips",
        F.coalesce(F.col("hot_trips"), F.lit(0)).cast("bigint").alias("hot_trips"),
        (F.coalesce(F.col("hot_trips"), F.lit(0)) / F.col("trips")).alias("share"),
    )


HOT_CELL_SHARE_BY_HOUR_SQL = """
WITH per AS (
  SELECT hour, CAST(round(pickup_latitude * 100.0::DOUBLE) AS BIGINT) AS lat_cell,
         CAST(round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS lon_cell, count(*) AS trips
  FROM clean_trips GROUP BY 1, 2, 3),
top AS (
  SELECT lat_cell, lon_cell FROM per WHERE lat_cell IS NOT NULL AND lon_cell IS NOT NULL
  GROUP BY 1, 2 ORDER BY sum(trips) DESC, lat_cell, lon_cell LIMIT 1),
hot AS (SELECT per.hour, per.trips FROM per JOIN top USING (lat_cell, lon_cell)),
hours AS (SELECT hour, CAST(sum(trips) AS BIGINT) AS trips FROM per GROUP BY 1)
SELECT h.hour, h.trips, coalesce(hot.trips, 0) AS hot_trips, coalesce(hot.trips, 0) / h.trips AS share
FROM hours h LEFT JOIN hot ON hot.hour = h.hour
"""


def pickup_dropoff_flows(clean: DataFrame) -> DataFrame:
    coords = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    present = F.lit(True)
    for c in coords:
        present = present & F.col(c).isNotNull()
    return (
        clean.where(present)
        .groupBy(
            cell(F.col("pickup_latitude")).alias("pickup_lat_cell"),
            cell(F.col("pickup_longitude")).alias("pickup_lon_cell"),
            cell(F.col("dropoff_latitude")).alias("dropoff_lat_cell"),
            cell(F.col("dropoff_longitude")).alias("dropoff_lon_cell"),
        )
        .agg(
            _count().alias("trips"),
            F.avg("trip_duration_min").alias("avg_duration"),
            F.avg("total_amount").alias("avg_fare"),
        )
    )


PICKUP_DROPOFF_FLOWS_SQL = """
SELECT CAST(round(pickup_latitude * 100.0::DOUBLE) AS BIGINT) AS pickup_lat_cell,
       CAST(round(pickup_longitude * 100.0::DOUBLE) AS BIGINT) AS pickup_lon_cell,
       CAST(round(dropoff_latitude * 100.0::DOUBLE) AS BIGINT) AS dropoff_lat_cell,
       CAST(round(dropoff_longitude * 100.0::DOUBLE) AS BIGINT) AS dropoff_lon_cell,
       count(*) AS trips, avg(trip_duration_min) AS avg_duration, avg(total_amount) AS avg_fare
FROM clean_trips
WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL
  AND dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def approx_duration_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles from a mergeable quantile sketch; rank error at most 1/accuracy."""
    return clean.agg(
        F.percentile_approx("trip_duration_min", list(QUANTILES), accuracy).alias("_q")
    ).select(*_percentile_columns("_q"))


def approx_median_duration_by_hour(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return clean.groupBy("hour").agg(
        _count().alias("trips"),
        F.percentile_approx("trip_duration_min", 0.5, accuracy).alias("median_duration"),
    )


def approx_distinct_cells(clean: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per date, a mergeable HLL sketch estimate of distinct pickup cells and the exact trip count.

    Sketches stay exact-size lists while a date has few cells and switch to
    HLL registers (relative standard error about 1.04 / sqrt(2^lg_config_k),
    1.6% by default) as the count grows. A cell is encoded as one long.
    """
    located = clean.where(F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
    cell_id = cell(F.col("pickup_latitude")) * F.lit(100_000) + cell(F.col("pickup_longitude"))
    return located.groupBy(F.to_date(PICKUP).alias("date")).agg(
        _count().alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg(cell_id, lg_config_k)).alias("cells"),
    )
