"""Dashboard tables for saved selections of pickup years and day periods.

A selection keeps a trip when the trip's year is in its year list and its period
in its period list; a null list means every value, an empty list nothing, and a
null element matches nothing. Matching is an equi-join: each selection becomes
(year key, period key) rows, where a null year key stands for "every year" and
"every period" lists the four day periods; each trip, or each row of a small
pre-aggregate of trips, is matched once with its own year and once with the
year wildcard. Figures per selection are computed by
pre-aggregating trips per (year, period, dimension) in one pass over the data
and then combining those small partial results per selection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.functions import PERIODS, cell, payment_label, vendor_label
from farebox.functions.labels import WEEKDAY_NAMES

PICKUP = "tpep_pickup_datetime"


def _present_distinct(values: Column) -> Column:
    return F.array_distinct(F.filter(values, lambda v: v.isNotNull()))


def select_trips(clean: DataFrame, years=None, periods=None) -> DataFrame:
    """Trips of one selection: pickup year in years and period in periods.

    None means every value, an empty list keeps nothing, and a None element
    matches nothing; matching is exact.
    """
    keep = F.lit(True)
    if years is not None:
        keep = keep & F.year(PICKUP).isin([y for y in years if y is not None])
    if periods is not None:
        keep = keep & F.col("period").isin([p for p in periods if p is not None])
    return clean.where(keep)


def selection_keys(selections: DataFrame) -> DataFrame:
    """(selection_id, year_key, period_key) rows; a null year_key matches every year.

    Clean trips only carry the four day periods, so a selection of every period
    lists those four; years have no fixed domain and keep a null wildcard.
    """
    year_keys = F.when(F.col("years").isNull(), F.array(F.lit(None).cast("int"))).otherwise(_present_distinct(F.col("years")))
    period_keys = F.when(F.col("periods").isNull(), F.array(*[F.lit(p) for p in PERIODS])).otherwise(
        _present_distinct(F.col("periods"))
    )
    return (
        selections.select("selection_id", F.explode(year_keys).alias("year_key"), period_keys.alias("_periods"))
        .select("selection_id", "year_key", F.explode("_periods").alias("period_key"))
    )


def _match_selections(rows: DataFrame, selections: DataFrame, year: Column, period: Column) -> DataFrame:
    """Pair rows with every selection that keeps them, via an equi-join.

    Each row is probed twice, with its own year and with the year wildcard.
    """
    keyed = rows.select("*", F.explode(F.array(year, F.lit(None).cast("int"))).alias("_year_key"), period.alias("_period_key"))
    keys = selection_keys(selections)
    matched = keyed.join(
        keys,
        keyed["_year_key"].eqNullSafe(keys["year_key"]) & (keyed["_period_key"] == keys["period_key"]),
        "inner",
    )
    return matched.drop("_year_key", "_period_key", "year_key", "period_key")


def selected_trips(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """(selection_id, row_id) for every selection and clean trip it keeps."""
    trips = clean.select("row_id", F.year(PICKUP).alias("_year"), F.col("period").alias("_period"))
    return _match_selections(trips, selections, F.col("_year"), F.col("_period")).select("selection_id", "row_id")


def _per_selection(clean: DataFrame, selections: DataFrame, dims: dict, parts: dict) -> DataFrame:
    """Sum additive parts per (selection, dims) from a per-(year, period, dims) pre-aggregate."""
    partial = clean.groupBy(F.year(PICKUP).alias("_year"), F.col("period").alias("_period"), *[c.alias(n) for n, c in dims.items()]).agg(
        *[agg.alias(name) for name, agg in parts.items()]
    )
    matched = _match_selections(partial, selections, F.col("_year"), F.col("_period"))
    return matched.groupBy("selection_id", *dims.keys()).agg(*[F.sum(name).alias(name) for name in parts])


def _kpi_parts() -> dict:
    return {
        "trips": F.count(F.lit(1)),
        "revenue": F.sum("total_amount"),
        "fares": F.count("total_amount"),
        "tips": F.sum("tip_amount"),
        "tipped": F.count("tip_amount"),
        "anomalies": F.count_if("is_anomaly"),
    }


def _kpis(clean: DataFrame, selections: DataFrame) -> DataFrame:
    parts = _per_selection(clean, selections, {}, _kpi_parts())
    return selections.select("selection_id").join(parts, "selection_id", "left").select(
        "selection_id",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.col("revenue"), F.col("fares")).alias("avg_ticket"),
        F.try_divide(F.col("tips"), F.col("tipped")).alias("avg_tip"),
        F.coalesce(F.col("anomalies"), F.lit(0)).cast("bigint").alias("anomalies"),
    )


def headline_kpis(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """Trips, revenue, mean ticket and mean tip per selection, also for selections keeping nothing."""
    return _kpis(clean, selections).drop("anomalies")


def anomaly_count(clean: DataFrame, selections: DataFrame) -> DataFrame:
    return _kpis(clean, selections).select("selection_id", "anomalies")


def dashboard_summary(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """Headline figures and anomaly count per selection, in one pass."""
    return _kpis(clean, selections)


def hourly_demand(clean: DataFrame, selections: DataFrame) -> DataFrame:
    return _per_selection(clean, selections, {"hour": F.col("hour")}, {"qtd": F.count(F.lit(1))}).select(
        "selection_id", "hour", F.col("qtd").cast("bigint").alias("qtd")
    )


def weekday_demand(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """Seven rows per selection, Monday first; a weekday without kept trips has a null count."""
    counts = _per_selection(
        clean, selections, {"day_order": F.weekday(PICKUP) + 1}, {"qtd": F.count(F.lit(1))}
    )
    days = selections.select(
        "selection_id", F.posexplode(F.array(*[F.lit(n) for n in WEEKDAY_NAMES])).alias("_pos", "weekday_pt")
    ).select("selection_id", (F.col("_pos") + 1).alias("day_order"), "weekday_pt")
    return days.join(counts, ["selection_id", "day_order"], "left").select(
        "selection_id", "day_order", "weekday_pt", F.col("qtd").cast("bigint").alias("qtd")
    ).orderBy("selection_id", "day_order")


def payment_share(clean: DataFrame, selections: DataFrame) -> DataFrame:
    sums = _per_selection(
        clean,
        selections,
        {"payment_label": payment_label(F.col("payment_type"))},
        {"revenue": F.sum("total_amount")},
    ).select("selection_id", "payment_label", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_amount"))
    total = F.sum("total_amount").over(Window.partitionBy("selection_id"))
    return sums.withColumn("share", F.try_divide(F.col("total_amount"), F.when(total != 0, total)))


def vendor_performance(clean: DataFrame, selections: DataFrame) -> DataFrame:
    parts = _per_selection(
        clean,
        selections,
        {"empresa_tech": vendor_label(F.col("VendorID"))},
        {"revenue": F.sum("total_amount"), "tips": F.sum("tip_amount"), "tipped": F.count("tip_amount")},
    )
    return parts.select(
        "selection_id",
        "empresa_tech",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("receita"),
        F.try_divide(F.col("tips"), F.col("tipped")).alias("gorjeta_media"),
    )


def selection_pickup_density(clean: DataFrame, selections: DataFrame) -> DataFrame:
    located = clean.where(F.col("pickup_latitude").isNotNull() & F.col("pickup_longitude").isNotNull())
    return _per_selection(
        located,
        selections,
        {"lat_cell": cell(F.col("pickup_latitude")), "lon_cell": cell(F.col("pickup_longitude"))},
        {"trips": F.count(F.lit(1))},
    ).select("selection_id", "lat_cell", "lon_cell", F.col("trips").cast("bigint").alias("trips"))


# Display names of the anomaly report's columns.
ANOMALY_REPORT_COLUMNS = {
    "tpep_pickup_datetime": "Data/Hora",
    "empresa_tech": "Empresa",
    "trip_distance": "Distância (mi)",
    "trip_duration_min": "Duração (min)",
    "total_amount": "Valor ($)",
    "payment_label": "Pagamento",
}


def anomaly_report(clean: DataFrame) -> DataFrame:
    """Flagged trips with display columns, most expensive first (nulls last, then by row_id)."""
    flagged = clean.where("is_anomaly").select(
        "row_id",
        PICKUP,
        vendor_label(F.col("VendorID")).alias("empresa_tech"),
        "trip_distance",
        "trip_duration_min",
        "total_amount",
        payment_label(F.col("payment_type")).alias("payment_label"),
    )
    return flagged.orderBy(F.desc_nulls_last("total_amount"), "row_id").select(
        "row_id", *[F.col(c).alias(n) for c, n in ANOMALY_REPORT_COLUMNS.items()]
    )


def selection_anomaly_report(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """The anomaly report of every selection, each selection's rows most expensive first."""
    flagged = clean.where("is_anomaly")
    kept = _match_selections(
        flagged.withColumns({"_year": F.year(PICKUP), "_period": F.col("period")}),
        selections,
        F.col("_year"),
        F.col("_period"),
    )
    return kept.orderBy("selection_id", F.desc_nulls_last("total_amount"), "row_id").select(
        "selection_id",
        "row_id",
        F.col(PICKUP).alias(ANOMALY_REPORT_COLUMNS[PICKUP]),
        vendor_label(F.col("VendorID")).alias("Empresa"),
        F.col("trip_distance").alias("Distância (mi)"),
        F.col("trip_duration_min").alias("Duração (min)"),
        F.col("total_amount").alias("Valor ($)"),
        payment_label(F.col("payment_type")).alias("Pagamento"),
    )


# DuckDB statements for the per-selection tables; kept_trips pairs every
# selection with the clean trips it keeps.
_KEPT_TRIPS_SQL = """WITH kept_trips AS (
  SELECT s.selection_id, c.* FROM clean_trips c JOIN dashboard_selections s
    ON (s.years IS NULL OR list_contains(s.years, CAST(year(c.tpep_pickup_datetime) AS INTEGER)))
   AND (s.periods IS NULL OR list_contains(s.periods, c.period)))"""
_PAYMENT_LABEL_SQL = """CASE payment_type WHEN 1 THEN 'Cartão' WHEN 2 THEN 'Dinheiro' WHEN 3 THEN 'Isento'
    WHEN 4 THEN 'Disputa' WHEN 5 THEN 'Desconhecido' WHEN 6 THEN 'Cancelado' ELSE 'Outros' END"""
_VENDOR_LABEL_SQL = "CASE VendorID WHEN 1 THEN 'Creative Mobile' WHEN 2 THEN 'Verifone' ELSE 'Outros' END"

SELECTED_TRIPS_SQL = _KEPT_TRIPS_SQL + " SELECT selection_id, row_id FROM kept_trips"

HEADLINE_KPIS_SQL = _KEPT_TRIPS_SQL + """
SELECT s.selection_id, count(k.row_id) AS total_trips, coalesce(sum(k.total_amount), 0) AS total_revenue,
       avg(k.total_amount) AS avg_ticket, avg(k.tip_amount) AS avg_tip
FROM dashboard_selections s LEFT JOIN kept_trips k ON k.selection_id = s.selection_id GROUP BY 1
"""

ANOMALY_COUNT_SQL = _KEPT_TRIPS_SQL + """
SELECT s.selection_id, count_if(coalesce(k.is_anomaly, false)) AS anomalies
FROM dashboard_selections s LEFT JOIN kept_trips k ON k.selection_id = s.selection_id GROUP BY 1
"""

DASHBOARD_REFRESH_SQL = _KEPT_TRIPS_SQL + """
SELECT s.selection_id, count(k.row_id) AS total_trips, coalesce(sum(k.total_amount), 0) AS total_revenue,
       avg(k.total_amount) AS avg_ticket, avg(k.tip_amount) AS avg_tip,
       count_if(coalesce(k.is_anomaly, false)) AS anomalies
FROM dashboard_selections s LEFT JOIN kept_trips k ON k.selection_id = s.selection_id GROUP BY 1
"""

HOURLY_DEMAND_SQL = _KEPT_TRIPS_SQL + " SELECT selection_id, hour, count(*) AS qtd FROM kept_trips GROUP BY 1, 2"

WEEKDAY_DEMAND_SQL = _KEPT_TRIPS_SQL + """,
days AS (SELECT CAST(d AS INTEGER) AS day_order,
                ['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'][d] AS weekday_pt
         FROM range(1, 8) t(d)),
counts AS (SELECT selection_id, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_order, count(*) AS qtd
           FROM kept_trips GROUP BY 1, 2)
SELECT s.selection_id, d.day_order, d.weekday_pt, c.qtd
FROM dashboard_selections s CROSS JOIN days d
LEFT JOIN counts c ON c.selection_id = s.selection_id AND c.day_order = d.day_order
"""

PAYMENT_SHARE_SQL = _KEPT_TRIPS_SQL + f"""
SELECT selection_id, payment_label, total_amount,
       total_amount / nullif(sum(total_amount) OVER (PARTITION BY selection_id), 0) AS share
FROM (SELECT selection_id, {_PAYMENT_LABEL_SQL} AS payment_label, coalesce(sum(total_amount), 0) AS total_amount
      FROM kept_trips GROUP BY 1, 2)
"""

VENDOR_PERFORMANCE_SQL = _KEPT_TRIPS_SQL + f"""
SELECT selection_id, {_VENDOR_LABEL_SQL} AS empresa_tech, coalesce(sum(total_amount), 0) AS receita,
       avg(tip_amount) AS gorjeta_media
FROM kept_trips GROUP BY 1, 2
"""

ANOMALY_REPORT_SQL = f"""
SELECT row_id, tpep_pickup_datetime AS "Data/Hora", {_VENDOR_LABEL_SQL} AS "Empresa",
       trip_distance AS "Distância (mi)", trip_duration_min AS "Duração (min)", total_amount AS "Valor ($)",
       {_PAYMENT_LABEL_SQL} AS "Pagamento"
FROM clean_trips WHERE is_anomaly
ORDER BY total_amount DESC NULLS LAST, row_id
"""
