"""Each relational query against its DuckDB statement, over the same raw tables."""

import datetime as dt
import math

import duckdb
import pytest

from farebox.operators import cleaning, dashboard, demand, fleet, freshness, release, routes, sharing, summaries, surges
from farebox.operators.reference_sql import CLEAN_TRIPS_SQL, over_clean_trips
from farebox.plans import batch, reports

TABLES = ("trip_records", "landing_files", "demand_requests", "dashboard_selections")


def _statements():
    pairs = {"clean_trip_rows": CLEAN_TRIPS_SQL}
    for module in (cleaning, summaries, dashboard, demand, freshness, fleet, routes, release, sharing, surges):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if hasattr(reports, query) or query in ("route_fare_outliers", "demand_surges"):
                    pairs[query] = over_clean_trips(getattr(module, name))
    return pairs


STATEMENTS = _statements()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None if isinstance(v, float) and math.isnan(v) else v


def _rows(rows):
    def order(row):
        return repr([float(f"{x:.6g}") if isinstance(x, float) else x for x in row])

    return sorted((tuple(_norm(x) for x in r) for r in rows), key=order)


def _equal(a, b) -> bool:
    """Equal values; sums of floats may differ in their last digits, as their order is open."""
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("query", sorted(STATEMENTS))
def test_matches_duckdb(spark, tables, query):
    folder, con = tables
    result = getattr(reports, query, None) or getattr(batch, query)
    result = result(spark, folder)
    expected = con.sql(STATEMENTS[query])
    assert result.columns == expected.columns
    found, wanted = _rows(result.collect()), _rows(expected.fetchall())
    assert len(found) == len(wanted)
    assert [pair for pair in zip(found, wanted, strict=True) if not all(map(_equal, *pair))] == []
