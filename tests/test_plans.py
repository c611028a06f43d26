"""Physical plans: one shuffle to clean, partial work before every shuffle, no Python in the hot path."""

from farebox.plans import batch, reports


def _plan(df) -> str:
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_plan_has_one_shuffle_and_a_partial_limit(spark, sf001):
    plan = _plan(reports.clean(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    exchanges = [at for at, line in enumerate(plan.splitlines()) if "Exchange" in line and "hashpartitioning" in line]
    assert len(exchanges) == 1 and "REPARTITION" not in plan
    assert any("Filter" in line and "_valid" in line for line in plan.splitlines()[exchanges[0] :])


def test_summaries_aggregate_partially(spark, sf001):
    plan = _plan(reports.pickup_density(spark, sf001))
    assert "partial_count" in plan


def test_scan_prunes_columns(spark, sf001):
    plan = reports.pickup_density(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "fare_amount" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_rejected_trips_stay_in_the_quarantine_table(spark, sf0001):
    returned = batch.quarantine_rejected_trips(spark, sf0001)
    kept = spark.read.table(batch.REJECTED_TABLE)
    assert kept.count() == reports.rejected_trips(spark, sf0001).count() > 0
    assert kept.exceptAll(returned).isEmpty() and returned.exceptAll(kept).isEmpty()
