"""Per-selection dashboard tables against a brute-force evaluation in Python."""

from collections import defaultdict

import pytest

from farebox.functions.labels import PAYMENT_LABELS, VENDOR_LABELS, WEEKDAY_NAMES
from farebox.operators import dashboard
from farebox.plans import reports
from farebox.sources.tables import read_table

SELECTION_SCHEMA = "selection_id bigint, label string, years array<int>, periods array<string>"
# Made-up selections covering null lists, empty lists, null elements and exact-match rules.
EXTRA_SELECTIONS = [
    (101, "null lists", None, None),
    (102, "empty years", [], None),
    (103, "null element only", [None], ["manhã"]),
    (104, "repeated", [2015, 2015, 2016], ["noite", "noite"]),
    (105, "decomposed manha", None, ["manhã"]),
    (106, "capitalised", None, ["Tarde", " noite"]),
    (107, "no such year", [1999], None),
]


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    clean = reports.clean(spark, sf001).cache()
    selections = read_table(spark, sf001, "dashboard_selections").unionByName(
        spark.createDataFrame(EXTRA_SELECTIONS, SELECTION_SCHEMA)
    )
    trips = clean.select(
        "row_id", "tpep_pickup_datetime", "period", "hour", "payment_type", "VendorID", "total_amount", "tip_amount", "is_anomaly"
    ).collect()
    return clean, selections, trips, selections.collect()


def _kept(trips, sel):
    years = None if sel["years"] is None else {y for y in sel["years"] if y is not None}
    periods = None if sel["periods"] is None else {p for p in sel["periods"] if p is not None}
    return [
        t
        for t in trips
        if (years is None or t["tpep_pickup_datetime"].year in years) and (periods is None or t["period"] in periods)
    ]


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_selected_trips(inputs):
    clean, selections, trips, sels = inputs
    got = {(r["selection_id"], r["row_id"]) for r in dashboard.selected_trips(clean, selections).collect()}
    want = {(s["selection_id"], t["row_id"]) for s in sels for t in _kept(trips, s)}
    assert got == want
    assert not any(sid in (102, 103, 105, 107) for sid, _ in got)


def test_headline_kpis_and_anomalies(inputs):
    clean, selections, trips, sels = inputs
    got = {r["selection_id"]: r for r in dashboard.dashboard_summary(clean, selections).collect()}
    assert set(got) == {s["selection_id"] for s in sels}
    for s in sels:
        kept = _kept(trips, s)
        r = got[s["selection_id"]]
        assert r["total_trips"] == len(kept)
        assert r["total_revenue"] == pytest.approx(sum(t["total_amount"] or 0 for t in kept))
        assert r["avg_ticket"] == pytest.approx(_mean([t["total_amount"] for t in kept]))
        assert r["avg_tip"] == pytest.approx(_mean([t["tip_amount"] for t in kept]))
        assert r["anomalies"] == sum(1 for t in kept if t["is_anomaly"])


def test_hourly_and_weekday_demand(inputs):
    clean, selections, trips, sels = inputs
    hourly = {(r["selection_id"], r["hour"]): r["qtd"] for r in dashboard.hourly_demand(clean, selections).collect()}
    weekday = {(r["selection_id"], r["day_order"]): r for r in dashboard.weekday_demand(clean, selections).collect()}
    assert len(weekday) == 7 * len(sels)
    for s in sels:
        kept = _kept(trips, s)
        hours, days = defaultdict(int), defaultdict(int)
        for t in kept:
            hours[t["hour"]] += 1
            days[t["tpep_pickup_datetime"].weekday() + 1] += 1
        assert {h: q for (sid, h), q in hourly.items() if sid == s["selection_id"]} == dict(hours)
        for d in range(1, 8):
            r = weekday[(s["selection_id"], d)]
            assert r["weekday_pt"] == WEEKDAY_NAMES[d - 1]
            assert r["qtd"] == days.get(d)


def test_payment_share_and_vendor_performance(inputs):
    clean, selections, trips, sels = inputs
    shares = defaultdict(dict)
    for r in dashboard.payment_share(clean, selections).collect():
        shares[r["selection_id"]][r["payment_label"]] = (r["total_amount"], r["share"])
    vendors = defaultdict(dict)
    for r in dashboard.vendor_performance(clean, selections).collect():
        vendors[r["selection_id"]][r["empresa_tech"]] = (r["receita"], r["gorjeta_media"])
    for s in sels:
        kept = _kept(trips, s)
        pay, ven, tips = defaultdict(float), defaultdict(float), defaultdict(list)
        for t in kept:
            pay[PAYMENT_LABELS.get(t["payment_type"], "Outros")] += t["total_amount"] or 0
            label = VENDOR_LABELS.get(t["VendorID"], "Outros")
            ven[label] += t["total_amount"] or 0
            tips[label].append(t["tip_amount"])
        got = shares.get(s["selection_id"], {})
        assert set(got) == set(pay)
        total = sum(pay.values())
        for label, amount in pay.items():
            assert got[label][0] == pytest.approx(amount)
            assert got[label][1] == pytest.approx(amount / total)
        if got:
            assert sum(v[1] for v in got.values()) == pytest.approx(1.0)
        gotv = vendors.get(s["selection_id"], {})
        assert set(gotv) == set(ven)
        for label in ven:
            assert gotv[label][0] == pytest.approx(ven[label])
            assert gotv[label][1] == pytest.approx(_mean(tips[label]))


def test_selection_broadcast_is_checked(inputs):
    clean, selections, _, _ = inputs
    plan = dashboard.selected_trips(clean, selections)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_anomaly_report_is_sorted(spark, sf001):
    rows = reports.anomaly_report(spark, sf001).collect()
    keys = [(-(r["Valor ($)"] if r["Valor ($)"] is not None else float("-inf")), r["row_id"]) for r in rows]
    assert keys == sorted(keys)
