"""The ten-message golden week, traced by hand, through every weekly output."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from inquirydesk.plans import weekly as W
from inquirydesk.plans.run import WeeklyRun, only_week

from .fixtures import golden_mailbox

WEEK = dt.date(2024, 1, 14)
RUN_TS = dt.datetime(2024, 1, 14, 6, 0, 0)


@pytest.fixture(scope="module")
def run(spark):
    return WeeklyRun(golden_mailbox(spark), W.Weeks.ending(WEEK), RUN_TS)


def by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_classification(run):
    got = by_id(run.classified, "brand_name", "broker_brand", "territory", "attempted", "fetched",
                "skipped_reason")
    assert set(got) == {str(i) for i in range(1, 10)}
    assert got["1"][:3] == ("Alpha", "NorthNet", "Austin, Tx")
    assert got["4"][5] == "Reply"
    assert got["5"][:3] == ("Beta", "SouthCo", "Boise, Id")
    assert got["6"] == ("Alpha", "NorthNet", "Waco, Tx", True, True, "")
    assert got["7"][:5] == ("Beta", "Others | ABC Partners", "", True, False)
    assert got["9"][:3] == ("Unmapped", "SouthCo", "Erie, Pa")
    tiers = by_id(run.classified, "tier")
    assert tiers["6"] == ("roster",) and tiers["5"] == ("subject",) and tiers["1"] == ("sender",)


def test_dedup_and_sequence(run):
    kept = {r["id"]: r["seq"] for r in run.numbered.collect()}
    assert kept == {"2": 1, "5": 1, "6": 2, "7": 1, "8": 2, "9": 1}


def test_tables(run):
    assert only_week(run.audit_table(), WEEK).count() == 9
    assert only_week(run.fact_table(), WEEK).count() == 6
    unmapped = only_week(run.unmapped_table(), WEEK).collect()
    assert len(unmapped) == 1 and unmapped[0]["broker_brand"] == "SouthCo"
    fact = only_week(run.fact_table(), WEEK).where(F.col("subject") == "Question").collect()[0]
    assert fact["received_utc"] == dt.datetime(2024, 1, 11)
    assert fact["run_date_from"] == dt.date(2024, 1, 7) and fact["run_date_to"] == dt.date(2024, 1, 13)


def test_summary(run):
    rows = {(r["brand_name"], r["bucket"]): (r["position"], r["n"]) for r in run.summary().collect()}
    assert rows[("Alpha", "NorthNet")] == (2, 2) and rows[("Alpha", "Total")] == (4, 2)
    assert rows[("Beta", "SouthCo")] == (1, 1) and rows[("Beta", "Others")] == (3, 2)
    assert rows[("Beta", "Total")] == (4, 3) and rows[("Gamma", "Total")] == (4, 0)
    assert {r["week_label"] for r in run.summary().collect()} == {"01.07-01.13.24"}
    assert len(rows) == 12
