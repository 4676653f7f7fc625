"""Which weeks cover a message, also when there are many."""

import datetime as dt

from inquirydesk.plans.weekly import Weeks, with_weeks


def test_weeks_that_cover_a_message(spark):
    ends = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * k) for k in range(40)] + [dt.date(2024, 1, 10)]
    times = ["2023-12-30T23:59:59Z", "2023-12-31T00:00:00Z", "2024-01-06T23:59:59Z", "2024-01-07T00:00:00Z", "2024-01-09T12:00:00Z", "2024-01-10T00:00:00Z", "never"]
    rows = with_weeks(spark.createDataFrame([(t,) for t in times], "receivedDateTime string"), Weeks.ending(*ends)).collect()

    def covering(text):
        day = dt.date.fromisoformat(text[:10])
        return [e for e in sorted(ends) if e - dt.timedelta(days=7) <= day < e]

    assert {r.receivedDateTime: r.week_ends for r in rows} == {t: c for t in times[:-1] if (c := covering(t))}


def test_many_weeks_make_no_longer_plan(spark):
    times = spark.createDataFrame([], "receivedDateTime string")
    ends = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * k) for k in range(200)]
    plan = with_weeks(times, Weeks.ending(*ends))._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan.upper().replace(" ", "")
