"""Runs of requests, the run's switches, and changed rules, each against a plainer way to the same result."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from inquirydesk.operators.request_runs import request_runs
from inquirydesk.plans import weekly as W
from inquirydesk.plans.classify import Switches
from inquirydesk.plans.run import WeeklyRun
from inquirydesk.plans.switches import switch_impact

from .fixtures import golden_mailbox, message

RUN_AT = dt.datetime(2024, 2, 1)


def plain_runs(rows, days):
    keyed = defaultdict(list)
    for brand, key, at, label in rows:
        keyed[brand, key].append((at, label))
    found = []
    for key, requests in keyed.items():
        runs, last = [], None
        for at, label in sorted(requests):
            if last is None or at - last > dt.timedelta(days=days):
                runs.append([])
            runs[-1].append((at, label))
            last = at
        found += [(*key, r[0][0], r[-1][0], len(r), len({b for _, b in r}), r[0][1], len({b for _, b in r}) > 1) for r in runs]
    return sorted(found)


@pytest.mark.parametrize("days", [0, 1, 3])
def test_request_runs(spark, days):
    r = random.Random(days)
    start = dt.datetime(2024, 1, 1)
    rows = [("A", r.choice(["hot", "hot", "k1", "k2"]), start + dt.timedelta(seconds=r.choice([86400 * r.randint(0, 90), r.randint(0, 86400 * 90)])), r.choice("xyzÉ")) for _ in range(400)]
    rows += [("B", "edge", start + dt.timedelta(days=days * i, seconds=max(0, i - 3)), "x") for i in range(6)]
    found = request_runs(spark.createDataFrame(rows, "brand_name string, territory_key string, received_utc timestamp, broker_brand string"), days)
    assert sorted(map(tuple, found.collect())) == plain_runs(rows, days)


def test_switches_equal_a_run_for_each_setting(spark):
    extra = [
        # A reply that would displace the inquiry of its territory, a forward, and a chat reply.
        message("11", "A0", "2024-01-09T08:00:00Z", ["in@alpha.example"], "b@northnet.example", "RE: Lead in Austin, TX"),
        message("12", "z", "2024-01-09T08:30:00Z", ["in@beta.example"], "b@northnet.example", "FW: Lead in Reno, NV"),
        message("13", "y", "2024-01-09T08:30:00Z", ["in@beta.example"], "b@northnet.example", "please reply in chat"),
    ]
    mb = golden_mailbox(spark, extra)
    found = {tuple(r)[:4]: (r.n, r.difference) for r in switch_impact(mb, WeeklyRun(mb, W.Weeks.every(), RUN_AT).classified).collect()}
    assert len(found) == 2 * 4 * 4
    counts = {}
    for skip in (True, False):
        for count in (True, False):
            facts = WeeklyRun(mb, W.Weeks.every(), RUN_AT, Switches(skip, count)).facts
            for r in facts.groupBy("week_end", "brand_name").count().collect():
                counts[r.week_end - dt.timedelta(days=7), r.brand_name, skip, count] = r["count"]
    assert {k: n for k, (n, _) in found.items() if n} == counts
    assert all(difference == n - found[*k[:2], True, True][0] for k, (n, difference) in found.items())
    assert any(difference for _, difference in found.values())
