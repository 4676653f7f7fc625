"""Bad records cost nothing but themselves, and each message counts once, by its latest record."""

import datetime as dt
import json

from inquirydesk.plans import weekly as W

from .fixtures import golden_mailbox


def test_latest_record_decides_the_week(spark):
    mb = golden_mailbox(spark)
    first = mb.messages.where("id = '1'")
    later = first.selectExpr(*[
        "timestamp'2030-01-01' AS exported_at" if c == "exported_at" else "'2024-01-16T09:00:00Z' AS receivedDateTime" if c == "receivedDateTime" else f"`{c}`"
        for c in first.columns
    ])
    mb = mb.with_messages(mb.messages.unionByName(later))
    ids = lambda *ends: sorted(r.id for r in W.scanned_messages(mb, W.Weeks.ending(*ends)).collect())
    assert "1" not in ids(dt.date(2024, 1, 14)) and "1" in ids(dt.date(2024, 1, 21))


def test_overlapping_weeks_hold_each_message_once(spark):
    mb, ends = golden_mailbox(spark), (dt.date(2024, 1, 12), dt.date(2024, 1, 14))
    scanned = {e: [r.id for r in W.scanned_messages(mb, W.Weeks.ending(e)).collect()] for e in ends}
    both = W.classified_weeks(mb, W.Weeks.ending(*ends)).select("week_end", "id").collect()
    assert sorted(map(tuple, both)) == sorted((e, i) for e in ends for i in scanned[e])
