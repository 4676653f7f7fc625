"""Merging raw pages: what a page holds, which record wins, and that a second merge changes nothing."""

import datetime as dt
import json
import random

import pytest

from inquirydesk.schemas import INPUT_DDL, MESSAGE_FIELDS, struct_type
from inquirydesk.sources import page_merge

GOOD = {"id": "a", "subject": "S", "from": {"emailAddress": {"name": None, "address": "a@x.example", "more": 1}}, "toRecipients": [None, {"emailAddress": None}], "unknown": [1]}


def plain_records(page):
    """What the standard parser makes of a page."""
    try:
        value = json.loads(page, parse_constant=lambda _: 1 / 0)["value"]
        return value if isinstance(value, list) and isinstance(json.loads(page), dict) else None
    except (ValueError, TypeError, KeyError, ZeroDivisionError):
        return None


def test_pages_are_read_as_json():
    # Made up: a good page, and the same with characters taken out, doubled or put in.
    r = random.Random(2)
    page = json.dumps({"next": {"value": [1]}, "value": [GOOD, 3, None, {"id": "é\"]}"}], "x": "]"}, indent=1)
    pages = [page, "", "{}", "[]", '{"value": []}', '{"value": [1,]}', '{"value": [1] }x', '{"value": [NaN]}', '{"value": 1, "value": [2]}', '{"value": [2], "value": 1}', ' {"value":[ 1 , 2 ]}\n', '"value"', '{"value": [1}', "{value: []}", '{1: [], "value": []}']
    for _ in range(3000):
        at = r.randrange(len(page))
        pages.append(page[:at] + r.choice(["", page[at] * 2, r.choice('{}[]",: \n0a\\')]) + page[at + 1 :])
    for text in pages:
        found = page_merge.page_records(text)
        assert (None if found is None else [v for _, v in found]) == plain_records(text), text
        assert all(json.loads(raw) == value for raw, value in found or [])
    assert page_merge.page_records(None) is None
    assert page_merge.page_records('{"value": ' + "[" * 200_000) is None


@pytest.mark.parametrize("change", [{"subject": 7}, {"from": "a@x.example"}, {"from": {"emailAddress": {"name": True}}}, {"toRecipients": {}}, {"toRecipients": [{"emailAddress": {"address": 1.5}}]}, {"receivedDateTime": ["x"]}])
def test_wrong_types_are_found_at_any_depth(spark, change):
    fields = struct_type(MESSAGE_FIELDS)
    assert page_merge.fitted(GOOD, fields)["from"] == {"emailAddress": {"name": None, "address": "a@x.example"}}
    with pytest.raises(TypeError):
        page_merge.fitted({**GOOD, **change}, fields)


def test_merge(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    record = lambda id, subject="S": {"id": id, "subject": subject}
    messages = spark.createDataFrame([{**record("old", "kept"), "exported_at": day(5)}, {**record("old", "earlier"), "exported_at": day(3)}, {**record("known", "before"), "exported_at": day(2)}], INPUT_DDL["messages"])
    # Made up: records in several versions, bad ones, and pages that can't be read.
    pages = [
        (1, day(4), json.dumps({"value": [record("known", "loses"), record("old", "late"), record("new", "first"), record("new", "second")]})),
        (2, day(4), json.dumps({"value": [record("known", "wins"), {"subject": "no id"}, record(""), record(5), "x", {**record("new"), "subject": 1}]})),
        (3, day(6), '{"value": [{"id": "new"'), (4, day(6), None), (5, day(6), '{"value": []}'), (6, day(5), json.dumps({"value": [record("old", "same time")]})),
    ]
    pages = spark.createDataFrame(pages, "page_no long, exported_at timestamp, page string")
    found = page_merge.merge_pages(pages, messages, str(tmp_path / "once"))
    stale, bad = page_merge.STALE, page_merge.BAD_RECORD
    assert {(r.page_no, r.record_no): (r.id, r.outcome) for r in found.collect()} == {
        (1, 1): ("known", stale), (1, 2): ("old", stale), (1, 3): ("new", stale), (1, 4): ("new", "inserted"),
        (2, 1): ("known", "updated"), (2, 2): (None, bad), (2, 3): ("", bad), (2, 4): (None, bad), (2, 5): (None, bad), (2, 6): ("new", bad),
        (3, None): (None, "bad page"), (4, None): (None, "bad page"), (6, 1): ("old", stale),
    }
    merged = spark.read.schema(INPUT_DDL["messages"]).parquet(str(tmp_path / "once" / "messages"))
    assert {r.id: (r.subject, r.exported_at) for r in merged.collect()} == {"old": ("kept", day(5)), "known": ("wins", day(4)), "new": ("second", day(4))}
    kept = {(r.page_no, r.record_no): r.raw for r in spark.read.parquet(str(tmp_path / "once" / "quarantine")).collect()}
    assert len(kept) == 7 and kept[3, None] == '{"value": [{"id": "new"' and kept[2, 5] == '"x"'

    again = page_merge.merge_pages(pages, merged, str(tmp_path / "twice"))
    assert again.where("outcome in ('inserted', 'updated')").count() == 0
    twice = spark.read.schema(INPUT_DDL["messages"]).parquet(str(tmp_path / "twice" / "messages"))
    assert merged.count() == twice.count() == 3 and merged.exceptAll(twice).count() == 0
