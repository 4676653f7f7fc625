"""Erasing addresses, against one regular expression for each address."""

import random
import re

import pytest

from inquirydesk.operators import erasure
from inquirydesk.schemas import ATTACHMENTS_DDL, CALL_NOTES_DDL

from .fixtures import golden_mailbox, message, party

# Made up for the test.
ADDRESSES = ["jo@x.example", " Jo.Lee@X.example ", "lee@x.example", "a b@x.example", "é@x.example", "two@at@x.example", "+jo@x.example", "no address", None, ""]


def plain(text, addresses):
    while True:
        new = text
        for address in sorted(addresses, key=lambda a: (-len(a), a)):
            new = re.sub(rf"(?<![A-Za-z0-9._%+-])(?i:{re.escape(address)})(?![A-Za-z0-9-]|\.[A-Za-z0-9-])", erasure.ERASED, new)
        if new == text:
            return text
        text = new


def test_texts():
    r = random.Random(4)
    names = erasure.wanted(ADDRESSES)
    eraser = erasure.Eraser(names)
    pieces = [*names, *map(str.upper, names), "jo", "@", "x.example", ".", "-", " ", "<", ">", "a", "é", "İ", ".com", ",", "+"]
    touched = 0
    for _ in range(20_000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(0, 6)))
        cleaned = eraser(text)
        assert eraser(cleaned) == cleaned
        # Where two addresses overlap, either may go first.
        if text.count("@") == 1:
            assert cleaned == plain(text, names), text
        touched += cleaned != text
        assert (cleaned == text) == (plain(text, names) == text), text
    assert touched > 2000


def test_many_addresses_cost_no_more():
    eraser = erasure.Eraser(erasure.wanted(f"user{i}@host{i % 500}.example" for i in range(100_000)))
    text = "write to user77777@host277.example. or user5@host6.example " * 200
    assert eraser(text).count(erasure.ERASED) == 200


@pytest.fixture
def tables(spark):
    mb = golden_mailbox(spark, [
        message("s", "s1", None, sender="JO@x.example"), message("s", "s2", None, sender="other@x.example"),
        message("m", "m1", None, ["in@alpha.example", "jo@x.example"], "k@x.example", "about jo@x.example.", headers=[("To", "<jo@x.example>"), ("Cc", "jo@x.example.com")]),
    ])
    attachments = spark.createDataFrame([("s", "f", "gone"), ("6", None, "mail: jo@x.example\nx"), ("6", "f", None)], ATTACHMENTS_DDL)
    notes = spark.createDataFrame([("n1", None, None, "call jo@x.example"), ("n2", None, None, "nothing")], CALL_NOTES_DDL)
    return {"messages": mb.messages, "bodies": mb.bodies, "attachments": attachments, "call_notes": notes, "roster": mb.roster}


def test_tables(spark, tables, tmp_path):
    addresses = ["jo@x.example", "Jo@Indie.example "]
    found = {r.table_name: tuple(r)[1:] for r in erasure.erase_people(tables, addresses, str(tmp_path / "once")).collect()}
    assert found == {"messages": (13, 2, 1), "bodies": (1, 0, 0), "attachments": (3, 1, 1), "call_notes": (2, 0, 1), "roster": (1, 1, 0)}
    written = {name: spark.read.schema(table.schema).parquet(str(tmp_path / "once" / name)) for name, table in tables.items()}
    row = written["messages"].where("id = 'm'").first().asDict(recursive=True)
    assert row["toRecipients"] == [party("in@alpha.example"), party("[erased]")] and row["subject"] == "about [erased]."
    assert [h["value"] for h in row["internetMessageHeaders"]] == ["<[erased]>", "jo@x.example.com"] and row["ccRecipients"] is None
    same = tables["messages"].where("id not in ('m', 's')")
    assert written["messages"].where("id != 'm'").exceptAll(same).count() == 0
    again = erasure.erase_people(written, addresses, str(tmp_path / "twice")).collect()
    assert all(r.deleted == r.changed == 0 for r in again)


def test_empty_tables(spark, tables, tmp_path):
    none = {name: table.limit(0) for name, table in tables.items()}
    assert all(tuple(r)[1:] == (0, 0, 0) for r in erasure.erase_people(none, ["jo@x.example"], str(tmp_path / "none")).collect())
    assert all(r.deleted == r.changed == 0 for r in erasure.erase_people(tables, [None, "nobody"], str(tmp_path / "nobody")).collect())
