"""Small invented mailboxes built in memory for the tests (all names and domains are made up)."""

from __future__ import annotations

import datetime as dt

from inquirydesk.schemas import INPUT_DDL
from inquirydesk.sources.tables import mailbox_from_frames


def party(address, name=None):
    return {"emailAddress": {"name": name, "address": address}}


def message(id, internet_id, received, to=None, sender=None, subject="", preview=None,
            folder="f-inbox", headers=None, sender_name=None, cc=None, exported=None,
            conversation=None):
    return {
        "id": id, "folder_id": folder, "internetMessageId": internet_id,
        "conversationId": conversation, "receivedDateTime": received, "subject": subject,
        "bodyPreview": preview, "from": party(sender, sender_name) if sender else None,
        "toRecipients": [party(a) for a in to] if to else [], "ccRecipients": [party(a) for a in cc] if cc else None,
        "bccRecipients": None,
        "internetMessageHeaders": [{"name": n, "value": v} for n, v in headers] if headers else None,
        "exported_at": exported or dt.datetime(2024, 1, 15, 0, 0, 0),
    }


def golden_mailbox(spark, extra_messages=(), drop_ids=()):
    """The ten-message golden week: brands Alpha, Beta, Gamma; networks NorthNet and SouthCo."""
    msgs = [
        message("1", "b", "2024-01-08T09:00:00Z", ["in@alpha.example"], "a@northnet.example", "Check in Austin, TX"),
        message("2", "a", "2024-01-10T09:00:00Z", ["in@alpha.example"], "b@northnet.example", "Lead in Austin, TX"),
        message("3", "a", "2024-01-10T08:00:00Z", ["in@alpha.example"], "b@northnet.example", "Lead in Austin, TX",
                folder="f-archive"),
        message("4", "c", "2024-01-09T09:00:00Z", ["in@alpha.example"], "a@northnet.example", "RE: Lead in Reno, NV"),
        message("5", "d", "2024-01-09T10:00:00Z", ["x@other.example"], "a@northnet.example", "FW: SouthCo lead",
                preview="Desired territory: boise, id / nampa", headers=[("Delivered-To", "in@beta.example")]),
        message("6", "e", "2024-01-11T09:00:00Z", ["in@alpha.example"], "j@mail.example", "Question",
                sender_name="Dr. Jo Lee"),
        message("7", "f", "2024-01-12T10:00:00Z", ["in@beta.example"], "z@abc-partners.example", "Hello"),
        message("8", "g", "2024-01-12T09:00:00Z", ["in@beta.example"], "z@abc-partners.example", "Hello"),
        message("9", "h", "2024-01-13T23:59:59Z", ["x@notalpha.example"], "a@southco.example", "Check in Erie, PA"),
        message("10", "i", "2024-01-14T00:00:00Z", ["in@alpha.example"], "a@northnet.example", "Check in Mesa, AZ"),
    ] + list(extra_messages)
    msgs = [m for m in msgs if m["id"] not in drop_ids]
    frames = {
        "messages": spark.createDataFrame(msgs, INPUT_DDL["messages"]),
        "bodies": spark.createDataFrame([("6", {"contentType": "html", "content": "<p>Location: Waco, TX</p>"})],
                                        INPUT_DDL["bodies"]),
        "folders": spark.createDataFrame([("f-inbox", "Inbox", 0, None, 1), ("f-archive", "Archive", 0, None, 2)],
                                         INPUT_DDL["folders"]),
        "roster": spark.createDataFrame([("Alpha", 1, "Jo Lee", "NorthNet", "jo@indie.example")], INPUT_DDL["roster"]),
        "brands": spark.createDataFrame([("Alpha", True), ("Beta", False), ("Gamma", False)], INPUT_DDL["brands"]),
        "brand_needles": spark.createDataFrame([(1, "Alpha", "alpha.example"), (2, "Beta", "beta.example"),
                                                (3, "Gamma", "gamma.example")], INPUT_DDL["brand_needles"]),
        "broker_keywords": spark.createDataFrame([(1, "NorthNet", r"\bnorthnet\b"), (2, "SouthCo", r"\bsouthco\b")],
                                                 INPUT_DDL["broker_keywords"]),
        "broker_domains": spark.createDataFrame([(1, "NorthNet", "northnet.example"), (2, "SouthCo", "southco.example")],
                                                INPUT_DDL["broker_domains"]),
        "buckets": spark.createDataFrame([(1, "SouthCo"), (2, "NorthNet"), (3, "Others")], INPUT_DDL["buckets"]),
        "agency_aliases": spark.createDataFrame([("northnet", "NorthNet")], INPUT_DDL["agency_aliases"]),
        "agency_keywords": spark.createDataFrame([(1, "SouthCo", ["south", "co"])], INPUT_DDL["agency_keywords"]),
    }
    return mailbox_from_frames(spark, **frames)
