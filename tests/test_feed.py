"""The mail feed classifies each record once and ends with what a run over all weeks gives."""

import datetime as dt

from inquirydesk.operators.envelope import unique_messages
from inquirydesk.plans.classify import classify

from .fixtures import golden_mailbox

RUN_TIMESTAMP = dt.datetime(2024, 1, 21, 6)


def test_classified_records_hold_no_nested_columns(spark):
    """They are written and read several times, so they keep only what later steps read."""
    mb = golden_mailbox(spark)
    kinds = dict(classify(mb, unique_messages(mb.messages)).dtypes)
    assert {"to_email", "cc_email", "bcc_email", "conversationId"} <= kinds.keys()
    assert not [name for name, kind in kinds.items() if kind.startswith(("array", "struct"))]
