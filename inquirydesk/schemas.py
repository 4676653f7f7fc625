"""Declared schemas of every input and output table (Spark DDL).

Inputs are always read with these schemas, never inferred, so that a renamed or retyped column in
an export fails at the read instead of silently changing a classification.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_PARTY = "STRUCT<emailAddress: STRUCT<name: STRING, address: STRING>>"

MESSAGE_FIELDS = (
    "id STRING, folder_id STRING, internetMessageId STRING, conversationId STRING, "
    "receivedDateTime STRING, subject STRING, bodyPreview STRING, "
    f"`from` {_PARTY}, toRecipients ARRAY<{_PARTY}>, ccRecipients ARRAY<{_PARTY}>, "
    f"bccRecipients ARRAY<{_PARTY}>, internetMessageHeaders ARRAY<STRUCT<name: STRING, value: STRING>>"
)

INPUT_DDL = {
    "messages": MESSAGE_FIELDS + ", exported_at TIMESTAMP",
    "bodies": "id STRING, body STRUCT<contentType: STRING, content: STRING>",
    "folders": "id STRING, displayName STRING, childFolderCount INT, parent_id STRING, sibling_no INT",
    "roster": "brand STRING, row_no BIGINT, broker_name STRING, agency STRING, email STRING",
    "brands": "brand STRING, has_roster BOOLEAN",
    "brand_needles": "priority INT, brand STRING, needle STRING",
    "broker_keywords": "priority INT, bucket STRING, pattern STRING",
    "broker_domains": "priority INT, bucket STRING, domain STRING",
    "buckets": "position INT, bucket STRING",
    "agency_aliases": "alias STRING, bucket STRING",
    "agency_keywords": "priority INT, bucket STRING, terms ARRAY<STRING>",
}

EXPORT_PAGES_DDL = "page_no BIGINT, exported_at TIMESTAMP, page STRING"
ATTACHMENTS_DDL = "id STRING, file_name STRING, text STRING"
CALL_NOTES_DDL = "note_id STRING, conversationId STRING, written_at TIMESTAMP, text STRING"

FACT_DDL = (
    "brand_name STRING, broker_brand STRING, broker_name STRING, territory STRING, "
    "received_utc TIMESTAMP, seq BIGINT, subject STRING, "
    "run_date_from DATE, run_date_to DATE, run_timestamp TIMESTAMP"
)

UNMAPPED_DDL = (
    "brand_name STRING, brand_source STRING, broker_brand STRING, broker_name STRING, "
    "territory STRING, received_utc TIMESTAMP, subject STRING, from_email STRING, "
    "folder_name STRING, run_date_from DATE, run_date_to DATE, run_timestamp TIMESTAMP"
)

AUDIT_DDL = (
    "folder_name STRING, brand_name STRING, brand_source STRING, is_forward BOOLEAN, "
    "is_reply BOOLEAN, subject STRING, from_email STRING, to_email STRING, cc_email STRING, "
    "bcc_email STRING, body_preview STRING, received_utc TIMESTAMP, fetched_full_body BOOLEAN, "
    "attempted_full_body_fetch BOOLEAN, chosen_broker STRING, skipped_reason STRING, "
    "run_date_from DATE, run_date_to DATE, run_timestamp TIMESTAMP"
)

SUMMARY_DDL = "week_label STRING, brand_name STRING, position INT, bucket STRING, n BIGINT"

OUTPUT_DDL = {"fact": FACT_DDL, "unmapped": UNMAPPED_DDL, "audit": AUDIT_DDL}


def struct_type(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_type(ddl).fields]
