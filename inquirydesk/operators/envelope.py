"""Per-message envelope fields: one row per message id, stripped text, flags and skip reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions.periods import day_midnight, received_day, received_instant
from ..functions.text import strip_ws
from ..rules import SKIP_CHAT, SKIP_FORWARD, SKIP_REPLY


def unique_messages(messages: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per message id (per ``keys``): the latest export, then the greatest folder id.

    Top-1 per key is planned as a ``WindowGroupLimit``, so most duplicates are dropped before
    the shuffle on ``id``.  The remaining sort keys only make the pick deterministic between
    records that tie on both.
    """
    order = Window.partitionBy(*keys).orderBy(
        F.col("exported_at").desc_nulls_last(), F.col("folder_id").desc_nulls_last(),
        F.col("receivedDateTime").desc_nulls_last(), F.col("internetMessageId").desc_nulls_last(),
        F.col("subject").desc_nulls_last(), F.col("bodyPreview").desc_nulls_last())
    return (messages.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def envelope_columns() -> dict[str, Column]:
    """Stripped subject, preview and sender; nulls become ''; a blank name falls back to the address."""
    from_email = F.coalesce(strip_ws(F.col("from.emailAddress.address")), F.lit(""))
    from_name = F.coalesce(F.nullif(strip_ws(F.col("from.emailAddress.name")), F.lit("")), from_email)
    return {
        "subject_s": F.coalesce(strip_ws(F.col("subject")), F.lit("")),
        "preview": F.coalesce(strip_ws(F.col("bodyPreview")), F.lit("")),
        "from_email": from_email,
        "from_name": from_name,
    }


def with_envelope(df: DataFrame) -> DataFrame:
    return df.withColumns(envelope_columns())


def reply_flag(subject: Column) -> Column:
    return subject.rlike(P.REPLY_PREFIX)


def forward_flag(subject: Column) -> Column:
    return subject.rlike(P.FORWARD_PREFIX)


def chat_flag(subject: Column, preview: Column) -> Column:
    return F.concat(subject, F.lit(" "), preview).rlike(P.CHAT_PHRASE)


def skip_reason(is_chat: Column, is_reply: Column, is_forward: Column,
                skip_replies: bool = True, count_forwards: bool = True) -> Column:
    reason = F.when(is_chat, F.lit(SKIP_CHAT))
    if skip_replies:
        reason = reason.when(is_reply, F.lit(SKIP_REPLY))
    if not count_forwards:
        reason = reason.when(is_forward, F.lit(SKIP_FORWARD))
    return reason.otherwise(F.lit(""))


def with_flags(df: DataFrame, skip_replies: bool = True, count_forwards: bool = True) -> DataFrame:
    """Reply, forward and chat flags and the skip reason, on the stripped subject and preview."""
    df = df.withColumns({
        "is_reply": reply_flag(F.col("subject_s")),
        "is_forward": forward_flag(F.col("subject_s")),
        "is_chat": chat_flag(F.col("subject_s"), F.col("preview")),
    })
    return df.withColumn("skipped_reason", skip_reason(
        F.col("is_chat"), F.col("is_reply"), F.col("is_forward"), skip_replies, count_forwards))


def time_columns() -> dict[str, Column]:
    """Received instant (audit), received day text (details) and day at midnight (fact)."""
    day = received_day(F.col("receivedDateTime"))
    return {
        "received_utc": received_instant(F.col("receivedDateTime")),
        "day": day,
        "day_utc": day_midnight(day),
    }


def _addresses(list_col: str) -> Column:
    return F.coalesce(F.transform(F.col(list_col), lambda x: x["emailAddress"]["address"]),
                      F.array().cast("array<string>"))


def recipient_addresses() -> Column:
    """To, Cc then Bcc addresses, lower-cased, null and '' dropped, repeats kept."""
    allv = F.concat(_addresses("toRecipients"), _addresses("ccRecipients"),
                    _addresses("bccRecipients"))
    return F.filter(F.transform(allv, lambda a: F.lower(a)),
                    lambda a: a.isNotNull() & (a != F.lit("")))


def recipient_string(list_col: str) -> Column:
    """Addresses of one recipient list joined by ';', case and blanks kept; null list gives ''."""
    parts = F.transform(F.col(list_col),
                        lambda x: F.coalesce(x["emailAddress"]["address"], F.lit("")))
    return F.coalesce(F.array_join(parts, ";", ""), F.lit(""))


def recipient_strings() -> dict[str, Column]:
    return {"to_email": recipient_string("toRecipients"),
            "cc_email": recipient_string("ccRecipients"),
            "bcc_email": recipient_string("bccRecipients")}
