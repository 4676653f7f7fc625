"""Classify messages: brand, broker bucket (with its deciding tier), label and territory.

Plan shape (one row per message id throughout; every join below is on ``id``, so the message side
keeps the hash partitioning of its deduplication and is never reshuffled):

    messages ─ envelope, flags, brand, cheap broker tiers, subject/preview territory
      ├─ ids that need a body ─ semi join bodies ─ one body per id ─ reduce the body to its broker,
      │  territory and sender candidates (narrow rows)                  ─┐
      ├─ left join body features ───────────────────────────────────────┘
      ├─ still unresolved roster brands ─ explode candidates ─ email / name / partial matches
      │  ─ one agency per id                                             ─┐
      └─ left join roster result ───────────────────────────────────────┘

Bodies are the bulk of the bytes; they are scanned only for ids that need them and are reduced to a
few short columns before being joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import html_to_text, normalize_text, territory_key
from ..operators.brand import with_brand
from ..operators.broker import (broker_label, domain_bucket, keyword_bucket, sender_domain,
                                with_forward_bucket)
from ..operators.envelope import envelope_columns, recipient_strings, time_columns, with_flags
from ..operators.roster import (body_candidates, email_index, explode_candidates, first_per_email,
                                name_index, resolve, with_sender)
from ..operators.territory import subject_territory, with_text_territory
from ..rules import OTHERS
from ..session import ensure_checkpoint_dir
from ..sources.tables import Mailbox


# Nested columns that only the body-free tiers read, and columns that are settled once the body was read.
READ_ONCE = ("from", "toRecipients", "ccRecipients", "bccRecipients", "internetMessageHeaders")
SETTLED = ("b_subject", "b_preview", "b_sender", "b_body", "bucket0", "tier0", "has_body",
           "terr_subject", "terr_preview", "terr_sp", "terr_body")


@dataclass(frozen=True)
class Switches:
    """Run switches: skip replies and count forwards, both on by default."""

    skip_replies: bool = True
    count_forwards: bool = True


def cheap_tiers(mb: Mailbox, msgs: DataFrame, switches: Switches = Switches()) -> DataFrame:
    """Everything decidable without the body: envelope, flags, brand, first three broker tiers,
    subject and preview territory, and whether a body fetch is attempted."""
    rules = mb.rules
    df = msgs.withColumns(envelope_columns())
    df = with_flags(df, switches.skip_replies, switches.count_forwards)
    df = df.withColumns(time_columns())
    df = with_brand(df, rules)
    df = df.withColumns({
        "subject_norm": normalize_text(F.col("subject_s")),
        "internet_id": F.coalesce(F.col("internetMessageId"), F.lit("")),
        "has_roster": F.col("brand_name").isin(*rules.roster_brands) if rules.roster_brands
        else F.lit(False),
    })
    df = df.withColumn("b_subject", keyword_bucket(F.col("subject_norm"), rules))
    df = with_forward_bucket(df, "preview", "b_preview", rules, when=F.col("b_subject").isNull())
    df = df.withColumn("_sender_domain", sender_domain(F.col("from_email")))
    df = df.withColumn("b_sender", F.coalesce(domain_bucket(F.col("_sender_domain"), rules),
                                              F.lit(OTHERS))).drop("_sender_domain")
    df = df.withColumns({
        "bucket0": F.coalesce(F.col("b_subject"), F.col("b_preview"), F.col("b_sender")),
        "tier0": F.when(F.col("b_subject").isNotNull(), F.lit("subject"))
        .when(F.col("b_preview").isNotNull(), F.lit("preview"))
        .when(F.col("b_sender") != F.lit(OTHERS), F.lit("sender")),
        "terr_subject": subject_territory(F.col("subject_norm")),
    })
    df = with_text_territory(df, "preview", "terr_preview", with_anywhere=False)
    df = df.withColumn("terr_sp", F.when(F.col("terr_subject") != F.lit(""), F.col("terr_subject"))
                       .otherwise(F.col("terr_preview")))
    return df.withColumn("attempted", (F.col("bucket0") == F.lit(OTHERS))
                         | (F.coalesce(F.col("terr_sp"), F.lit("")) == F.lit("")))


def one_body_per_id(bodies: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """id, content: one body per id (the content sorting last; null only if all are null)."""
    b = bodies if ids is None else bodies.join(ids, "id", "left_semi")
    return b.groupBy("id").agg(F.max("body.content").alias("content"))


def body_features(mb: Mailbox, cheap: DataFrame) -> DataFrame:
    """id, has_body, b_body, terr_body, body_cands for messages whose body is needed."""
    need = cheap.where(F.col("attempted")).select(
        "id",
        (F.col("bucket0") == F.lit(OTHERS)).alias("need_broker"),
        F.col("terr_sp").isNull().alias("need_terr"),
        "has_roster")
    bodies = one_body_per_id(mb.bodies, need.select("id"))
    feat = bodies.join(need, "id").withColumn("body_text", html_to_text(F.col("content")))
    feat = with_forward_bucket(feat, "body_text", "b_body", mb.rules, when=F.col("need_broker"))
    feat = with_text_territory(feat, "body_text", "terr_body", with_anywhere=True,
                               when=F.col("need_terr") & (F.col("body_text") != F.lit("")))
    return feat.select(
        "id",
        F.lit(True).alias("has_body"),
        "b_body",
        "terr_body",
        F.when(F.col("need_broker") & F.col("has_roster"),
               body_candidates(F.col("body_text"))).alias("body_cands"))


def roster_agencies(mb: Mailbox, unresolved: DataFrame) -> DataFrame:
    """id, agency, method for unresolved messages of roster brands (columns id, brand_name,
    body_cands, from_email, from_name)."""
    rules = mb.rules
    c = unresolved.select("id", F.col("brand_name").alias("brand"), "body_cands",
                          "from_email", "from_name")
    c = c.withColumn("firsts", first_per_email(F.col("body_cands")))
    c = c.withColumn("candidates", with_sender(F.col("firsts"), F.col("from_email"), F.col("from_name")))
    cands = explode_candidates(c)
    return resolve(cands, email_index(mb.roster, rules), name_index(mb.roster, rules))


def classify(mb: Mailbox, msgs: DataFrame, switches: Switches = Switches()) -> DataFrame:
    """Classify one row per message id.  Extra columns of ``msgs`` are carried through; the nested
    sender, recipients and headers are replaced by what was found in them.

    The body-free tiers feed three branches (body lookup, roster lookup and the final join), so
    they are checkpointed once (reliable storage, lineage cut) instead of being recomputed per
    branch; the same holds for the frame with body features, which feeds the roster branch.  Both
    are written and read whole, so columns are dropped as soon as nothing needs them.
    """
    ensure_checkpoint_dir(mb.spark)
    cheap = cheap_tiers(mb, msgs, switches).withColumns(recipient_strings()).drop(*READ_ONCE).checkpoint(eager=True)
    df = cheap.join(body_features(mb, cheap), "id", "left")
    df = df.withColumn("fetched", F.col("attempted") & F.col("has_body").isNotNull())
    df = df.withColumns({
        "bucket1": F.when((F.col("bucket0") == F.lit(OTHERS)) & F.col("b_body").isNotNull(),
                          F.col("b_body")).otherwise(F.col("bucket0")),
        "tier1": F.when((F.col("bucket0") == F.lit(OTHERS)) & F.col("b_body").isNotNull(),
                        F.lit("body")).otherwise(F.col("tier0")),
        "territory": F.when(F.col("terr_subject") != F.lit(""), F.col("terr_subject"))
        .when(F.col("terr_preview").isNotNull(), F.col("terr_preview"))
        .when(F.col("fetched") & F.col("terr_body").isNotNull(), F.col("terr_body"))
        .otherwise(F.lit("")),
    }).drop(*SETTLED).checkpoint(eager=True)
    unresolved = df.where((F.col("bucket1") == F.lit(OTHERS)) & F.col("has_roster"))
    agencies = roster_agencies(mb, unresolved)
    df = df.drop("body_cands", "has_roster").join(agencies, "id", "left")
    by_roster = (F.col("bucket1") == F.lit(OTHERS)) & F.col("agency").isNotNull()
    df = df.withColumns({
        "bucket": F.when(by_roster, F.col("agency")).otherwise(F.col("bucket1")),
        "tier": F.when(by_roster, F.lit("roster")).otherwise(F.coalesce(F.col("tier1"), F.lit("none"))),
    }).drop("bucket1", "tier1")
    return df.withColumns({
        "broker_brand": broker_label(F.col("bucket"), F.col("from_email")),
        "territory_key": territory_key(F.col("territory")),
    })
