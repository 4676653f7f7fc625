"""Weekly outputs: scanned messages, details, deduplication, numbering, fact/unmapped/audit, summary.

Every frame here carries ``week_end`` (the exclusive end date of its week), so one job can serve one
week, a list of weeks (backfill) or every week of the mailbox; deduplication, numbering and counts
restart per week because ``week_end`` leads every grouping key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import as_date, received_instant, sunday_on_or_before, week_label
from ..operators.envelope import unique_messages
from ..operators.folders import attach_folder, folder_tree
from ..operators.ranking import row_numbers
from ..rules import TOTAL, UNMAPPED
from ..sources.tables import Mailbox
from .classify import Switches, classify


@dataclass(frozen=True)
class Weeks:
    """Which weeks a job covers: explicit exclusive end dates, or every Sunday-aligned week."""

    ends: tuple[dt.date, ...] | None = None

    @classmethod
    def ending(cls, *ends) -> "Weeks":
        return cls(tuple(sorted({as_date(e) for e in ends})))

    @classmethod
    def every(cls) -> "Weeks":
        return cls(None)


def with_weeks(messages: DataFrame, weeks: Weeks) -> DataFrame:
    """Messages received in any of the weeks; ``week_ends`` lists the weeks that cover them."""
    m = messages
    if weeks.ends:
        lo = (min(weeks.ends) - dt.timedelta(days=8)).isoformat()
        hi = (max(weeks.ends) + dt.timedelta(days=1)).isoformat()
        # Superset pre-filter on the raw ISO text, pushed down to the Parquet scan.
        m = m.where((F.col("receivedDateTime") >= F.lit(lo)) & (F.col("receivedDateTime") < F.lit(hi)))
    m = m.withColumn("_received", received_instant(F.col("receivedDateTime"))).where(F.col("_received").isNotNull())
    if weeks.ends:
        # A week that covers a day ends one to seven days later, so the number of weeks doesn't matter.
        day = F.to_date("_received")
        covering = F.filter(F.sequence(F.date_add(day, 1), F.date_add(day, 7)), lambda e: e.isin(*weeks.ends))
    else:
        covering = F.array(F.date_add(sunday_on_or_before(F.to_date("_received")), 7))
    return m.withColumn("week_ends", covering).where(F.size("week_ends") > 0).drop("_received")


def _without_superseded(messages: DataFrame, weeks: Weeks) -> DataFrame:
    """The records of the weeks that no later record of the same id replaces, in whatever week it lies.

    Only the columns that tell a record's version are read outside the weeks.
    """
    version = F.struct("exported_at", "folder_id", "receivedDateTime")
    inside = with_weeks(messages, weeks).drop("week_ends")
    ids = inside.select(F.col("id").alias("_id")).distinct()
    versions = messages.select("id", version.alias("_version")).join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    latest = versions.groupBy(F.col("id").alias("_id")).agg(F.max("_version").alias("_latest"))
    return inside.join(latest, F.col("id").eqNullSafe(F.col("_id")) & version.eqNullSafe(F.col("_latest")), "left_semi")


def scanned_messages(mb: Mailbox, weeks: Weeks, tree: DataFrame | None = None) -> DataFrame:
    """One row per message id whose latest record lies in one of the weeks and in a reachable folder."""
    tree = folder_tree(mb.folders) if tree is None else tree
    records = _without_superseded(mb.messages, weeks) if weeks.ends else mb.messages
    return attach_folder(with_weeks(unique_messages(records), weeks), tree)


def classified_weeks(mb: Mailbox, weeks: Weeks, switches: Switches = Switches(),
                     tree: DataFrame | None = None) -> DataFrame:
    """Classified scanned messages (skipped ones included), a row for each week that covers them."""
    return row_per_week(classify(mb, scanned_messages(mb, weeks, tree), switches))


def row_per_week(scanned: DataFrame) -> DataFrame:
    """Scanned messages with the bounds of their week, a row for each week that covers them."""
    c = scanned.withColumn("week_end", F.explode("week_ends")).drop("week_ends")
    return c.withColumns({
        "run_date_from": F.date_sub("week_end", 7),
        "run_date_to": F.date_sub("week_end", 1),
    })


DETAIL_COLS = ["week_end", "id", "internet_id", "day", "day_utc", "received_utc", "folder_pos",
               "brand_name", "brand_source", "bucket", "broker_brand", "broker_name", "territory",
               "territory_key", "subject", "from_email", "folder_name", "folder_path", "tier"]


def detail_rows(classified: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Counted (not skipped) messages with the detail fields, and the columns ``more``."""
    return classified.where(F.col("skipped_reason") == F.lit("")).select(
        *[F.col("subject_s").alias("subject") if c == "subject"
          else F.col("from_name").alias("broker_name") if c == "broker_name"
          else F.col(c) for c in [*DETAIL_COLS, *more]])


def _keep_min(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.  A min over a struct whose
    leading fields are the order keys; partial aggregation runs before the shuffle, so a key that
    holds a large share of the rows is reduced map-side."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in order + rest]).select(*df.columns)


def dedup_messages(details: DataFrame, per: tuple[str, ...] = ("week_end",)) -> DataFrame:
    """One row per (week, internet id): earliest day, then folder order, then instant, then id.
    Missing internet ids form one group ''.  ``per`` names the columns that keep rows apart."""
    return _keep_min(details, [*per, "internet_id"], ["day", "folder_pos", "received_utc", "id"])


def dedup_inquiries(after_messages: DataFrame, per: tuple[str, ...] = ("week_end",)) -> DataFrame:
    """Keyed rows: one per (week, brand, bucket, label, territory key), smallest internet id."""
    keyed = after_messages.where(F.col("territory_key") != F.lit(""))
    return _keep_min(keyed, [*per, "brand_name", "bucket", "broker_brand", "territory_key"],
                     ["internet_id", "day", "folder_pos", "received_utc", "id"])


def keep_unkeyed(after_messages: DataFrame, keyed_kept: DataFrame) -> DataFrame:
    """Kept keyed rows plus every row without a territory key; ``keyed`` tells which."""
    unkeyed = after_messages.where(F.col("territory_key") == F.lit("")).withColumn("keyed", F.lit(False))
    return keyed_kept.withColumn("keyed", F.lit(True)).unionByName(unkeyed)


def fact_rows(details: DataFrame, per: tuple[str, ...] = ("week_end",)) -> DataFrame:
    """The deduplicated rows of each week (before numbering)."""
    after = dedup_messages(details, per)
    return keep_unkeyed(after, dedup_inquiries(after, per))


def report_order():
    """O1 order after brand and bucket: day (invalid last), subject, keyed first, internet id, id."""
    return [F.col("day_utc").asc_nulls_last(), F.col("subject").asc(), F.col("keyed").desc(),
            F.col("internet_id").asc(), F.col("id").asc()]


def with_sequence(facts: DataFrame) -> DataFrame:
    """seq: 1.. per week, brand and label, in report order (bucket is fixed by the label)."""
    return row_numbers(facts, ["week_end", "brand_name", "broker_brand"], report_order(), "seq")


def with_report_position(facts: DataFrame) -> DataFrame:
    """pos: global 1-based report position within each week (brand, bucket, then report order)."""
    order = [F.col("brand_name").asc(), F.col("bucket").asc()] + report_order()
    return row_numbers(facts, ["week_end"], order, "pos")


def stamp(df: DataFrame, run_timestamp) -> DataFrame:
    return df.withColumns({
        "run_date_from": F.date_sub("week_end", 7),
        "run_date_to": F.date_sub("week_end", 1),
        "run_timestamp": F.lit(run_timestamp).cast("timestamp"),
    })


def fact_table(numbered: DataFrame, run_timestamp) -> DataFrame:
    f = stamp(numbered, run_timestamp)
    return f.select("week_end", "brand_name", "broker_brand", "broker_name", "territory",
                    F.col("day_utc").alias("received_utc"), "seq", "subject",
                    "run_date_from", "run_date_to", "run_timestamp")


def unmapped_table(facts: DataFrame, run_timestamp) -> DataFrame:
    u = stamp(facts.where(F.col("brand_name") == F.lit(UNMAPPED)), run_timestamp)
    return u.select("week_end", "brand_name", "brand_source", "broker_brand", "broker_name",
                    "territory", F.col("day_utc").alias("received_utc"), "subject", "from_email",
                    "folder_name", "run_date_from", "run_date_to", "run_timestamp")


def audit_table(classified: DataFrame, run_timestamp) -> DataFrame:
    a = stamp(classified, run_timestamp)
    return a.select(
        "week_end", "folder_name", "brand_name", "brand_source", "is_forward", "is_reply",
        F.col("subject_s").alias("subject"), "from_email", "to_email", "cc_email", "bcc_email",
        F.col("preview").alias("body_preview"), "received_utc",
        F.col("fetched").alias("fetched_full_body"),
        F.col("attempted").alias("attempted_full_body_fetch"),
        F.col("bucket").alias("chosen_broker"), "skipped_reason",
        "run_date_from", "run_date_to", "run_timestamp")


# Summary ----------------------------------------------------------------------------------------

def bucket_order(mb: Mailbox, facts: DataFrame, weeks: DataFrame) -> DataFrame:
    """week_end, bucket, position: configured buckets, then other observed ones by name."""
    rules = mb.rules
    configured = F.array(*[F.struct(F.lit(p).cast("int").alias("position"), F.lit(b).alias("bucket"))
                           for p, b in rules.buckets])
    base = weeks.select("week_end", F.explode(configured).alias("c")).select(
        "week_end", "c.bucket", "c.position")
    observed = facts.where(F.col("bucket").isNotNull() & (F.col("bucket") != F.lit(UNMAPPED))) \
        .select("week_end", "bucket").distinct()
    extras = observed.join(base.select("week_end", "bucket"), ["week_end", "bucket"], "left_anti")
    from pyspark.sql import Window

    # Extras per week are at most the distinct bucket names: a small per-week window.
    rank = F.row_number().over(Window.partitionBy("week_end").orderBy(
        F.col("bucket").cast("binary")))
    extras = extras.withColumn("position", (F.lit(rules.max_position) + rank).cast("int"))
    return base.unionByName(extras)


def broker_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("week_end", "brand_name", "bucket").agg(F.count(F.lit(1)).alias("n"))


def dense_counts(mb: Mailbox, facts: DataFrame, weeks: DataFrame) -> DataFrame:
    """Every configured brand x report bucket of each week, n zero when absent."""
    order = bucket_order(mb, facts, weeks)
    brands = F.array(*[F.lit(b) for b in mb.rules.brand_names])
    grid = order.withColumn("brand_name", F.explode(brands))
    counts = broker_counts(facts)
    return grid.join(counts, ["week_end", "brand_name", "bucket"], "left").select(
        "week_end", "brand_name", "bucket", "position",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def summary_with_totals(mb: Mailbox, facts: DataFrame, weeks: DataFrame) -> DataFrame:
    """week_label, brand_name, position, bucket, n, plus a Total row per brand."""
    dense = dense_counts(mb, facts, weeks)
    last = dense.groupBy("week_end").agg(F.max("position").alias("_last"))
    totals = dense.groupBy("week_end", "brand_name").agg(F.sum("n").cast("bigint").alias("n")) \
        .join(last, "week_end").select("week_end", "brand_name", F.lit(TOTAL).alias("bucket"),
                                       (F.col("_last") + 1).cast("int").alias("position"), "n")
    allrows = dense.unionByName(totals)
    return allrows.select(
        "week_end",
        week_label(F.date_sub("week_end", 7), F.date_sub("week_end", 1)).alias("week_label"),
        "brand_name", "position", "bucket", "n")


def weeks_frame(spark, weeks: Weeks, facts: DataFrame | None = None) -> DataFrame:
    """One row per covered week_end: the explicit ends, or the weeks observed in ``facts``."""
    if weeks.ends:
        return spark.createDataFrame([(e,) for e in weeks.ends], "week_end date")
    return facts.select("week_end").distinct()

