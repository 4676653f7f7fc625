"""Reports over the classified mailbox: coverage, funnels, trends, demand and data quality.

All of these are aggregations with map-side partial aggregation, so a hot key (one sender, one
conversation, one territory) is reduced before the shuffle.  The few windows run over already
aggregated rows (one row per week and bucket, or per brand and territory).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import received_instant
from ..operators.broker import broker_label
from ..operators.ranking import row_numbers
from ..rules import OTHERS, UNMAPPED
from ..sources.tables import Mailbox


def _week_start(col="week_end"):
    return F.date_sub(F.col(col), 7).alias("week_start")


def folder_volume(messages: DataFrame, tree: DataFrame) -> DataFrame:
    """folder_id, folder_path, own (messages directly in it), total (own plus descendants)."""
    own = messages.groupBy("folder_id").agg(F.count(F.lit(1)).alias("own"))
    placed = tree.select("folder_id", "folder_path", "sort_path")
    with_own = placed.join(own, "folder_id", "left").fillna(0, ["own"])
    # Each folder adds its own count to itself and every ancestor on its single placement.
    up = with_own.select(F.explode(F.transform("sort_path", lambda e: e["i"])).alias("folder_id"), "own")
    total = up.groupBy("folder_id").agg(F.sum("own").alias("total"))
    return with_own.join(total, "folder_id", "left").select(
        "folder_id", "folder_path", F.col("own").cast("bigint").alias("own"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"))


def body_fetch_stats(classified: DataFrame) -> DataFrame:
    s = classified.groupBy(_week_start()).agg(
        F.count(F.lit(1)).alias("scanned"),
        F.sum(F.col("attempted").cast("long")).alias("attempted"),
        F.sum(F.col("fetched").cast("long")).alias("fetched"))
    return s.withColumn("failed", F.col("attempted") - F.col("fetched"))


def dedup_funnel(run) -> DataFrame:
    scanned = run.classified.groupBy(_week_start()).agg(
        F.count(F.lit(1)).alias("scanned"),
        F.sum((F.col("skipped_reason") != F.lit("")).cast("long")).alias("skipped"))
    details = run.details.groupBy(_week_start()).agg(F.count(F.lit(1)).alias("details"))
    after = run.after_messages.groupBy(_week_start()).agg(F.count(F.lit(1)).alias("after_messages"))
    facts = run.facts.groupBy(_week_start()).agg(F.count(F.lit(1)).alias("after_inquiries"))
    out = scanned.join(details, "week_start", "left").join(after, "week_start", "left") \
        .join(facts, "week_start", "left")
    return out.select("week_start", "scanned", "skipped",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("details", "after_messages", "after_inquiries")])


def broker_tier_mix(details: DataFrame) -> DataFrame:
    counts = details.groupBy(_week_start(), "tier").agg(F.count(F.lit(1)).alias("n"))
    week_total = F.sum("n").over(Window.partitionBy("week_start"))
    return counts.withColumn("share", F.col("n") / week_total)


def weekly_bucket_trend(mb: Mailbox, facts: DataFrame, classified: DataFrame) -> DataFrame:
    """n per week and configured bucket from the first to the last scanned week, zero filled."""
    bounds = classified.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    weeks = bounds.select(F.explode(F.sequence(F.date_sub("lo", 7), F.date_sub("hi", 7),
                                               F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    grid = weeks.withColumn("bucket", F.explode(F.array(*[F.lit(b) for b in mb.rules.bucket_names])))
    counts = facts.groupBy(_week_start(), "bucket").agg(F.count(F.lit(1)).alias("n"))
    out = grid.join(counts, ["week_start", "bucket"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    prev = F.lag("n").over(Window.partitionBy("bucket").orderBy("week_start"))
    return out.withColumn("prev_n", prev).withColumn("delta", F.col("n") - F.col("prev_n")) \
        .select("week_start", "bucket", "n", "prev_n", "delta")


def territory_demand(facts: DataFrame) -> DataFrame:
    keyed = facts.where(F.col("territory_key") != F.lit(""))
    return keyed.groupBy("brand_name", "territory_key").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("week_end").alias("weeks"),
        F.countDistinct("bucket").alias("buckets"))


def top_territories(demand: DataFrame, k: int) -> DataFrame:
    """The k largest n per brand, ties by key; planned with a partial top-k before the shuffle."""
    order = Window.partitionBy("brand_name").orderBy(F.col("n").desc(), F.col("territory_key").asc())
    ranked = demand.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("brand_name", F.col("rank").cast("int").alias("rank"), "territory_key", "n")


def unmapped_triage(facts: DataFrame) -> DataFrame:
    u = facts.where(F.col("brand_name") == F.lit(UNMAPPED))
    addr = F.lower(F.col("from_email"))
    domain = F.when(addr.contains("@"), F.substring_index(addr, "@", -1)).otherwise(F.lit(""))
    return u.groupBy(_week_start(), "folder_name", domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("n"), F.min("subject").alias("example_subject"))


def others_domain_candidates(facts: DataFrame) -> DataFrame:
    o = facts.where(F.col("bucket") == F.lit(OTHERS))
    addr = F.lower(F.col("from_email"))
    return o.groupBy(F.substring_index(addr, "@", -1).alias("domain")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(addr).alias("senders"),
        F.countDistinct("week_end").alias("weeks"),
        F.max(broker_label(F.lit(OTHERS), F.col("from_email"))).alias("label"))


def approx_distinct_senders(details: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct senders per week and bucket: a HyperLogLog++ sketch per group, replaced by an exact
    count for groups whose estimate is small (where a sketch's absolute error matters most)."""
    sender = F.lower(F.btrim(F.col("from_email")))
    d = details.select(_week_start(), "bucket", sender.alias("sender"))
    est = d.groupBy("week_start", "bucket").agg(F.approx_count_distinct("sender", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("week_start", "bucket")
    exact = d.join(small, ["week_start", "bucket"], "left_semi").distinct() \
        .groupBy("week_start", "bucket").agg(F.count(F.lit(1)).alias("exact"))
    out = est.join(exact, ["week_start", "bucket"], "left")
    return out.select("week_start", "bucket",
                      F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("senders"))


def territory_heavy_hitters(facts: DataFrame, share: float) -> DataFrame:
    """Territory keys holding at least ``share`` of keyed inquiries, with their counts."""
    keyed = facts.where(F.col("territory_key") != F.lit("")).select("territory_key")
    counts = keyed.groupBy("territory_key").agg(F.count(F.lit(1)).alias("n"))
    total = keyed.count()
    return counts.where(F.col("n") >= F.lit(share * total))


def conversation_threads(flagged: DataFrame) -> DataFrame:
    c = flagged.where(F.coalesce(F.col("conversationId"), F.lit("")) != F.lit(""))
    received = received_instant(F.col("receivedDateTime"))
    return c.groupBy(F.col("conversationId").alias("conversation_id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("is_reply").cast("long")).alias("replies"),
        F.sum(F.col("is_forward").cast("long")).alias("forwards"),
        F.min(received).alias("first_utc"), F.max(received).alias("last_utc"))


def mailbox_quality(messages: DataFrame, bodies: DataFrame) -> DataFrame:
    received = received_instant(F.col("receivedDateTime"))
    m = messages.select(F.to_date("exported_at").alias("export_day"), "id", "internetMessageId",
                        "exported_at", received.alias("received"))
    per_day = m.groupBy("export_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("ids"),
        F.sum(F.col("received").isNull().cast("long")).alias("bad_time"),
        F.sum((F.coalesce(F.col("internetMessageId"), F.lit("")) == F.lit("")).cast("long"))
        .alias("no_internet_id"),
        F.sum((F.col("received").isNotNull()
               & (F.col("exported_at") >= F.col("received") + F.expr("INTERVAL 7 DAYS"))).cast("long"))
        .alias("late"))
    ids = m.select("export_day", "id").distinct()
    missing = ids.join(bodies.select("id").distinct(), "id", "left_anti") \
        .groupBy("export_day").agg(F.count(F.lit(1)).alias("no_body"))
    out = per_day.join(missing, "export_day", "left")
    return out.select("export_day", "rows", (F.col("rows") - F.col("ids")).alias("repeated"),
                      "bad_time", "no_internet_id",
                      F.coalesce(F.col("no_body"), F.lit(0)).cast("bigint").alias("no_body"), "late")


def brand_listing(mb: Mailbox, numbered: DataFrame, weeks: DataFrame) -> DataFrame:
    """Per brand (not Unmapped): rows in bucket report order, then day, then seq."""
    from ..plans.weekly import bucket_order

    order = bucket_order(mb, numbered, weeks)
    rows = numbered.where(F.col("brand_name") != F.lit(UNMAPPED)).join(
        order.withColumnRenamed("position", "rank"), ["week_end", "bucket"], "left") \
        .withColumn("rank", F.coalesce(F.col("rank"), F.lit(999)))
    ranked = row_numbers(rows, ["week_end", "brand_name"], [
        F.col("rank").asc(), F.col("day_utc").asc_nulls_last(), F.col("seq").asc(),
        F.col("bucket").asc(), F.col("subject").asc(), F.col("keyed").desc(),
        F.col("internet_id").asc(), F.col("id").asc()], "pos")
    return ranked.select("week_end", "brand_name", "pos", "broker_brand", "broker_name", "territory",
                         F.to_date("day_utc").alias("day"), "seq", "subject")
