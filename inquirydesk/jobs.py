"""Runnable jobs: each takes a Spark session and the folder of an export and returns a DataFrame.

Every job reads the whole export (messages, bodies, folders, roster and rule tables) and derives
its result with Spark.  Jobs about one week use ``WEEK_END`` (the exclusive end of the week of
7-13 January 2024) and ``RUN_TIMESTAMP`` unless given other values; jobs that publish write into a
fresh folder under the shared work root so that repeated runs do not see each other's slices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.periods import (day_midnight, last_completed_week_end, received_day,
                                received_instant, sundays_between, week_columns)
from .functions.text import clean_territory, html_to_text, name_key, normalize_text, territory_key
from .operators import brand as B
from .operators import broker as K
from .operators import envelope as E
from .operators import insights as I
from .operators import roster as RO
from .operators import territory as T
from .operators.erasure import erase_people
from .operators.folders import attach_folder, folder_tree
from .operators.request_runs import request_runs
from .plans import switches
from .plans import weekly as W
from .plans.classify import Switches, cheap_tiers, classify, one_body_per_id
from .plans.publish import publish, publish_steps
from .plans.rule_change import republish_changed
from .plans.run import WeeklyRun, only_week
from .plans.workbook import workbook_lines, write_workbook
from .rules import UNMAPPED
from .schemas import ATTACHMENTS_DDL, CALL_NOTES_DDL, EXPORT_PAGES_DDL
from .session import new_run_dir, prepare_session
from .sinks.warehouse import Warehouse
from .sources.mail_store import MailStore
from .sources.page_merge import merge_pages
from .sources.tables import Mailbox, load_mailbox

WEEK_END = dt.date(2024, 1, 14)
SECOND_WEEK_END = dt.date(2024, 1, 21)
RUN_TIMESTAMP = dt.datetime(2024, 1, 14, 6, 0, 0)
BACKFILL_FIRST_END = dt.date(2024, 1, 7)
BACKFILL_LAST_END = dt.date(2024, 7, 14)
EMPTY_WEEK_END = dt.date(2023, 6, 4)
LATE_CHECKPOINT = dt.datetime(2024, 3, 1, 0, 0, 0)
LATE_NOW = dt.datetime(2024, 3, 15, 0, 0, 0)


def _mailbox(spark: SparkSession, base_dir: str) -> Mailbox:
    prepare_session(spark)
    return load_mailbox(spark, base_dir)


def _messages(mb: Mailbox) -> DataFrame:
    """One row per message id over the whole export."""
    return E.unique_messages(mb.messages)


def _classified_all(mb: Mailbox) -> DataFrame:
    return classify(mb, _messages(mb))


# Brand -------------------------------------------------------------------------------------------

def tag_brand(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    m = _messages(mb).select("id", F.explode(B.brand_tags(F.lower(B.recipient_text()), mb.rules)).alias("t"))
    return m.select("id", "t.brand_name", "t.priority")


def brand_from_recipients(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    m = _messages(mb).withColumn("brand_name", B.match_brand(F.lower(B.recipient_text()), mb.rules))
    return m.select("id", "brand_name", F.when(F.col("brand_name").isNotNull(), F.lit("To/Cc/Bcc"))
                    .otherwise(F.lit("")).alias("brand_source"))


def brand_from_headers(spark, base_dir):
    from .rules import HEADER_SOURCE

    mb = _mailbox(spark, base_dir)
    m = _messages(mb).withColumn("brand_name", B.match_brand(B.header_text(), mb.rules))
    return m.select("id", "brand_name", F.when(F.col("brand_name").isNotNull(), F.lit(HEADER_SOURCE))
                    .otherwise(F.lit("")).alias("brand_source"))


def assign_brand(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return B.with_brand(_messages(mb), mb.rules).select("id", "brand_name", "brand_source")


# Broker ------------------------------------------------------------------------------------------

def broker_from_subject(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    m = _messages(mb)
    return m.select("id", K.keyword_bucket(normalize_text(F.col("subject")), mb.rules).alias("bucket"))


def broker_from_sender(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return _messages(mb).select("id", K.sender_bucket(F.col("from.emailAddress.address"), mb.rules)
                                .alias("bucket"))


def _body_texts(mb: Mailbox) -> DataFrame:
    """id, text: html_to_text of each id's body (one body per id)."""
    return one_body_per_id(mb.bodies).select("id", html_to_text(F.col("content")).alias("text"))


def _preview_and_body(mb: Mailbox, stripped_preview: bool) -> DataFrame:
    """id, source, text for every message's preview and every message's body."""
    m = _messages(mb)
    prev = E.envelope_columns()["preview"] if stripped_preview else F.coalesce(F.col("bodyPreview"), F.lit(""))
    previews = m.select("id", F.lit("preview").alias("source"), prev.alias("text"))
    bodies = _body_texts(mb).join(m.select("id"), "id", "left_semi") \
        .select("id", F.lit("body").alias("source"), "text")
    return previews.unionByName(bodies)


def broker_from_forward(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    t = _preview_and_body(mb, stripped_preview=True)
    return K.with_forward_bucket(t, "text", "bucket", mb.rules).select("id", "source", "bucket")


def canonical_agency(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return RO.roster_with_agency(mb.roster, mb.rules).select("brand", "row_no", "bucket")


def assign_broker(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return _classified_all(mb).select("id", "bucket", "tier")


def label_others(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return _classified_all(mb).select("id", "broker_brand")


def attach_body(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    cheap = cheap_tiers(mb, _messages(mb)).select("id", "attempted")
    wanted = mb.bodies.join(cheap.where("attempted").select("id"), "id", "left_semi")
    bodies = one_body_per_id(wanted).select("id", html_to_text(F.col("content")).alias("body_text"))
    j = cheap.join(bodies.withColumn("has_body", F.lit(True)), "id", "left")
    fetched = F.col("attempted") & F.col("has_body").isNotNull()
    return j.select("id", "attempted", fetched.alias("fetched"),
                    F.when(fetched, F.col("body_text")).alias("body_text"))


# Roster ------------------------------------------------------------------------------------------

def _candidates(mb: Mailbox, roster_brands_only: bool) -> DataFrame:
    """id, brand, pos, email, name, name_key for every message (or roster-brand message)."""
    m = B.with_brand(_messages(mb).withColumns(E.envelope_columns()), mb.rules)
    if roster_brands_only:
        m = m.where(F.col("brand_name").isin(*mb.rules.roster_brands))
    texts = _body_texts(mb)
    m = m.join(texts, "id", "left").withColumn("body_cands", RO.body_candidates(F.col("text")))
    m = m.withColumn("firsts", RO.first_per_email(F.col("body_cands")))
    m = m.withColumn("candidates", RO.with_sender(F.col("firsts"), F.col("from_email"), F.col("from_name")))
    return RO.explode_candidates(m.withColumnRenamed("brand_name", "brand"))


def sender_candidates(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return _candidates(mb, roster_brands_only=False).select("id", "pos", "email", "name")


def match_roster_email(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return RO.match_email(_candidates(mb, True), RO.email_index(mb.roster, mb.rules))


def match_roster_name(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return RO.match_name(_candidates(mb, True), RO.name_index(mb.roster, mb.rules))


def match_roster_partial(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return RO.match_partial(_candidates(mb, True), RO.name_index(mb.roster, mb.rules))


def resolve_roster(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    c = _classified_all(mb)
    return c.where(F.col("tier") == F.lit("roster")).select(
        "id", F.col("agency"), F.col("method"))


def roster_email_index(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return RO.email_index(mb.roster, mb.rules)


def roster_name_index(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return RO.name_index(mb.roster, mb.rules)


def roster_conflicts(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return RO.conflicts(mb.roster, mb.rules)


def name_keys(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    names = mb.roster.select("broker_name").distinct()
    return names.select("broker_name", name_key(F.col("broker_name")).alias("key"))


# Territory ---------------------------------------------------------------------------------------

def territory_from_subject(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return _messages(mb).select("id", T.subject_territory(normalize_text(F.col("subject"))).alias("territory"))


def _text_rule(mb: Mailbox, capture) -> DataFrame:
    t = _preview_and_body(mb, stripped_preview=False)
    t = t.select("id", "source", capture(F.col("text")).alias("raw"))
    return t.select("id", "source", F.col("raw").isNotNull().alias("matched"),
                    F.coalesce(clean_territory(F.col("raw")), F.lit("")).alias("territory"))


def territory_from_label(spark, base_dir):
    return _text_rule(_mailbox(spark, base_dir), T.label_capture)


def territory_near_keyword(spark, base_dir):
    return _text_rule(_mailbox(spark, base_dir), T.near_keyword_capture)


def territory_anywhere(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    texts = _body_texts(mb).join(_messages(mb).select("id"), "id", "left_semi")
    texts = texts.select("id", T.anywhere_capture(F.col("text")).alias("raw"))
    return texts.select("id", F.coalesce(clean_territory(F.col("raw")), F.lit("")).alias("territory"))


def assign_territory(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return _classified_all(mb).select("id", "territory")


def clean_territory_job(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    raw = mb.messages.where(F.col("bodyPreview").isNotNull()).select(
        F.col("bodyPreview").alias("raw")).distinct()
    return raw.select("raw", clean_territory(F.col("raw")).alias("cleaned"))


def territory_keys(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    terr = _classified_all(mb).select("territory").distinct()
    return terr.select("territory", territory_key(F.col("territory")).alias("key"))


def html_to_text_job(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return mb.bodies.select("id", html_to_text(F.col("body.content")).alias("text"))


def normalize_text_job(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    subjects = mb.messages.select("subject").distinct()
    return subjects.select("subject", normalize_text(F.col("subject")).alias("norm"))


# Envelope and times ------------------------------------------------------------------------------

def flatten_envelope(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    env = E.envelope_columns()
    return _messages(mb).select("id", env["subject_s"].alias("subject"), env["preview"].alias("preview"),
                                env["from_email"].alias("from_email"), env["from_name"].alias("from_name"))


def _flagged(mb: Mailbox, switches: Switches = Switches()) -> DataFrame:
    messages = _messages(mb).withColumns(E.envelope_columns())
    return E.with_flags(messages, switches.skip_replies, switches.count_forwards)


def reply_forward_flags(spark, base_dir):
    return _flagged(_mailbox(spark, base_dir)).select("id", "is_reply", "is_forward")


def chat_flag(spark, base_dir):
    return _flagged(_mailbox(spark, base_dir)).select("id", "is_chat")


def skip_reason(spark, base_dir, switches=Switches()):
    return _flagged(_mailbox(spark, base_dir), switches).select("id", "skipped_reason")


def recipient_addresses(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return _messages(mb).select("id", E.recipient_addresses().alias("addresses"))


def recipient_strings(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return _messages(mb).select("id", *[c.alias(n) for n, c in E.recipient_strings().items()])


def received_times(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    day = received_day(F.col("receivedDateTime"))
    return _messages(mb).select("id", day.alias("day"), day_midnight(day).alias("day_utc"),
                                received_instant(F.col("receivedDateTime")).alias("received_utc"))


def last_completed_week(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    as_of = mb.messages.select(received_instant(F.col("receivedDateTime")).alias("as_of")) \
        .where(F.col("as_of").isNotNull()).distinct()
    wk = week_columns(last_completed_week_end(F.col("as_of")))
    return as_of.select("as_of", *[c.alias(n) for n, c in wk.items()])


def explicit_week(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    days = mb.messages.select(F.to_date(day_midnight(received_day(F.col("receivedDateTime")))).alias("end_date")) \
        .where(F.col("end_date").isNotNull()).distinct()
    wk = week_columns(F.col("end_date"))
    return days.select("end_date", *[c.alias(n) for n, c in wk.items()])


# Folders -----------------------------------------------------------------------------------------

def folder_tree_job(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return folder_tree(mb.folders).drop("sort_path")


def attach_folder_job(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    m = attach_folder(_messages(mb).select("id", "folder_id"), folder_tree(mb.folders))
    return m.select("id", "folder_id", "folder_name", "folder_pos", "folder_path")


def folder_volume(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return I.folder_volume(_messages(mb), folder_tree(mb.folders))


def week_filter(spark, base_dir, week_end=WEEK_END):
    mb = _mailbox(spark, base_dir)
    s = W.scanned_messages(mb, W.Weeks.ending(week_end))
    return s.select("id", "folder_id", received_instant(F.col("receivedDateTime")).alias("received_utc"))


# One week ----------------------------------------------------------------------------------------

def _run(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP, switches=Switches()) -> WeeklyRun:
    return WeeklyRun(_mailbox(spark, base_dir), W.Weeks.ending(week_end), run_timestamp, switches)


def detail_rows(spark, base_dir, week_end=WEEK_END):
    d = _run(spark, base_dir, week_end).details
    return only_week(d, week_end).select(
        "id", "internet_id", "day", "brand_name", "brand_source", "bucket", "broker_brand",
        "broker_name", "territory", "subject", "from_email", "folder_name", "folder_path")


def audit_table(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP):
    return only_week(_run(spark, base_dir, week_end, run_timestamp).audit_table(), week_end)


def fact_table(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP):
    return only_week(_run(spark, base_dir, week_end, run_timestamp).fact_table(), week_end)


def unmapped_table(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP):
    return only_week(_run(spark, base_dir, week_end, run_timestamp).unmapped_table(), week_end)


def stamp_run(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP):
    d = W.stamp(_run(spark, base_dir, week_end).details, run_timestamp)
    return only_week(d, week_end).select("id", "run_date_from", "run_date_to", "run_timestamp")


def dedup_messages(spark, base_dir, week_end=WEEK_END):
    a = _run(spark, base_dir, week_end).after_messages
    return only_week(a, week_end).select("internet_id", "id")


def dedup_inquiries(spark, base_dir, week_end=WEEK_END):
    k = _run(spark, base_dir, week_end).keyed
    return only_week(k, week_end).select("brand_name", "bucket", "broker_brand", "territory_key", "id")


def keep_unkeyed(spark, base_dir, week_end=WEEK_END):
    return only_week(_run(spark, base_dir, week_end).facts, week_end).select("id", "keyed")


def sequence_numbers(spark, base_dir, week_end=WEEK_END):
    n = _run(spark, base_dir, week_end).numbered
    return only_week(n, week_end).select("id", "brand_name", "broker_brand", "seq")


def ordered_details(spark, base_dir, week_end=WEEK_END):
    p = W.with_report_position(_run(spark, base_dir, week_end).facts)
    return only_week(p, week_end).select("id", "pos")


def brand_listing(spark, base_dir, week_end=WEEK_END):
    run = _run(spark, base_dir, week_end)
    return only_week(I.brand_listing(run.mb, run.numbered, run.weeks_df), week_end)


def broker_counts(spark, base_dir, week_end=WEEK_END):
    return only_week(W.broker_counts(_run(spark, base_dir, week_end).facts), week_end)


def bucket_order(spark, base_dir, week_end=WEEK_END):
    run = _run(spark, base_dir, week_end)
    return only_week(W.bucket_order(run.mb, run.facts, run.weeks_df), week_end).select("bucket", "position")


def dense_counts(spark, base_dir, week_end=WEEK_END):
    run = _run(spark, base_dir, week_end)
    return only_week(W.dense_counts(run.mb, run.facts, run.weeks_df), week_end)


def summary_with_totals(spark, base_dir, week_end=WEEK_END):
    return only_week(_run(spark, base_dir, week_end).summary(), week_end)


# Publishing runs ---------------------------------------------------------------------------------

def weekly_report(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP, warehouse=None, switches=Switches()):
    """The scheduled job: classify, deduplicate, publish the week's slices, return the summary.

    ``switches`` says whether replies are skipped and forwards counted.
    """
    run = _run(spark, base_dir, week_end, run_timestamp, switches)
    wh = warehouse or Warehouse(spark, new_run_dir(spark, "weekly_report"))
    publish(run, wh)
    return only_week(run.summary(), week_end)


def stored_week_report(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP, between=LATE_CHECKPOINT):
    """Keep the mailbox by week and report one week from its own partitions only.

    The export arrives as two deliveries, the records landed before ``between`` and the later ones,
    so the store also has to replace and move records.  The result equals ``weekly_report``.
    """
    mb, weeks = _mailbox(spark, base_dir), W.Weeks.ending(week_end)
    root = new_run_dir(spark, "mail_store")
    store = MailStore(spark, root)
    early = F.col("exported_at") < F.lit(between)
    store.merge(mb.messages.where(early), mb.bodies)
    store.merge(mb.messages.where(~early), mb.bodies.limit(0))
    run = WeeklyRun(store.mailbox(mb, weeks), weeks, run_timestamp)
    publish(run, Warehouse(spark, root))
    return only_week(run.summary(), week_end)


def last_completed_week_report(spark, base_dir, as_of=None, run_timestamp=RUN_TIMESTAMP, warehouse=None):
    from .functions.periods import last_completed_week_end_py

    as_of = as_of or dt.datetime(2024, 1, 16, 9, 30, 0)
    return weekly_report(spark, base_dir, last_completed_week_end_py(as_of), run_timestamp, warehouse)


def backfill_weeks(spark, base_dir, first_end=BACKFILL_FIRST_END, last_end=BACKFILL_LAST_END,
                   run_timestamp=RUN_TIMESTAMP, warehouse=None):
    """Every week ending on a Sunday in a range, in one job; each week is its own slice."""
    ends = sundays_between(first_end, last_end)
    run = WeeklyRun(_mailbox(spark, base_dir), W.Weeks.ending(*ends), run_timestamp)
    wh = warehouse or Warehouse(spark, new_run_dir(spark, "backfill"))
    publish(run, wh)
    return run.summary().drop("week_end")


def empty_week_report(spark, base_dir, week_end=EMPTY_WEEK_END, run_timestamp=RUN_TIMESTAMP,
                      warehouse=None):
    return weekly_report(spark, base_dir, week_end, run_timestamp, warehouse)


def replace_week(spark, base_dir, first=WEEK_END, second=SECOND_WEEK_END, run_timestamp=RUN_TIMESTAMP):
    """Publish week 1, week 2, then week 1 again; report the slices held afterwards."""
    mb = _mailbox(spark, base_dir)
    wh = Warehouse(spark, new_run_dir(spark, "replace_week"))
    for end in (first, second, first):
        publish(WeeklyRun(mb, W.Weeks.ending(end), run_timestamp), wh)
    return wh.slice_counts()


def rerun_week_after_stop(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP,
                          stop_after=3):
    """Run a week's publish, stop it after ``stop_after`` steps, then run it again in full."""
    mb = _mailbox(spark, base_dir)
    wh = Warehouse(spark, new_run_dir(spark, "rerun"))
    publish(WeeklyRun(mb, W.Weeks.ending(SECOND_WEEK_END), run_timestamp), wh)
    for step in publish_steps(WeeklyRun(mb, W.Weeks.ending(week_end), run_timestamp), wh)[:stop_after]:
        step()
    publish(WeeklyRun(mb, W.Weeks.ending(week_end), run_timestamp), wh)
    start = week_end - dt.timedelta(days=7)
    counts = wh.slice_counts().where(F.col("run_date_from") == F.lit(start))
    tables = mb.spark.createDataFrame([(t,) for t in ("fact", "unmapped", "audit")], "table_name string")
    out = tables.join(counts, "table_name", "left")
    return out.select("table_name", F.lit(start).alias("run_date_from"),
                      F.lit(week_end - dt.timedelta(days=1)).alias("run_date_to"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def export_csv(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP):
    from .schemas import FACT_DDL
    from .sinks.extracts import read_extract

    run = _run(spark, base_dir, week_end, run_timestamp)
    wh = Warehouse(spark, new_run_dir(spark, "export"))
    wh.write_extract("fact", only_week(run.fact_table(), week_end), [week_end])
    wh.write_extract("unmapped", only_week(run.unmapped_table(), week_end), [week_end])
    from .schemas import column_names

    return read_extract(spark, wh.extract_path("fact"), FACT_DDL).select(*column_names(FACT_DDL))


def export_audit_csv(spark, base_dir, week_end=WEEK_END, run_timestamp=RUN_TIMESTAMP):
    from .schemas import AUDIT_DDL, column_names
    from .sinks.extracts import read_extract

    run = _run(spark, base_dir, week_end, run_timestamp)
    wh = Warehouse(spark, new_run_dir(spark, "export_audit"))
    wh.write_extract("audit", only_week(run.audit_table(), week_end), [week_end])
    return read_extract(spark, wh.extract_path("audit"), AUDIT_DDL).select(*column_names(AUDIT_DDL))


def archive_by_month(spark, base_dir, week_ends=(dt.date(2024, 1, 28), dt.date(2024, 2, 4)),
                     run_timestamp=RUN_TIMESTAMP):
    """Extracts of several weeks filed under dataset/year/month of each week's last day."""
    from .schemas import OUTPUT_DDL
    from .sinks.extracts import read_extract

    run = WeeklyRun(_mailbox(spark, base_dir), W.Weeks.ending(*week_ends), run_timestamp)
    wh = Warehouse(spark, new_run_dir(spark, "archive"))
    publish(run, wh)
    parts = []
    for name in ("fact", "unmapped", "audit"):
        ext = read_extract(spark, wh.extract_path(name), OUTPUT_DDL[name], strict=False)
        parts.append(ext.groupBy("year", "month", "run_date_to").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("dataset", F.lit(name)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # Weeks with detail rows but no unmapped rows still have an (empty) unmapped extract.
    weeks = spark.createDataFrame([(w - dt.timedelta(days=1),) for w in run.weeks_with_details()],
                                  "run_date_to date")
    grid = weeks.select("run_date_to", F.explode(F.array(*[F.lit(n) for n in ("fact", "unmapped", "audit")]))
                        .alias("dataset"))
    full = grid.join(out.drop("year", "month"), ["dataset", "run_date_to"], "left")
    return full.select("dataset", F.date_format("run_date_to", "yyyy").alias("year"),
                       F.date_format("run_date_to", "MM").alias("month"), "run_date_to",
                       F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def incremental_late_mail_refresh(spark, base_dir, checkpoint=LATE_CHECKPOINT, now=LATE_NOW,
                                  run_timestamp=RUN_TIMESTAMP, state_dir=None):
    from .plans.incremental import refresh_late_mail

    mb = _mailbox(spark, base_dir)
    root = state_dir or new_run_dir(spark, "late_mail")
    return refresh_late_mail(mb, root, now, run_timestamp, initial_checkpoint=checkpoint)


def weekly_workbook(spark, base_dir, week_end=WEEK_END, show_subject=True, folder=None):
    """The week's workbook, written as a file for each sheet and returned as lines."""
    run = _run(spark, base_dir, week_end)
    lines = workbook_lines(run, week_end, show_subject).checkpoint()
    write_workbook(lines, week_end, folder or new_run_dir(spark, "workbook"))
    return lines


# Changes to the mailbox and its rules --------------------------------------------------------------

def merge_export_pages(spark, base_dir, target=None):
    """Merge a second delivery's raw pages into the mailbox; what became of each record."""
    mb = _mailbox(spark, base_dir)
    pages = spark.read.schema(EXPORT_PAGES_DDL).parquet(f"{base_dir}/export_pages.parquet")
    return merge_pages(pages, mb.messages, target or new_run_dir(spark, "merged_mailbox"))


def erase_person(spark, base_dir, addresses=None, target=None):
    """Erase people from the mailbox and rosters; by default the first broker of each brand's roster."""
    mb = _mailbox(spark, base_dir)
    if addresses is None:
        firsts = mb.roster.groupBy("brand").agg(F.min(F.struct("row_no", "email"))["email"].alias("email"))
        addresses = [r.email for r in firsts.collect()]
    tables = {"messages": mb.messages, "bodies": mb.bodies, "roster": mb.roster}
    for name, ddl in (("attachments", ATTACHMENTS_DDL), ("call_notes", CALL_NOTES_DDL)):
        tables[name] = spark.read.schema(ddl).parquet(f"{base_dir}/{name}.parquet")
    return erase_people(tables, addresses, target or new_run_dir(spark, "erased"))


def apply_rule_change(spark, base_dir, new_domains=None, run_timestamp=RUN_TIMESTAMP, warehouse=None):
    """Classify again what changed domain rules decide differently, and republish the weeks concerned.

    ``new_domains`` replaces all domain rules; by default senders of 'acorn' domains move to 'Tandem'.
    """
    mb = _mailbox(spark, base_dir)
    if new_domains is None:
        last = mb.broker_domains.agg((F.coalesce(F.max("priority"), F.lit(0)) + 1).alias("priority"))
        new_domains = mb.broker_domains.unionByName(last.select("priority", F.lit("Tandem").alias("bucket"), F.lit("acorn").alias("domain")))
    return republish_changed(mb, new_domains, run_timestamp, warehouse or Warehouse(spark, new_run_dir(spark, "rule_change")))


# Whole-mailbox reports ---------------------------------------------------------------------------

def _all_weeks(spark, base_dir) -> WeeklyRun:
    return WeeklyRun(_mailbox(spark, base_dir), W.Weeks.every(), RUN_TIMESTAMP)


def body_fetch_stats(spark, base_dir):
    return I.body_fetch_stats(_all_weeks(spark, base_dir).classified)


def dedup_funnel(spark, base_dir):
    return I.dedup_funnel(_all_weeks(spark, base_dir))


def broker_tier_mix(spark, base_dir):
    return I.broker_tier_mix(_all_weeks(spark, base_dir).details)


def weekly_bucket_trend(spark, base_dir):
    run = _all_weeks(spark, base_dir)
    return I.weekly_bucket_trend(run.mb, run.facts, run.classified)


def contested_territories(spark, base_dir, days=30):
    """Who asked first for each territory, and whether others did soon after."""
    requests = _all_weeks(spark, base_dir).after_messages.where((F.col("brand_name") != UNMAPPED) & (F.col("territory_key") != ""))
    return request_runs(requests, days)


def switch_impact(spark, base_dir):
    """Inquiries of every week and brand if replies were counted or forwards weren't."""
    run = _all_weeks(spark, base_dir)
    return switches.switch_impact(run.mb, run.classified)


def territory_demand(spark, base_dir):
    return I.territory_demand(_all_weeks(spark, base_dir).facts)


def top_territories_per_brand(spark, base_dir):
    return I.top_territories(I.territory_demand(_all_weeks(spark, base_dir).facts), 10)


def unmapped_triage(spark, base_dir):
    return I.unmapped_triage(_all_weeks(spark, base_dir).facts)


def others_domain_candidates(spark, base_dir):
    return I.others_domain_candidates(_all_weeks(spark, base_dir).facts)


def approx_distinct_senders(spark, base_dir):
    return I.approx_distinct_senders(_all_weeks(spark, base_dir).details)


def approx_territory_heavy_hitters(spark, base_dir):
    return I.territory_heavy_hitters(_all_weeks(spark, base_dir).facts, 0.005)


def learned_broker_for_others(spark, base_dir):
    """Bucket predicted by a model trained on rule-decided rows, for rows the rules left Others."""
    from .operators import learned

    run = _all_weeks(spark, base_dir)
    model = learned.train(run.classified)
    return learned.predict_others(model, run.classified)


def learned_territory_extractor(spark, base_dir):
    """Territory extracted by a span scorer trained on rule-decided messages, for messages
    where the place patterns find none."""
    from .operators import territory_model

    run = _all_weeks(spark, base_dir)
    # The texts feed training, evaluation and extraction: cut the lineage once (reliable storage).
    texts = territory_model.message_texts(run.classified, run.mb.bodies).checkpoint(eager=True)
    model = territory_model.train(texts)
    return territory_model.extract_missing(model, texts)


def conversation_threads(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return I.conversation_threads(_flagged(mb))


def mailbox_quality(spark, base_dir):
    mb = _mailbox(spark, base_dir)
    return I.mailbox_quality(mb.messages, mb.bodies)

