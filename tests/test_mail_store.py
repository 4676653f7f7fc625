"""Mail kept by week: same results as from the whole mailbox, reading only the week's partitions."""

import datetime as dt

from inquirydesk.plans.run import WeeklyRun
from inquirydesk.plans.weekly import Weeks
from inquirydesk.schemas import INPUT_DDL
from inquirydesk.sources.mail_store import NO_WEEK, MailStore, week_partitions

from .fixtures import golden_mailbox, message

RUN_AT = dt.datetime(2024, 2, 1)
WEEK, NEXT = dt.date(2024, 1, 14), dt.date(2024, 1, 21)


def outputs(mb, weeks):
    run = WeeklyRun(mb, weeks, RUN_AT)
    return [sorted(map(str, rows.collect())) for rows in (run.fact_table(), run.unmapped_table(), run.audit_table(), run.summary())]


def contents(store):
    return [sorted(map(str, table.read().collect())) for table in (store.messages, store.bodies)]


def test_partitions_of_weeks():
    assert week_partitions(Weeks.ending(WEEK)) == [WEEK]
    assert week_partitions(Weeks.ending(dt.date(2024, 1, 17))) == [WEEK, NEXT]


def test_reports_equal_those_of_the_whole_mailbox(spark, tmp_path):
    # Made up: message 6 gets a later record in the next week, another has no valid time.
    later = dt.datetime(2024, 1, 20)
    moved = message("6", "e", "2024-01-15T09:00:00Z", ["in@alpha.example"], "j@mail.example", "Question", sender_name="Dr. Jo Lee", exported=later)
    untimed = message("11", "k", "soon", ["in@alpha.example"], "a@northnet.example", "Check in Mesa, AZ", exported=later)
    old, new = golden_mailbox(spark), spark.createDataFrame([moved, untimed], INPUT_DDL["messages"])
    both = old.with_messages(old.messages.union(new))
    store = MailStore(spark, str(tmp_path / "store"))
    assert store.merge(old.messages, old.bodies) == [NO_WEEK, WEEK, NEXT]
    no_bodies = old.bodies.limit(0)
    assert store.merge(new, no_bodies) == [NO_WEEK, WEEK, NEXT]
    weeks = Weeks.ending(dt.date(2024, 1, 17))  # lies in two partitions
    assert outputs(store.mailbox(old, weeks), weeks) == outputs(both, weeks)
    assert {r.stored_week for r in store.bodies.read().collect()} == {NEXT}

    before = contents(store)
    store.merge(old.messages, old.bodies)
    store.merge(new, no_bodies)
    assert contents(store) == before
    spark.sql(f"drop table {store.messages.name}")  # as in a new session, which knows only the folder
    assert contents(MailStore(spark, str(tmp_path / "store"))) == before


def test_a_week_without_mail_left_is_emptied(spark, tmp_path):
    first = message("1", "a", "2024-01-08T09:00:00Z")
    moved = message("1", "a", "2024-01-15T09:00:00Z", exported=dt.datetime(2024, 1, 20))
    bodies = spark.createDataFrame([("1", ("text", "hello")), ("2", ("text", "early"))], INPUT_DDL["bodies"])
    store = MailStore(spark, str(tmp_path / "store"))
    store.merge(spark.createDataFrame([first], INPUT_DDL["messages"]), bodies)
    store.merge(spark.createDataFrame([moved, message("2", "b", "2024-01-09T09:00:00Z")], INPUT_DDL["messages"]), bodies.limit(0))
    assert {(r.id, r.stored_week) for r in store.messages.read().collect()} == {("1", NEXT), ("2", WEEK)}
    assert {(r.id, r.body.content, r.stored_week) for r in store.bodies.read().collect()} == {("1", "hello", NEXT), ("2", "early", WEEK)}


def test_only_the_weeks_partitions_are_read(spark, tmp_path):
    mb = golden_mailbox(spark)
    store = MailStore(spark, str(tmp_path / "store"))
    store.merge(mb.messages, mb.bodies)
    stored = store.mailbox(mb, Weeks.ending(WEEK))
    for table in (stored.messages, stored.bodies):
        plan = table._jdf.queryExecution().toString()
        assert "PartitionFilters: [isnotnull(stored_week" in plan and "2024-01-14" in plan
