"""Mail and bodies kept by week, so that a week's report reads only that week.

The store holds the latest record of every message and one body for it, both in the partition of
the Sunday week in which the message was received.  Deliveries are merged in: only partitions that
gain, lose or change a record are written again.  A message whose latest record has another
received time moves to its new week together with its body.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import received_instant, sunday_on_or_before
from ..operators.envelope import unique_messages
from ..plans.weekly import Weeks
from ..schemas import INPUT_DDL, column_names
from ..session import ensure_checkpoint_dir
from ..sinks.warehouse import PartitionedTable
from .tables import Mailbox

#: Partition of messages without a valid received time and of bodies without a message.
NO_WEEK = dt.date(1900, 1, 1)


def week_partitions(weeks: Weeks) -> list[dt.date]:
    """The Sunday weeks (by exclusive end) that the given weeks overlap."""
    days = {end - dt.timedelta(days=n) for end in weeks.ends for n in (1, 7)}
    return sorted({day + dt.timedelta(days=7 - (day.weekday() + 1) % 7) for day in days})


class MailStore:
    """Messages and bodies by week under one folder; a later session continues with the same folder."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_checkpoint_dir(spark)
        self.messages, self.bodies = (
            PartitionedTable(spark, os.path.join(root, name), INPUT_DDL[name] + ", stored_week DATE", "stored_week", f"stored_{name}")
            for name in ("messages", "bodies"))
        for table in (self.messages, self.bodies):
            folder = spark._jvm.org.apache.hadoop.fs.Path(table.path)
            if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
                spark.sql(f"ALTER TABLE {table.name} RECOVER PARTITIONS")

    def merge(self, messages: DataFrame, bodies: DataFrame) -> list[dt.date]:
        """Add a delivery and return the partitions written.

        Of several records of a message the latest stays, whatever the order of deliveries, so merging
        twice changes nothing, and a merge that was stopped is completed by running it again.
        """
        ids = messages.select("id").union(bodies.select("id")).distinct()
        received = F.to_date(received_instant(F.col("receivedDateTime")))
        week = F.coalesce(F.date_add(sunday_on_or_before(received), 7), F.lit(NO_WEEK))
        held_messages, held_bodies = self.messages.read(), self.bodies.read()
        held = held_messages.select("id", "stored_week").union(held_bodies.select("id", "stored_week"))
        changed = held.join(ids, "id", "left_semi").select("stored_week").union(messages.select(week))
        touched = sorted({row[0] for row in changed.distinct().collect()} | {NO_WEEK})  # dates of weeks
        again = F.col("stored_week").isin(touched)

        records = held_messages.where(again).drop("stored_week").unionByName(messages.select(*column_names(INPUT_DDL["messages"])))
        records = unique_messages(records).withColumn("stored_week", week).checkpoint()
        texts = held_bodies.where(again).select("id", "body").union(bodies.select("id", "body"))
        texts = texts.groupBy("id").agg(F.max(F.struct("body.content", "body.contentType")).alias("last"))
        texts = texts.select("id", F.struct("last.contentType", "last.content").alias("body"))
        texts = texts.join(records.select("id", "stored_week"), "id", "left")
        texts = texts.withColumn("stored_week", F.coalesce("stored_week", F.lit(NO_WEEK))).checkpoint()
        self.messages.replace(records, touched)
        self.bodies.replace(texts, touched)
        return touched

    def mailbox(self, other: Mailbox, weeks: Weeks) -> Mailbox:
        """The stored mail of ``weeks`` with the folders, rosters and rules of ``other``."""
        messages, bodies = self.messages.read(), self.bodies.read()
        if weeks.ends:
            wanted = F.col("stored_week").isin(week_partitions(weeks))
            messages, bodies = messages.where(wanted), bodies.where(wanted)
        found = other.with_messages(messages.drop("stored_week"))
        found.bodies = bodies.drop("stored_week")
        return found
