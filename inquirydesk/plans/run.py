"""One run of the weekly pipeline over a set of weeks, with each stage materialised once.

``WeeklyRun`` is what a scheduled job holds: the classified scanned messages, the detail rows,
both deduplications and the numbered facts of its weeks.  Stages that several outputs share are
checkpointed to the reliable checkpoint folder, which both avoids recomputation and cuts lineage,
so a lost executor re-reads a checkpoint instead of re-running classification.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.folders import folder_tree
from ..session import ensure_checkpoint_dir
from ..sources.tables import Mailbox
from . import weekly as W
from .classify import Switches


class WeeklyRun:
    def __init__(self, mb: Mailbox, weeks: W.Weeks, run_timestamp: dt.datetime,
                 switches: Switches = Switches(), tree: DataFrame | None = None,
                 already_classified: bool = False):
        ensure_checkpoint_dir(mb.spark)
        self.mb = mb
        self.weeks = weeks
        self.run_timestamp = run_timestamp
        self.switches = switches
        self._tree = tree
        # Whether the mailbox's messages carry the columns that ``classify`` adds.
        self.already_classified = already_classified

    @cached_property
    def tree(self) -> DataFrame:
        return self._tree if self._tree is not None else folder_tree(self.mb.folders)

    @cached_property
    def classified(self) -> DataFrame:
        """Scanned messages of the weeks, classified; skipped ones included."""
        if self.already_classified:
            return W.row_per_week(W.scanned_messages(self.mb, self.weeks, self.tree)).checkpoint(eager=True)
        return W.classified_weeks(self.mb, self.weeks, self.switches, self.tree).checkpoint(eager=True)

    @cached_property
    def details(self) -> DataFrame:
        return W.detail_rows(self.classified)

    @cached_property
    def after_messages(self) -> DataFrame:
        return W.dedup_messages(self.details)

    @cached_property
    def keyed(self) -> DataFrame:
        return W.dedup_inquiries(self.after_messages)

    @cached_property
    def facts(self) -> DataFrame:
        """Rows kept by both deduplications (``keyed`` tells which path)."""
        return W.keep_unkeyed(self.after_messages, self.keyed).checkpoint(eager=True)

    @cached_property
    def numbered(self) -> DataFrame:
        return W.with_sequence(self.facts)

    @cached_property
    def weeks_df(self) -> DataFrame:
        return W.weeks_frame(self.mb.spark, self.weeks, self.classified)

    def fact_table(self) -> DataFrame:
        return W.fact_table(self.numbered, self.run_timestamp)

    def unmapped_table(self) -> DataFrame:
        return W.unmapped_table(self.facts, self.run_timestamp)

    def audit_table(self) -> DataFrame:
        return W.audit_table(self.classified, self.run_timestamp)

    def summary(self) -> DataFrame:
        return W.summary_with_totals(self.mb, self.facts, self.weeks_df)

    def weeks_with_details(self) -> list[dt.date]:
        """Week ends that have detail rows (these are published); a small list of dates."""
        return sorted(r.week_end for r in self.details.select("week_end").distinct().collect())


def for_week(mb: Mailbox, week_end, run_timestamp, **kw) -> WeeklyRun:
    return WeeklyRun(mb, W.Weeks.ending(week_end), run_timestamp, **kw)


def only_week(df: DataFrame, week_end) -> DataFrame:
    return df.where(F.col("week_end") == F.lit(week_end).cast("date")).drop("week_end")
