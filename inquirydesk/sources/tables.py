"""Reading the mailbox export and the rule tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INPUT_DDL


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one exported table (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(INPUT_DDL[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


@dataclass
class Mailbox:
    """The exported mailbox plus the rule tables that classify it.

    ``messages``, ``bodies``, ``folders`` and ``roster`` stay distributed.  The rule tables are tiny
    configuration tables; they are collected once (``rules``) to build expression chains.
    """

    spark: SparkSession
    messages: DataFrame
    bodies: DataFrame
    folders: DataFrame
    roster: DataFrame
    brands: DataFrame
    brand_needles: DataFrame
    broker_keywords: DataFrame
    broker_domains: DataFrame
    buckets: DataFrame
    agency_aliases: DataFrame
    agency_keywords: DataFrame
    _rules: object = field(default=None, repr=False)

    @property
    def rules(self):
        if self._rules is None:
            from ..rules import RuleSet

            self._rules = RuleSet.from_tables(self)
        return self._rules

    def with_messages(self, messages: DataFrame) -> "Mailbox":
        """Same rules and side tables over another set of message rows."""
        other = Mailbox(**{k: getattr(self, k) for k in self.__dataclass_fields__ if k != "_rules"})
        other.messages = messages
        other._rules = self._rules
        return other

    def with_domains(self, broker_domains: DataFrame) -> "Mailbox":
        """The same mailbox under other domain rules."""
        other = self.with_messages(self.messages)
        other.broker_domains, other._rules = broker_domains, None
        return other


def load_mailbox(spark: SparkSession, base_dir: str) -> Mailbox:
    """Load every table of an export folder holding ``<name>.parquet`` files."""
    tables = {name: read_table(spark, base_dir, name) for name in INPUT_DDL}
    return Mailbox(spark=spark, **tables)


def mailbox_from_frames(spark: SparkSession, **frames: DataFrame) -> Mailbox:
    """Build a mailbox from DataFrames already in hand (tests, streaming batches)."""
    missing = [n for n in INPUT_DDL if n not in frames]
    if missing:
        raise ValueError(f"missing tables: {missing}")
    return Mailbox(spark=spark, **{n: frames[n] for n in INPUT_DDL})
