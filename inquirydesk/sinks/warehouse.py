"""Published tables: fact, unmapped and audit, partitioned by their week bounds.

A week's slice is the partition ``(run_date_from, run_date_to)``.  Publishing a week replaces its
slice with ``INSERT OVERWRITE ... PARTITION`` (Spark removes the old slice and writes the new one),
so reruns and backfills are idempotent and never touch another week.  A week that has detail rows
but, say, no unmapped rows still gets its unmapped slice replaced by an empty one.

Loads are strict: every row comes from a CSV extract read back with the declared schema in
FAILFAST mode and validated on all columns before the slice is replaced; a bad record aborts the
load and the slice keeps its previous rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import week_bounds
from ..schemas import OUTPUT_DDL, column_names
from . import extracts

TABLES = ("fact", "unmapped", "audit")
SLICE_COLUMNS = ("run_date_from", "run_date_to")


def insert_order(ddl: str, partition_cols) -> list[str]:
    """Column order of a partitioned catalog table: data columns, then partition columns."""
    return [c for c in column_names(ddl) if c not in partition_cols] + list(partition_cols)


class UnknownTable(ValueError):
    pass


class Warehouse:
    """The three published tables (and their extracts) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._prefix = "inq_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]
        for name in TABLES:
            self._create(name)

    def table_name(self, name: str) -> str:
        if name not in OUTPUT_DDL:
            raise UnknownTable(f"unknown target table: {name}")
        return f"{self._prefix}_{name}"

    def table_path(self, name: str) -> str:
        return os.path.join(self.root, "tables", name)

    def extract_path(self, name: str) -> str:
        return os.path.join(self.root, "extracts", name)

    def _create(self, name: str) -> None:
        ddl = OUTPUT_DDL[name]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(name)} ({ddl}) USING parquet "
            f"PARTITIONED BY (run_date_from, run_date_to) LOCATION '{self.table_path(name)}'")
        options = dict(extracts.WRITE_OPTIONS)
        if name == "audit":
            options["quoteAll"] = "true"
        opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(name)}_extract "
            f"({ddl}, year STRING, month STRING, file_label STRING) USING csv OPTIONS ({opts}) "
            f"PARTITIONED BY (year, month, file_label) LOCATION '{self.extract_path(name)}'")

    def read(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.table_name(name))
        return self.spark.table(self.table_name(name)).select(*column_names(OUTPUT_DDL[name]))

    def replace_slice(self, name: str, rows: DataFrame, week_end) -> None:
        """Replace the slice of one week with ``rows`` (which may be empty)."""
        start, last = week_bounds(week_end)
        cols = [c for c in column_names(OUTPUT_DDL[name]) if c not in ("run_date_from", "run_date_to")]
        view = f"_slice_{self._prefix}_{name}"
        rows.select(*cols).createOrReplaceTempView(view)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.table_name(name)} "
            f"PARTITION (run_date_from = DATE'{start}', run_date_to = DATE'{last}') "
            f"SELECT {', '.join(cols)} FROM {view}")

    def write_extract(self, name: str, rows: DataFrame, week_ends: list) -> None:
        """Rewrite the CSV extracts of the given weeks (an empty week gets an empty extract)."""
        table = self.table_name(name) + "_extract"
        cols = column_names(OUTPUT_DDL[name]) + list(extracts.ARCHIVE_COLUMNS)
        view = f"_extract_{self._prefix}_{name}"
        extracts.with_archive_columns(rows).select(*cols).createOrReplaceTempView(view)
        present = {r[0] for r in self.spark.table(view).select("file_label").distinct().collect()}
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            if present:
                self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (year, month, file_label) "
                               f"SELECT {', '.join(cols)} FROM {view}")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        data_cols = column_names(OUTPUT_DDL[name])
        for w in week_ends:
            last = week_bounds(w)[1]
            if last.isoformat() not in present:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION (year = '{last:%Y}', "
                    f"month = '{last:%m}', file_label = '{last.isoformat()}') "
                    f"SELECT {', '.join(data_cols)} FROM {view} WHERE false")
            extracts.write_header(self.spark, self.week_extract(name, w), OUTPUT_DDL[name])

    def week_extract(self, name: str, week_end) -> str:
        """Folder of one week's extract."""
        last = week_bounds(week_end)[1]
        return os.path.join(self.extract_path(name), f"year={last:%Y}", f"month={last:%m}", f"file_label={last.isoformat()}")

    def load_strict(self, name: str, week_end) -> int:
        """Load one week's extract into its slice, validating every record first."""
        _, last = week_bounds(week_end)
        self.table_name(name)  # unknown names fail here, before anything is read
        ext = extracts.read_extract(self.spark, self.extract_path(name), OUTPUT_DDL[name])
        ext = ext.where(F.col("file_label") == F.lit(last.isoformat()))
        n = extracts.validate_all_columns(ext)
        self.replace_slice(name, ext, week_end)
        return n

    def replace_slices(self, name: str, rows: DataFrame, week_ends: list) -> None:
        """Replace the slices of several weeks at once: a dynamic partition overwrite for weeks
        that have rows, and an explicit empty overwrite for listed weeks that have none."""
        cols = insert_order(OUTPUT_DDL[name], SLICE_COLUMNS)
        view = f"_slices_{self._prefix}_{name}"
        rows.select(*cols).createOrReplaceTempView(view)
        present = {r.run_date_to for r in rows.select("run_date_to").distinct().collect()}
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            if present:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.table_name(name)} "
                    f"PARTITION (run_date_from, run_date_to) SELECT {', '.join(cols)} FROM {view}")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        empty = rows.limit(0)
        for w in week_ends:
            if week_bounds(w)[1] not in present:
                self.replace_slice(name, empty, w)

    def load_strict_weeks(self, name: str, week_ends: list) -> int:
        """Strict load of several weeks' extracts into their slices."""
        self.table_name(name)
        labels = [week_bounds(w)[1].isoformat() for w in week_ends]
        ext = extracts.read_extract(self.spark, self.extract_path(name), OUTPUT_DDL[name])
        ext = ext.where(F.col("file_label").isin(*labels)) if labels else ext.limit(0)
        n = extracts.validate_all_columns(ext)
        self.replace_slices(name, ext, week_ends)
        return n

    def append_strict(self, name: str, path: str) -> int:
        """Append every record of a week's CSV extract to a table, or nothing if any record is bad.

        The header must name the table's columns.  The whole extract is parsed with the declared schema in
        FAILFAST mode and every column of every record is validated before anything is written (``BadExtract``);
        an unknown table name fails before reading.  Returns the number of rows appended."""
        table = self.table_name(name)
        ddl = OUTPUT_DDL[name]
        extracts.check_header(self.spark, path, ddl)
        rows = (self.spark.read.schema(ddl).options(**extracts._READ_OPTIONS)
                .option("mode", "FAILFAST").csv(path))
        fixed = extracts.coalesce_strings(rows, ddl)
        n = extracts.validate_all_columns(fixed)
        cols = insert_order(ddl, SLICE_COLUMNS)
        view = f"_append_{self._prefix}_{name}"
        fixed.select(*cols).createOrReplaceTempView(view)
        self.spark.sql(f"INSERT INTO {table} SELECT {', '.join(cols)} FROM {view}")
        return n

    def publish_week(self, tables: dict[str, DataFrame], week_end) -> dict[str, int]:
        """Extract, validate and replace each table's slice for one week."""
        loaded = {}
        for name in TABLES:
            self.write_extract(name, tables[name], [week_end])
            loaded[name] = self.load_strict(name, week_end)
        return loaded

    def slice_counts(self) -> DataFrame:
        """table_name, run_date_from, run_date_to, n for every slice held."""
        parts = [self.read(n).groupBy("run_date_from", "run_date_to").agg(
            F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(n)) for n in TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("table_name", "run_date_from", "run_date_to", "n")



class PartitionedTable:
    """A catalog table over a folder, partitioned by one column, whose partitions are replaced
    whole (dynamic ``INSERT OVERWRITE`` for values present, explicit empty overwrite for listed
    values without rows)."""

    def __init__(self, spark: SparkSession, path: str, ddl: str, partition_col: str, name: str):
        self.spark = spark
        self.path = path
        self.ddl = ddl
        self.partition_col = partition_col
        self.name = f"{name}_" + hashlib.sha1(path.encode()).hexdigest()[:10]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl}) USING parquet "
                  f"PARTITIONED BY ({partition_col}) LOCATION '{path}'")

    @property
    def columns(self) -> list[str]:
        return column_names(self.ddl)

    def replace(self, rows: DataFrame, values: list) -> None:
        cols = insert_order(self.ddl, [self.partition_col])
        view = f"_rows_{self.name}"
        rows.select(*cols).createOrReplaceTempView(view)
        present = {r[0] for r in rows.select(self.partition_col).distinct().collect()}
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            if present:
                self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({self.partition_col}) "
                               f"SELECT {', '.join(cols)} FROM {view}")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        others = [c for c in cols if c != self.partition_col]
        for v in values:
            if v not in present:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {self.name} PARTITION ({self.partition_col} = DATE'{v}') "
                    f"SELECT {', '.join(others)} FROM {view} WHERE false")

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).select(*self.columns)
