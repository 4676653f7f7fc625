"""Broker roster sheets exported as CSV, one file per brand in a ``brand=<name>`` folder.

Each file has two banner lines, then a header line whose (possibly padded) names include
``Broker's Name``, ``Agency`` and ``Email``, then one broker per line.  Large sheets are read by
several tasks: each numbers the lines of its part of the file, and the lines of earlier parts are
added.  Cells are parsed with Spark's CSV parser and picked by the header position of each column.  A brand whose
sheet has no ``Agency`` column, or has no file, contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

HEADER_LINE = 3
NAME_COLUMN = "Broker's Name"
AGENCY_COLUMN = "Agency"
EMAIL_COLUMN = "Email"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def _cells(line, width: int):
    parsed = F.from_csv(line, ", ".join(f"c{i} STRING" for i in range(width)), _CSV_OPTIONS)
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """brand, line_no (from 1 in each file) and line of every sheet."""
    ensure_checkpoint_dir(spark)
    text = spark.read.option("lineSep", "\n").text(folder).select(
        "brand", F.regexp_replace("value", "\r$", "").alias("line"), F.monotonically_increasing_id().alias("at"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part")).checkpoint()
    parts = text.groupBy("file", "part").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "part", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return text.join(parts, ["file", "part"]).select(
        "brand", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def read_roster_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """brand, line_no, broker_name, agency, email exactly as written; empty cells are null."""
    lines = numbered_lines(spark, folder)
    header = lines.where(F.col("line_no") == HEADER_LINE)
    # Every header is read in full: one row per brand, and no header has more cells than commas + 1.
    width = (header.agg(F.max(F.size(F.split("line", ",")))).head()[0] or 1)
    header = header.select(
        "brand", F.transform(_cells(F.col("line"), width), lambda c: F.trim(c)).alias("names"))
    header = header.select(
        "brand",
        F.array_position("names", NAME_COLUMN).alias("name_at"),
        F.array_position("names", AGENCY_COLUMN).alias("agency_at"),
        F.array_position("names", EMAIL_COLUMN).alias("email_at"))
    data = lines.where((F.col("line_no") > HEADER_LINE) & (F.col("line") != F.lit("")))
    rows = data.join(header.where(F.col("agency_at") > 0), "brand").withColumn("cells", _cells(F.col("line"), width))

    def pick(pos_col):
        return F.when(F.col(pos_col) > 0, F.element_at("cells", F.col(pos_col).cast("int")))

    return rows.select("brand", "line_no", pick("name_at").alias("broker_name"),
                       pick("agency_at").alias("agency"), pick("email_at").alias("email"))
