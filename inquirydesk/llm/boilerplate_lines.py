"""Remove lines that are repeated across many sites, such as menus, banners and legal notes.

For every distinct line a HyperLogLog sketch estimates on how many sites it occurs; the sketches
are merged by the aggregation itself, so a line that stands on a third of all pages is reduced
before anything is shuffled.  Only lines whose estimate lies close to the threshold are counted
exactly.  The first occurrence of a boilerplate line (smallest document id, then position) stays,
so no wording disappears from the corpus altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line on at least this many sites is boilerplate.
MIN_SITES = 10
#: 2^10 registers: a relative standard error of about 3 %.
SKETCH_BITS = 10
#: Estimates within this share of the threshold are replaced by exact counts (over three errors).
NEAR = 0.15


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(documents: DataFrame, site: str) -> DataFrame:
    """One row per non-blank line: who holds it, where, and on which site."""
    return documents.select(
        F.col("doc_id").alias("holder"),
        F.xxhash64("text").alias("version"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("at", "line"),
    ).where(F.trim("line") != "").select("holder", "version", "site", "at", _line_hash(F.col("line")).alias("line"))


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The lines on at least ``min_sites`` sites, with the occurrence that stays (``first``)."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct("holder", "version", "at")).alias("first"),
    ).where(F.col("sites") >= min_sites * (1 - NEAR))
    sure = spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("line", "first")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line", "first")
    exact = (
        lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
        .groupBy("line").count().where(F.col("count") >= min_sites)
    )
    return sure.unionByName(near.join(exact.select("line"), "line", "left_semi"))


def remove_boilerplate_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` without the repeated occurrences of lines found on ``min_sites`` sites.

    All rows and columns are kept; ``text`` (null becomes empty) and ``n_chars`` are rewritten and
    ``n_lines_removed`` is added (a column of that name is replaced).  Lines are compared without
    surrounding blanks; blank lines always stay.  A missing site counts as one site of its own.
    Rows equal in id and text are one document and are treated alike.
    """
    documents = documents.withColumn("text", F.coalesce("text", F.lit("")))
    lines = _lines(documents, site)
    here = F.struct("holder", "version", "at")
    repeats = (
        lines.join(boilerplate(lines, min_sites), "line").where(~here.eqNullSafe(F.col("first")))
        .groupBy("holder", "version").agg(F.collect_set("at").alias("repeated"))
    )
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("own_version"))
    joined = rows.join(
        repeats, F.col("document.doc_id").eqNullSafe(F.col("holder")) & (F.col("own_version") == F.col("version")), "left"
    )
    kept = F.when(F.col("repeated").isNull(), F.col("document.text")).otherwise(
        F.array_join(F.filter(F.split("document.text", "\n"), lambda _, i: ~F.array_contains("repeated", i)), "\n")
    )
    result = joined.select("document", kept.alias("kept_text"), F.coalesce(F.size("repeated"), F.lit(0)).alias("removed_here"))
    own = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    columns = [(own[c] if c in own else F.col(f"document.`{c}`")).alias(c) for c in documents.columns if c != "n_lines_removed"]
    return result.select(*columns, F.greatest("removed_here", F.lit(0)).alias("n_lines_removed"))
