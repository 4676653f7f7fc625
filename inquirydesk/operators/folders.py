"""The mailbox folder tree, flattened in depth-first pre-order.

The tree is walked breadth first, one DataFrame join per level.  Each level keeps, per folder,
only its shallowest listing (ties: smallest path), and anti-joins everything already placed, so
loops stop and a folder listed under two parents is placed once with its descendants following
that single listing.  Orphans are never reached.  The number of iterations is the tree depth,
not a data size; folder rows themselves stay distributed.  Each level is checkpointed to the
reliable checkpoint folder, so the plan of level k does not contain levels 0..k-1 again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..session import ensure_checkpoint_dir
from .ranking import row_numbers

# Largest folder tree joined by broadcast; a folder row is a few hundred bytes.
MAX_BROADCAST_FOLDERS = 1_000_000


def _best_listing(df: DataFrame) -> DataFrame:
    """One row per folder id: smallest folder_path, then the ids along it."""
    best = df.groupBy("folder_id").agg(
        F.min(F.struct("folder_path", "sort_path", "folder_name", "depth")).alias("b"))
    return best.select("folder_id", "b.folder_name", "b.depth", "b.folder_path", "b.sort_path")


def folder_tree(folders: DataFrame) -> DataFrame:
    """folder_id, folder_name, depth, folder_path (sibling numbers from the root), pos.

    ``pos`` is the 1-based position when all folders are sorted by folder_path, then id.
    """
    ensure_checkpoint_dir(folders.sparkSession)
    valid = folders.where(F.coalesce(strip_ws(F.col("id")), F.lit("")) != F.lit(""))
    roots = valid.where(F.col("parent_id").isNull()).select(
        F.col("id").alias("folder_id"), F.col("displayName").alias("folder_name"),
        F.lit(0).alias("depth"), F.array(F.col("sibling_no")).alias("folder_path"),
        F.array(F.struct(F.col("sibling_no").alias("n"), F.col("id").alias("i"))).alias("sort_path"))
    placed = _best_listing(roots).checkpoint(eager=True)
    frontier = placed
    levels = [placed]
    children = valid.where(F.col("parent_id").isNotNull()).select(
        "id", "displayName", "parent_id", "sibling_no")
    while True:  # the anti-join below places each folder once, so a level must come out empty
        step = frontier.alias("p").join(children.alias("c"), F.col("c.parent_id") == F.col("p.folder_id"))
        step = step.select(
            F.col("c.id").alias("folder_id"), F.col("c.displayName").alias("folder_name"),
            (F.col("p.depth") + 1).alias("depth"),
            F.concat(F.col("p.folder_path"), F.array(F.col("c.sibling_no"))).alias("folder_path"),
            F.concat(F.col("p.sort_path"), F.array(F.struct(
                F.col("c.sibling_no").alias("n"), F.col("c.id").alias("i")))).alias("sort_path"))
        step = step.join(placed.select("folder_id"), "folder_id", "left_anti")
        nxt = _best_listing(step).checkpoint(eager=True)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        placed = placed.unionByName(nxt)
        frontier = nxt
    tree = levels[0]
    for lvl in levels[1:]:
        tree = tree.unionByName(lvl)
    # pos: pre-order position, numbered without sending the whole tree through one task.
    ranked = row_numbers(tree, [], [F.col("folder_path").asc(), F.col("folder_id").asc()], "pos")
    return ranked.select("folder_id", "folder_name", "depth", "folder_path", "pos",
                         "sort_path").checkpoint(eager=True)


def sized_for_broadcast(tree: DataFrame) -> DataFrame:
    """The tree marked for broadcast when its (checked) row count is small enough.

    A checkpointed tree carries no size statistics, so without this the planner may broadcast
    the message side instead; above the bound the join falls back to a shuffle join."""
    if tree.count() <= MAX_BROADCAST_FOLDERS:
        return F.broadcast(tree)
    return tree


def attach_folder(messages: DataFrame, tree: DataFrame) -> DataFrame:
    """Inner match of messages to reachable folders: folder_name, folder_pos, folder_path."""
    t = tree.select("folder_id", "folder_name", F.col("pos").alias("folder_pos"), "folder_path")
    return messages.join(sized_for_broadcast(t), "folder_id", "inner")
