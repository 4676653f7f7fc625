"""Custom operators checked against brute-force versions on small inputs built here."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from inquirydesk.operators.folders import folder_tree
from inquirydesk.operators.ranking import row_numbers
from inquirydesk.operators.roster import partial_key_matches
from inquirydesk.schemas import INPUT_DDL


def test_row_numbers_match_window_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot" if i % 3 else f"g{i % 17}", rnd.randint(0, 50), f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id string").repartition(6)
    got = row_numbers(df, ["g"], [F.col("v").asc(), F.col("id").asc()], "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert got.select("g", "id", "n").exceptAll(want.select("g", "id", "n")).count() == 0
    assert got.count() == 3000


def test_partial_matches_equal_pairwise_containment(spark):
    roster = [("A", "jo lee", "X", 1), ("A", "lee", "Y", 2), ("A", "nancy", "Z", 3),
              ("B", "jo", "W", 1), ("A", "dr jo lee smith", "V", 4)]
    cands = [("A", "dr jo lee"), ("A", "jo"), ("A", "nan"), ("B", "joanne"), ("B", "x"), ("A", "zz")]
    names = spark.createDataFrame(roster, "brand string, name_key string, agency string, first_row_no long")
    keys = spark.createDataFrame(cands, "brand string, name_key string")
    got = {(r.brand, r.name_key): (r.agency, r.first_row_no)
           for r in partial_key_matches(keys, names).collect()}
    want = {}
    for b, c in cands:
        hits = [(fr, ag) for rb, k, ag, fr in roster if rb == b and (c in k or k in c)]
        if hits:
            fr, ag = min(hits)
            want[(b, c)] = (ag, fr)
    assert got == want


def test_folder_tree_preorder_loops_and_orphans(spark):
    # A made-up folder listing: two roots, a folder listed under two parents, a loop, an orphan
    # and a blank id whose child must disappear with it.
    rows = [("r1", "Inbox", 2, None, 1), ("r2", "Archive", 1, None, 2),
            ("a", "Leads", 1, "r1", 2), ("b", "Brokers", 0, "r1", 1),
            ("c", "Deep", 0, "a", 1), ("c", "Deep", 0, "r2", 1),
            ("x", "LoopX", 1, "y", 1), ("y", "LoopY", 1, "x", 1),
            ("o", "Orphan", 0, "missing", 1), ("  ", "(blank)", 1, "r1", 3), ("k", "Kid", 0, "  ", 1)]
    folders = spark.createDataFrame(rows, INPUT_DDL["folders"])
    got = [(r.folder_id, r.depth, list(r.folder_path), r.pos)
           for r in folder_tree(folders).orderBy("pos").collect()]
    assert got == [("r1", 0, [1], 1), ("b", 1, [1, 1], 2), ("a", 1, [1, 2], 3),
                   ("r2", 0, [2], 4), ("c", 1, [2, 1], 5)]
