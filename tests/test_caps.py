"""Inputs of unusual depth or width are read in full."""

from inquirydesk.operators.folders import folder_tree
from inquirydesk.sources.roster_files import read_roster_sheets


def test_folders_follow_their_path_then_their_id(spark):
    rows = [("r", "Root", 1, None, 2), ("b", "B", 1, "r", 3), ("a", "A", 1, "r", 3), ("a1", "A1", 0, "a", 2), ("b1", "B1", 0, "b", 1)]
    folders = spark.createDataFrame(rows, "id string, displayName string, childFolderCount int, parent_id string, sibling_no int")
    tree = [r.folder_id for r in folder_tree(folders).orderBy("pos").collect()]
    # Both siblings have the path [2, 3] and come before anything in them.
    assert tree == ["r", "a", "b", "b1", "a1"]


def test_agency_in_a_late_column_is_found(spark, tmp_path):
    sheet = tmp_path / "brand=Alpha"
    sheet.mkdir()
    header = ["Broker's Name", *[f"x{i}" for i in range(38)], "Agency", "Email"]
    row = ["Ann", *["" for _ in range(38)], "Blue Desk", "ann@x.example"]
    (sheet / "sheet.csv").write_text("\n".join(["banner", "banner", ",".join(header), ",".join(row)]))
    found = read_roster_sheets(spark, str(tmp_path)).collect()
    assert [(r.broker_name, r.agency, r.email) for r in found] == [("Ann", "Blue Desk", "ann@x.example")]
