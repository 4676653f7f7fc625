"""Roster sheets read in parts, and matching against rosters, each against plain Python."""

import random

import pytest

from inquirydesk.operators import roster
from inquirydesk.sources.roster_files import read_roster_sheets


@pytest.fixture
def small_parts(spark):
    """Read files in parts of 64 KB, as large ones are read in larger parts."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "65536")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_lines_of_large_sheets_keep_their_numbers(spark, tmp_path, small_parts):
    # Made up: names with commas and quotes, empty lines, both kinds of line ends.
    r = random.Random(3)
    expected = set()
    for brand, end, size in (("Alpha", "\n", 60_000), ("Beta", "\r\n", 5_000), ("Gamma", "\n", 0)):
        lines = ["Roster", "", " Email , Broker's Name,Agency"]
        for _ in range(size):
            name, number = r.choice(["Jo Lee", '"Lee, Jo"', ""]), len(lines) + 1
            lines.append("" if r.random() < 0.05 else f"b{number}@x.example,{name},NorthNet")
            if lines[-1]:
                expected.add((brand, number, name.strip('"') or None, "NorthNet", f"b{number}@x.example"))
        (tmp_path / f"brand={brand}").mkdir()
        (tmp_path / f"brand={brand}" / "sheet.csv").write_bytes((end.join(lines) + end).encode())
    found = read_roster_sheets(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert {tuple(row) for row in found.collect()} == expected


def test_matches_of_a_frequent_sender(spark):
    # Made up: one address and name hold half of all candidates.
    r = random.Random(4)
    people = [("jo@x.example", "jo lee")] * 20 + [(f"p{i}@x.example", f"person {i}") for i in range(20)]
    cands = [(str(i), "Alpha", 1, *r.choice(people)) for i in range(2000)]
    emails = {"jo@x.example": "NorthNet", "p3@x.example": "SouthCo"}
    names = {"jo lee": ("NorthNet", 1), "person 1": ("SouthCo", 2)}
    c = spark.createDataFrame([(i, b, p, e, n, n) for i, b, p, e, n in cands], "id string, brand string, pos int, email string, name string, name_key string")
    by_email = spark.createDataFrame([("Alpha", e, a, 1) for e, a in emails.items()], "brand string, email string, agency string, last_row_no long")
    by_name = spark.createDataFrame([("Alpha", n, *a) for n, a in names.items()], "brand string, name_key string, agency string, first_row_no long")
    found = roster.match_email(c, by_email).collect()
    assert sorted(map(tuple, found)) == sorted((i, p, emails[e]) for i, _, p, e, _ in cands if e in emails)
    found = roster.match_name(c, by_name).collect()
    assert sorted(map(tuple, found)) == sorted((i, p, *names[n]) for i, _, p, _, n in cands if n in names)
    found = roster.match_partial(c, by_name).collect()
    partial = {n: min(((a[1], a[0]) for key, a in names.items() if key in n or n in key), default=None) for *_, n in cands}
    assert sorted(map(tuple, found)) == sorted((i, p, partial[n][1], partial[n][0]) for i, _, p, _, n in cands if partial[n])
