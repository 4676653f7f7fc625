"""Roster conflicts (an email or name key pointing to two canonical agencies within a brand)
against a brute-force Python computation over hand-built roster rows."""

import os
import re
import unicodedata

import pyarrow.parquet as pq

from inquirydesk import jobs
from inquirydesk.operators import roster as RO
from inquirydesk.schemas import INPUT_DDL

from .fixtures import golden_mailbox

# Made-up roster rows: repeated keys with padding and case, a full-width name, rows without a
# canonical agency, emails without '@', blank names and a second brand reusing a key.
ROWS = [
    ("Alpha", 1, "Jo Lee", "NorthNet", "jo@x.example"),
    ("Alpha", 2, "Jo  LEE", "south co", " JO@x.example "),
    ("Alpha", 3, "Ann", "northnet", "ann@x.example"),
    ("Alpha", 4, "Ann", "NORTHNET ", "ann@x.example"),
    ("Beta", 5, "Jo Lee", "SouthCo", "jo@x.example"),
    ("Alpha", 6, None, "Unknown Agency", "jo@x.example"),
    ("Alpha", 7, "Pat", "Others", None),
    ("Alpha", 8, "Pat", "northnet", "no-at-sign"),
    ("Alpha", 9, "", "northnet", ""),
    ("Alpha", 10, "Ｊｏ Lee", "NorthNet", "jo@x.example"),
    ("Alpha", 11, "Kim", None, "kim@x.example"),
    ("Alpha", 12, "Kim", "southco", "kim@x.example"),
]

ALIASES = {"northnet": "NorthNet"}
KEYWORDS = [("SouthCo", ["south", "co"])]
BUCKETS = {"southco": "SouthCo", "northnet": "NorthNet", "others": "Others"}


def _norm(text):
    t = unicodedata.normalize("NFKC", text or "").lower()
    return " ".join(t.split())


def _bucket(agency):
    a = _norm(agency)
    if not a:
        return None
    if a in ALIASES:
        return ALIASES[a]
    for bucket, terms in KEYWORDS:
        if all(term in a for term in terms):
            return bucket
    return BUCKETS.get(a)


def _name_key(name):
    return " ".join(re.sub(r"[^a-z0-9 ]", " ", _norm(name)).split())


def _brute(rows):
    groups = {}
    for brand, row_no, name, agency, email in rows:
        b = _bucket(agency)
        if b is None:
            continue
        ekey = (email or "").strip().lower()
        if "@" in ekey:
            groups.setdefault((brand, "email", ekey), []).append((row_no, b))
        nkey = _name_key(name)
        if nkey:
            groups.setdefault((brand, "name", nkey), []).append((row_no, b))
    out = set()
    for (brand, kind, key), items in groups.items():
        agencies = sorted({b for _, b in items})
        if len(agencies) >= 2:
            out.add((brand, kind, key, tuple(agencies), len(items), max(items)[1]))
    return out


def test_conflicts_match_brute_force(spark):
    rules = golden_mailbox(spark).rules
    roster = spark.createDataFrame(ROWS, INPUT_DDL["roster"])
    got = {(r["brand"], r["kind"], r["key"], tuple(r["agencies"]), r["rows"], r["winner"])
           for r in RO.conflicts(roster, rules).collect()}
    expected = _brute(ROWS)
    assert expected, "the rows are built to contain conflicts"
    assert got == expected


def _export_norm(text):
    t = unicodedata.normalize("NFKC", text or "").lower()
    t = re.sub("[\u00a0\u2000-\u200b\u2060]", " ", t)
    return " ".join(t.split())


def test_canonical_agency_matches_python_on_export(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")

    def read(table):
        return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()

    aliases = {_export_norm(r["alias"]): r["bucket"] for r in read("agency_aliases")}
    keywords = sorted(read("agency_keywords"), key=lambda r: r["priority"])
    buckets = {_export_norm(r["bucket"]): r["bucket"] for r in read("buckets")}

    def bucket(agency):
        a = _export_norm((agency or "").strip())
        if not a:
            return None
        if a in aliases:
            return aliases[a]
        for k in keywords:
            if all(term in a for term in k["terms"]):
                return k["bucket"]
        return buckets.get(a)

    expected = sorted(((r["brand"], r["row_no"], bucket(r["agency"])) for r in read("roster")), key=repr)
    got = sorted((tuple(r) for r in jobs.canonical_agency(spark, base).collect()), key=repr)
    assert got == expected
