"""The corpus operators on small made-up tables, against plain computations of the same results."""

import hashlib
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from inquirydesk.llm import boilerplate_lines, decontamination, fingerprints, license_notices, license_texts, main_text, near_duplicates, packing, quality, repeated_text, web_archive

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, line string, size long"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmno") for _ in range(r.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made up: nulls, empty and long texts, repeated rows, near copies, and columns with unlucky names."""
    base = words(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    shared = words(2, 60)
    texts = [base, near, base, None, "", words(3, 40_000), f"{words(4, 50)} {shared} {words(5, 50)}", f"{words(6, 80)} {shared}", "one", "\n\n", "naïve ÉTÉ 東京 " * 30]
    rows = [(i, t, None if i == 3 else "en", f"site{i}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], COLUMNS)


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert boilerplate_lines.remove_boilerplate_lines(none).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_boilerplate_keeps_first_occurrence_and_own_lines(spark):
    rows = [(i, f"own {i}\nSubscribe now\n\nrare {i % 9}", f"site{i}") for i in range(12)]
    found = boilerplate_lines.remove_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).orderBy("doc_id").collect()
    assert found[0].text == rows[0][1]
    assert [r.text for r in found[1:]] == [f"own {i}\n\nrare {i % 9}" for i in range(1, 12)]


def test_near_duplicates(documents):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 3, 10: 10}


def test_repeated_text_equals_brute_force(documents):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    count: dict[bytes, int] = {}
    for _, text in rows:
        for i in range(len(text) - 199):
            count[text[i : i + 200]] = count.get(text[i : i + 200], 0) + 1
    expected = set()
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.add((doc_id, len(text), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = repeated_text.without_repeats(documents).collect()
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == expected
    assert len(found) == len(rows)


def test_packing_holds_every_token_once(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(documents.dropDuplicates(["doc_id"]), path).collect()
    for r in documents.dropDuplicates(["doc_id"]).collect():
        ids, at = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], 0
        for piece in sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.start):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + piece.length])
            assert (piece.start, piece.ids_crc32, piece.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += piece.length
        assert at == len(ids)


def test_benchmark_passages_are_found_despite_edits(spark):
    item = words(7, 40)
    edited = item.replace("a", "", 3)
    rows = [(1, f"{words(8, 50)}\n{item.upper()}! {words(9, 50)}"), (2, f"{words(10, 90)} {edited}"), (3, words(11, 200)), (4, None)]
    items = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 5, 0), (2, 5, 3)}
    assert rows[0][1][found[0].start : found[0].end] == item.upper()


def test_license_notices(spark):
    text = f"{words(12, 30)} Licensed under CC BY-NC 4.0. {words(13, 30)}"
    (found,) = license_notices.license_notices(spark.createDataFrame([(1, text), (2, words(14, 60)), (3, None)], "doc_id long, text string")).collect()
    assert (found.doc_id, found.license, found.coverage) == (1, "CC-BY-NC-4.0", 1.0)
    assert text[found.start : found.end] == "Licensed under CC BY-NC 4.0"


def test_main_text():
    page = (
        "<html><head><title>T</title><script>if (a<b) {}</script></head><body><nav><a href='/'>Home</a></nav><main><h1>A  title</h1><p>Fish &amp; chips\n are <b>go</b>od.<p>"
        "Second <!-- no --> part<aside>Buy this now</aside><form><p>Your name</p></form><p>The end</main><div class='comments'><p>First!</p></div><footer>Imprint</footer>"
    )
    assert main_text.main_text(page, main_text.UNSEEN) == "A title\nFish & chips are good.\nSecond part\nThe end"
    assert main_text.main_text("", main_text.UNSEEN) == ""


def test_archives_round_trip(spark, tmp_path):
    body = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://b.example/x", body), (2, "http://a.example/ y", body), (3, None, None), (4, "http://a.example/", "short"), (5, "u", "short")]
    folder = str(tmp_path / "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, F.lit("2024-01-01").cast("timestamp"))
    found = {r.page_id: r for r in web_archive.capture_history(web_archive.read_archives(spark, folder)).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("revisit", 2)} | {i: ("response", None) for i in (2, 3, 4, 5)}


def test_loser_tree_merges_like_sorting():
    r = random.Random(5)
    for k in range(9):
        runs = [sorted(r.randint(0, 50) for _ in range(r.randint(0, 20))) for _ in range(k)]
        assert list(web_archive.merged_runs([iter(x) for x in runs], lambda x: x)) == sorted(sum(runs, []))


def test_fingerprints(spark):
    rows = [(1, "a b c\nd e f"), (2, "d e f\na b c"), (3, "a b c"), (4, "d e f"), (5, None), (6, "")]
    lanes = fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"])
    found = {r.doc_id: r.lanes for r in lanes.collect()}
    assert found[1] == found[2] != found[3] and found[5] == found[6]
    sides = spark.createDataFrame([(found[3], found[4], found[1])], "a array<long>, b array<long>, both array<long>")
    row = sides.select(fingerprints.added(F.col("a"), F.col("b")).alias("sum"), fingerprints.removed(F.col("both"), F.col("b")).alias("rest")).head()
    assert (row["sum"], row["rest"]) == (found[1], found[3])


def test_quality_on_held_out_documents(spark):
    """Made up: unfit texts shout, as a reader of the labels would have marked them."""
    rows = [(i, words(i, 60).upper().replace(" ", "!! ") if i % 4 == 0 else words(i, 60), "en", "s") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(300)], "doc_id long, quality int, toxic int")
    found = quality.fitted(documents, labels, rounds=1).scores(documents).where("doc_id >= 300").collect()
    assert sum(r.fit_for_training == (r.doc_id % 4 > 0) for r in found) >= 98


def test_quality_learns_words_that_only_unfit_documents_hold(spark):
    """Made up: one document in ten insults its reader, too few to see the word in any fit document."""
    rows = [(i, f"{words(i, 40)} {'zzinsult ' if i % 10 == 0 else ''}{words(i + 1000, 40)}", "en", "s") for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    found = quality.fitted(documents, labels, rounds=1).scores(documents).where("doc_id >= 300").collect()
    assert {r.doc_id for r in found if not r.fit_for_training} == set(range(300, 400, 10))


def test_whole_licenses_their_parts_and_other_versions(spark):
    """Made up around real licence texts."""
    wording = dict(license_texts.license_texts())
    mpl = wording["MPL-2.0"]
    around = words(15, 40)
    texts = [f"{around}\n{wording[n]}\n{around}" for n in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "Unlicense", "GPL-2.0", "GPL-3.0")]
    texts += [f"{around} {mpl[len(mpl) // 2 :]}", "Licensed under CC BY-NC 3.0.", "Licensed under CC BY-NC-SA 4.0.", "This work is licensed under the GNU General Public License, version 2.", "Released under the XYZ license."]
    found = {}
    for r in license_notices.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, []).append((r.license, round(r.coverage, 1)))
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "Unlicense", "GPL-2.0", "GPL-3.0"]
    expected = {i: [(n, 1.0)] for i, n in enumerate(names)} | {8: [("MPL-2.0", 0.5)], 9: [("CC-BY-NC-3.0", 1.0)], 10: [("CC-BY-NC-SA-4.0", 1.0)], 11: [("GPL-2.0", 1.0)]}
    assert found == expected


def test_short_benchmark_items_are_found_as_exact_copies(spark):
    items = [(1, "Who was Ada Lovelace?"), (2, "水の沸点は何度ですか"), (3, "Why me?"), (4, "Is it so?")]
    rows = [(1, "Then: who was Ada Lovelace? A pioneer."), (2, "問題。水の沸点は何度ですか。"), (3, "Why me? Who was Eda Lovelace?"), (4, "This is it, son. Is it so?"), (5, "who was Ada Lovelaces")]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 1, 0), (2, 2, 0), (4, 4, 0)}
