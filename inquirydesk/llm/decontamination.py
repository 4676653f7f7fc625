"""Find documents that hold benchmark passages, exactly or with small edits.

The benchmark is a stated set of queries.  It is sent to the executors in blocks of bounded size,
each held against all documents, so any number of benchmark items can be handled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .passages import PassageIndex

#: A passage counts as found if at most this share of its letters is edited.
EDIT_SHARE = 0.1
Q = 8
#: Letters of benchmark text sent out at a time.
BLOCK_CHARS = 4_000_000
#: Items with fewer letters count only as exact copies between word borders.
MIN_LETTERS = 40
#: Items of fewer words say nothing about where a text comes from.
MIN_WORDS = 3
#: Scripts that set no blanks between words; about two of these letters make a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

SCHEMA = "doc_id long, item_id long, start long, end long, edits int, similarity double"


def contaminated(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each place where a document holds a benchmark item.

    ``start`` and ``end`` are character positions in the text; ``similarity`` is the share of the
    item's letters that are unedited.  Null and empty texts and items match nothing, nor do items of
    one or two words; those of fewer than ``MIN_LETTERS`` letters must be there unedited.  Equal rows give equal matches.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.length("text") > 0)
    blocks = 1 + int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).head()[0]) // block_chars
    found = None
    for block in range(blocks):
        passages = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()]
        rows = documents.select(F.col("doc_id").cast("long"), "text").where("text is not null").mapInPandas(_search(passages, edit_share), SCHEMA)
        found = rows if found is None else found.unionByName(rows)
    return found


def _words(text: str) -> float:
    return len(UNSPACED.findall(text)) / 2 + len(re.findall(r"\w+", UNSPACED.sub(" ", text)))


def _between_borders(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across ``start`` or ``end``."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() and not UNSPACED.search(text[at - 1 : at + 1]) for at in (start, end))


def _search(passages: list[tuple[int, str]], edit_share: float):
    # Items by the length of the runs that they are looked up by: 0 for those that may be edited.
    groups: dict[int, list[tuple[int, str]]] = {}
    for item_id, text in passages:
        letters = sum(map(str.isalnum, text))
        if letters >= MIN_LETTERS:
            groups.setdefault(0, []).append((item_id, text))
        elif _words(text) >= MIN_WORDS:
            groups.setdefault(min(letters, Q), []).append((item_id, text))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexes = [(q, items, PassageIndex([text for _, text in items], 0.0 if q else edit_share, q or Q)) for q, items in groups.items()]
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            rows = [
                (ids[m.text], items[m.passage][0], m.start, m.end, m.edits, 1 - m.edits / m.letters)
                for exact, items, index in indexes for m in index.matches(texts) if not exact or _between_borders(texts[m.text], m.start, m.end)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits", "similarity"])

    return search


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` less those that hold a benchmark passage; all columns are kept."""
    leaks = contaminated(documents, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    rows = documents.select(F.struct("*").alias("document"))  # so that no column's name can clash
    return rows.join(leaks, F.col("document.doc_id").cast("long") == F.col("leaking_id"), "left_anti").select("document.*")
