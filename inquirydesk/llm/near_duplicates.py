"""Group near-duplicate documents by weighted MinHash signatures (BagMinHash) and exact overlap.

A document is the bag of its five-word shingles.  A shingle that occurs w times has the weight
levels 1 to w, and each level runs a Poisson process of its own whose points fall on random
registers; a register keeps its earliest point.  Two documents agree in a register with the
probability of their weighted Jaccard similarity.  Points are drawn only up to the time by which all
registers are filled, so long documents cost little more than one point for each word.

Documents with equal bags are reduced to one representative first.  Representatives that agree in a
band of registers are candidates, and every link is confirmed on the whole texts.  Within a band's
group, one central member is compared with all others; after that, only members that are still in
different classes are compared.  Comparisons within a class could not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .letters import BORDER, CHUNK, codes, mixed

WORDS = 5
SIMILARITY = 0.8
REGISTERS, ROWS = 128, 6
BANDS = REGISTERS // ROWS
_STEP, _STEP_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_HASH = np.uint64((1 << 44) - 1)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bags of all texts as sorted unique numbers, and the text of each.

    A number stands for a shingle and its weight level: the n-th occurrence has its own number.
    Texts of fewer words have one shingle of all their words; texts without words have none.
    """
    folded = codes(chr(BORDER).join(texts) + chr(BORDER))
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    word = np.concatenate([[False], folded > BORDER, [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    begin, end = edges[::2], edges[1::2]
    # A word's hash is the difference of two running sums, brought back to the place of its start.
    powers = np.cumprod(np.full(len(folded), _STEP, np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum(folded.astype(np.uint64) * powers)])
    inverse = np.cumprod(np.full(len(folded) + 1, _STEP_INVERSE, np.uint64))
    words = mixed((total[end] - total[begin]) * inverse[begin])
    owner = np.searchsorted(starts, begin, side="right") - 1
    count = np.bincount(owner, minlength=len(texts)) if len(owner) else np.zeros(len(texts), np.int64)
    first = np.cumsum(count) - count
    here = np.arange(len(words)) - first[owner]
    left = np.minimum(count[owner] - here, WORDS)
    h = np.zeros(len(words), np.uint64)
    for j in range(WORDS):
        at = np.minimum(np.arange(len(words)) + j, max(len(words) - 1, 0))
        h = h * np.uint64(_STEP) + np.where(j < left, words[at], np.uint64(j)) if len(words) else h
    whole = (left == WORDS) | (here == 0)
    keys = np.sort((owner[whole].astype(np.uint64) << np.uint64(44)) | (mixed(h[whole]) & _HASH))
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    at = np.arange(len(keys))
    level = at - np.maximum.accumulate(np.where(new, at, 0))
    return mixed((keys & _HASH) + level.astype(np.uint64) * np.uint64(_STEP)), (keys >> np.uint64(44)).astype(np.int64)


def signatures(elements: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The registers of each text, a row each: time and element of the earliest point."""
    size = np.bincount(owner, minlength=texts)
    registers = np.full((texts, REGISTERS), np.iinfo(np.uint64).max, np.uint64)
    limit = REGISTERS * (np.log(REGISTERS) + 4) / np.maximum(size, 1)
    open_ = np.flatnonzero(size > 0)
    while len(open_):
        active = np.isin(owner, open_) if len(open_) < np.count_nonzero(size) else np.ones(len(owner), bool)
        e, o, time, turn = elements[active], owner[active], np.zeros(int(active.sum())), 0
        while len(e):
            turn += 1
            h = mixed(e + np.uint64(turn * _STEP % (1 << 64)))
            time = time - np.log(((h >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
            early = time <= limit[o]
            e, o, time, h = e[early], o[early], time[early], h[early]
            point = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (e & np.uint64(0xFFFFFFFF))
            np.minimum.at(registers.reshape(-1), o * REGISTERS + (h & np.uint64(REGISTERS - 1)).astype(np.int64), point)
        open_ = open_[(registers[open_] == np.iinfo(np.uint64).max).any(axis=1)]
        limit[open_] *= 2
    return registers


def _grouped(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about ``CHUNK`` characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if len(texts) > start:
        yield slice(start, len(texts))


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text: two sums that tell its bag, and a hash for each band of registers."""
    for batch in batches:
        ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
        for part in _grouped(texts):
            n = part.stop - part.start
            elements, owner = shingles(texts[part])
            registers = signatures(elements, owner, n)
            bands = np.zeros((n, BANDS), np.uint64)
            for row in range(ROWS):
                bands = mixed(bands * np.uint64(_STEP) + registers[:, row : BANDS * ROWS : ROWS])
            bands = (bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            bag = np.zeros((2, n), np.uint64)
            np.add.at(bag[0], owner, elements)
            np.add.at(bag[1], owner, mixed(elements))
            filled = np.bincount(owner, minlength=n) > 0
            yield pd.DataFrame({"doc_id": ids[part], "bag_1": bag[0].view(np.int64), "bag_2": bag[1].view(np.int64), "bands": [b if f else [] for b, f in zip(bands, filled)]})


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The weighted Jaccard similarity of each pair of texts."""
    for batch in batches:
        first, second = batch["text_a"].tolist(), batch["text_b"].tolist()
        for part in _grouped([a + b for a, b in zip(first, second)]):
            n = part.stop - part.start
            elements, owner = shingles(first[part] + second[part])
            size = np.bincount(owner, minlength=2 * n)
            order = np.lexsort((elements, owner % n))
            pair, e = (owner % n)[order], elements[order]
            same = (pair[1:] == pair[:-1]) & (e[1:] == e[:-1])
            common = np.bincount(pair[1:][same], minlength=n)
            yield pd.DataFrame({"a": batch["a"].to_numpy()[part], "b": batch["b"].to_numpy()[part], "similarity": common / np.maximum(size[:n] + size[n:] - common, 1)})


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest doc_id of its class) and ``n_members`` for every document.

    Documents are in one class if a chain of pairs of at least ``similarity`` joins them.  Texts
    that differ only in case, spacing and punctuation are equal; null texts, empty ones and those without any
    words are equal to each other.  Rows without an id are left out; equal ids count as one document.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.mapInPandas(_signed, "doc_id long, bag_1 long, bag_2 long, bands array<long>").checkpoint()
    bags = signed.groupBy("bag_1", "bag_2").agg(F.min(F.struct("doc_id", "bands")).alias("least"))
    bags = bags.select("bag_1", "bag_2", F.col("least.doc_id").alias("representative"), F.col("least.bands").alias("bands"))
    members = bags.select("representative", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(shared, "band").checkpoint()
    # A member of many groups is likely to be what the others were copied from.
    central = members.groupBy("representative").agg(F.sum("size").alias("degree"))
    members = members.join(central, "representative").select("band", "representative", "degree").distinct().checkpoint()
    wanted = texts.join(central.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint()

    links = None
    for last in (False, True):
        if links is None:
            placed = members.withColumn("component", F.col("representative"))
        else:
            classes = components(links)
            placed = members.join(classes.withColumnRenamed("node", "representative"), "representative", "left")
            placed = placed.withColumn("component", F.coalesce("component", "representative"))
        pairs = _still_apart(placed) if last else _with_centre(placed)
        found = _confirmed(pairs, wanted, similarity).checkpoint()
        links = found if links is None else links.unionByName(found)
    classes = components(links).withColumnRenamed("node", "representative")
    placed = bags.select("bag_1", "bag_2", "representative").join(classes, "representative", "left")
    placed = placed.select("bag_1", "bag_2", F.coalesce("component", "representative").alias("class_id"))
    result = signed.select("doc_id", "bag_1", "bag_2").join(placed, ["bag_1", "bag_2"]).select("doc_id", "class_id").distinct()
    sizes = result.groupBy("class_id").agg(F.count("*").alias("n_members"))
    return result.join(sizes, "class_id").select("doc_id", "class_id", "n_members")


def _with_centre(placed: DataFrame) -> DataFrame:
    centre = placed.groupBy("band").agg(F.max(F.struct("degree", -F.col("representative"))).alias("top"))
    pairs = placed.join(centre.select("band", (-F.col("top.col2")).alias("centre")), "band")
    return pairs.where("centre != representative").select(F.col("centre").alias("a"), F.col("representative").alias("b")).distinct()


def _still_apart(placed: DataFrame) -> DataFrame:
    """Pairs of different classes within a band's group; members of its largest class aren't paired up."""
    classes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = classes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1")
    split = placed.join(largest.select("band", F.col("top.component").alias("largest")), "band")
    outside = split.where("component != largest").select("band", F.col("representative").alias("a"), F.col("component").alias("of_a"))
    pairs = outside.join(split.select("band", F.col("representative").alias("b"), F.col("component").alias("of_b")), "band").where("of_a != of_b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    rows = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
    return rows.mapInPandas(_compared, "a long, b long, similarity double").where(F.col("similarity") >= similarity)


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with only the smallest id of each class of near duplicates; all columns stay."""
    copies = near_duplicate_classes(documents).where("doc_id != class_id").select(F.col("doc_id").alias("copy_id"))
    rows = documents.select(F.struct("*").alias("document"))  # so that no column's name can clash
    return rows.join(copies, F.col("document.doc_id").cast("long") == F.col("copy_id"), "left_anti").select("document.*")
