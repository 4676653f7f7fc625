"""Remove every byte that lies in a string of 200 bytes found more than once in the corpus.

Each 200-byte string is assigned to its anchor: the 24 bytes in it with the smallest hash.  Equal
strings have equal anchors, so only strings around anchors that occur twice need a closer look, and
all strings of one anchor can be handled together.  Neighbouring strings with the same anchor form a
segment; equal segments are counted before they are shuffled.

The differing segments of an anchor are searched through the order of their suffixes, as in a
Burrows-Wheeler transform: intervals of suffixes with a common prefix are extended backwards, all of
one length before the next, and an interval is dropped as soon as it holds a single suffix.  What is
left at 200 bytes is repeated.  An extension takes a whole block of bytes whose own interval is known
from an earlier length, so few lengths are visited.  An anchor with very many segments, such as part of a line that stands
on a third of all pages, is split further, by the whole strings.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from .letters import gram_hashes

LENGTH = 200
ANCHOR = 24
#: Bytes put before the common prefix in turn, from 8 to ``LENGTH``; each is a length reached before.
BLOCKS = (8, 16, 32, 64, 8, 64)
#: Anchors with more segments than this are split.
CROWDED = 5000
#: Their number is bounded by the segments over CROWDED; up to so many (8 MB) they are broadcast.
BROADCAST_ROWS = 1_000_000
#: Bytes of segments searched together.
TOGETHER = 1 << 21
_PLACE = np.uint64((1 << 28) - 1)


def _segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of each run of strings with one anchor; long texts are taken in parts."""
    anchors, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    part = 1 << 20
    for at in range(0, max(len(text) - LENGTH + 1, 0), part):
        piece = np.frombuffer(text, np.uint8)[at : at + part + LENGTH - 1]
        grams = gram_hashes(piece, ANCHOR)
        width = LENGTH - ANCHOR + 1
        # The hash above, the place below: the smallest value is the first of equal grams.
        keyed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        least = _sliding_minimum(keyed, width)
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.concatenate([first[1:], [len(place)]]) - 1
        anchors.append(grams[place[first]])
        starts.append(first + at)
        ends.append(last + at + LENGTH)
    return np.concatenate(anchors), np.concatenate(starts), np.concatenate(ends)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima to both sides of block borders."""
    n = len(values)
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    table = padded.reshape(blocks, width)
    left = np.minimum.accumulate(table, axis=1).reshape(-1)
    right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.unique(_segments(text.encode())[0].view(np.int64), return_counts=True) for text in batch["text"]]
        if found:
            anchors, counts = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(a) for a, _ in found]), "anchor": anchors, "n": counts})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The segments of all wanted anchors; a task gives the bytes of equal segments only once."""
    seen: set[bytes] = set()
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["anchors"]):
            text = text.encode()
            anchors, starts, ends = _segments(text)
            for i in np.flatnonzero(np.isin(anchors.view(np.int64), wanted)).tolist():
                segment = text[starts[i] : ends[i]]
                digest = hashlib.blake2b(segment, digest_size=16).digest()
                rows.append((doc_id, starts[i], len(segment), anchors[i].view(np.int64), int.from_bytes(digest[:8], "little", signed=True), None if digest in seen else segment))
                seen.add(digest)
        yield pd.DataFrame(rows, columns=["doc_id", "start", "size", "anchor", "segment_id", "segment"])


def repeated_starts(segments: list[bytes]) -> list[np.ndarray]:
    """For each segment, the starts of those of its ``LENGTH``-byte strings that occur twice in all."""
    text = np.frombuffer(b"".join(segments) + bytes(8), np.uint8)
    sizes = np.array([len(s) for s in segments])
    borders = np.concatenate([[0], np.cumsum(sizes)])
    n = int(borders[-1])
    owner = np.repeat(np.arange(len(segments)), sizes)
    eight = np.zeros(n, np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | text[i : i + n]

    def shared(at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of equal keys in sorted order, without those of one member."""
        _, interval, count = np.unique(keys, return_inverse=True, return_counts=True)
        kept = count[interval] > 1
        return at[kept], interval[kept]

    at = np.flatnonzero(borders[owner + 1] - np.arange(n) >= 8)
    at, interval = shared(at, eight[at])
    width, known = 8, {}
    for block in BLOCKS:
        if width in BLOCKS:
            known[width] = np.full(n, -1)
            known[width][at] = interval
        inside = at - borders[owner[at]] >= block
        at, interval = at[inside] - block, interval[inside]
        before = known[block][at]
        at, interval = shared(at[before >= 0], before[before >= 0] * n + interval[before >= 0])
        width += block
    at = np.sort(at)
    return np.split(at - borders[owner[at]] if len(at) else at, np.searchsorted(at, borders[1:-1]))


def _runs(starts: np.ndarray) -> list[list[int]]:
    """The stretches covered by strings that begin at ``starts``, as [from, to]."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > LENGTH)
    return np.column_stack([starts[np.concatenate([[0], gap + 1])], starts[np.concatenate([gap, [len(starts) - 1]])] + LENGTH]).tolist()


def _searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come in order of anchor and segment; whole anchors are searched together, equal segments once.

    A segment has no equal strings within itself, as its anchor would lie elsewhere in each, so an
    anchor with only one kind of segment has nothing to search.
    """
    def result(rows: list[tuple]) -> pd.DataFrame:
        kinds = Counter(anchor for anchor, *_ in rows)
        rows = [row for row in rows if kinds[row[0]] > 1]
        if not rows:
            return pd.DataFrame({"anchor": [], "segment_id": [], "runs": []})
        runs = map(_runs, repeated_starts([segment for *_, segment in rows]))
        return pd.DataFrame([(a, i, r) for (a, i, _), r in zip(rows, runs) if r], columns=["anchor", "segment_id", "runs"])

    held, size = [], 0
    for batch in batches:
        for row in batch[["anchor", "segment_id", "segment"]].itertuples(index=False, name=None):
            if size > TOGETHER and row[0] != held[-1][0]:
                yield result(held)
                held, size = [], 0
            if not held or held[-1][:2] != row[:2]:
                held.append(row)
                size += len(row[2])
    if held:
        yield result(held)


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            text, kept, at, spans, gone = text.encode(), [], 0, 0, 0
            for a, b in sorted(map(tuple, runs)) if runs is not None else ():
                if a > at or not spans:
                    kept.append(text[at:a])
                    spans += 1
                    at = a
                gone += max(b - at, 0)
                at = max(at, b)
            kept = b"".join(kept) + text[at:]
            rows.append((doc_id, len(text), gone, spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the bytes ``kept``.

    Texts are taken as UTF-8; null counts as empty.  Strings are judged on the input, so all copies
    of a repeated passage go.  Rows that are repeated count as documents that repeat each other.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    folder = new_run_dir(spark, "anchors")  # written once for both uses
    texts.where(F.octet_length("text") >= LENGTH).mapInPandas(_anchors, "doc_id long, anchor long, n long").write.parquet(folder, compression="zstd")
    anchors = spark.read.parquet(folder)
    twice = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    wanted = anchors.select("doc_id", "anchor").join(twice, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    folder = new_run_dir(spark, "segments")
    found = texts.join(wanted, "doc_id").mapInPandas(_cut, "doc_id long, start long, size long, anchor long, segment_id long, segment binary")
    found.write.parquet(folder, compression="zstd")  # neighbouring segments overlap
    found = spark.read.parquet(folder)

    # Equal segments repeat each other from end to end.
    kinds = found.groupBy("anchor", "segment_id").agg(F.count("*").alias("n"), F.max("size").alias("size"))
    whole = kinds.where("n > 1").select("anchor", "segment_id", F.array(F.array(F.lit(0).cast("long"), "size")).alias("runs"))
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > CROWDED).select("anchor").checkpoint()
    if crowds.count() <= BROADCAST_ROWS:
        crowds = F.broadcast(crowds)
    segments = found.where("segment is not null").select("anchor", "segment_id", "segment")
    searched = segments.join(crowds, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "segment_id")
    searched = searched.mapInPandas(_searched, "anchor long, segment_id long, runs array<array<long>>")
    strings = segments.join(crowds, "anchor").dropDuplicates(["anchor", "segment_id"]).select(
        "anchor", "segment_id", F.posexplode(F.transform(F.sequence(F.lit(1), F.octet_length("segment") - LENGTH + 1), lambda i: F.sha1(F.substring(F.col("segment"), i, F.lit(LENGTH))))).alias("at", "string")
    )
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    split = strings.join(again, "string").groupBy("anchor", "segment_id").agg(F.collect_list(F.array(F.col("at").cast("long"), (F.col("at") + LENGTH).cast("long"))).alias("runs"))
    runs = whole.unionByName(searched).unionByName(split)
    here = found.select("doc_id", "start", "anchor", "segment_id").join(runs, ["anchor", "segment_id"])
    here = here.select("doc_id", F.transform("runs", lambda r: F.transform(r, lambda x: x + F.col("start"))).alias("runs"))
    by_text = here.groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    return texts.join(by_text, "doc_id", "left").mapInPandas(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
