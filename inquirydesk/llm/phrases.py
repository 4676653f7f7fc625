"""Find phrases: runs of two to five words that stand together more often than chance would have it.

Counting every run of words would take many times the space of the texts, and few runs are frequent.
So a few passes over the texts share the work:

1. Words are counted.  Only runs of frequent words can be frequent.
2. Each task counts such runs, told by 64-bit hashes, and sends its counts to hash partitions.  There,
   Misra-Gries summaries merge them: when a summary holds more runs than its capacity, the same number
   is taken off all counts and the runs that reach zero go.  The capacity exceeds the partition's mass
   divided by the threshold, so less than that is taken off and every frequent run survives.  This is done
   for pairs of words, and then for longer runs, which hold none but frequent pairs.
3. The survivors' occurrences are counted exactly, by their text.

What the next pass needs to know is handed on as bitmaps of a fixed size.  In larger corpora, more
infrequent runs slip through; they cost time and are left out by the exact counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .letters import mixed

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"
#: Characters that end a piece, and those between words.
STOPS = ".,;:!?\n\x0b\x0c\r"
SPACES = " \t"
#: Characters worked on at a time, runs counted before they are sent on, and text bytes for a hash partition.
CHUNK, HELD, PARTITION_BYTES = 1 << 20, 1 << 21, 1 << 29
#: Capacity of a summary, as a multiple of mass divided by threshold; and summaries for each task that merges them.
ROOM, SUMMARIES = 16, 8
BITMAP_BITS = 27
#: Tasks for each core that count exactly: a task sends a row for every frequent phrase it has met, and most meet nearly all.
COUNTING_TASKS = 2
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BITS_OF_BITMAP_ROW = 32768  # fixed by Spark's bitmap functions

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_STOP, _IS_WORD = np.zeros(256, bool), np.ones(256, bool)
_IS_STOP[list(STOPS.encode())] = True
_IS_WORD[list((STOPS + SPACES).encode())] = False


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    start = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([start, np.full(size, m, np.uint64)])) for m in (_MULTIPLIER, _INVERSE))


class Words:
    """The words of a text: where each begins and ends, its piece, and its hash with that of the language."""

    def __init__(self, text: bytes, language: str):
        self.text = _LOWER[np.frombuffer(text, np.uint8)]
        inside = np.concatenate([[False], _IS_WORD[self.text], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.begin, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(_IS_STOP[self.text], dtype=np.int64)[self.begin]
        powers, inverse = _powers(1 << max(len(text) - 1, CHUNK).bit_length())
        # A word's hash is the difference of two running sums, brought back to the place of its start.
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.text * powers[: len(text)])])
        seed = np.uint64(int.from_bytes(language.encode()[:64], "little") * _MULTIPLIER % (1 << 64))
        self.hashes = mixed((total[self.end] - total[self.begin]) * inverse[self.begin] + seed)

    def pairs(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of ``frequent`` words within a piece: places of their first words, and hashes."""
        at = np.flatnonzero(frequent[:-1] & frequent[1:] & (self.piece[:-1] == self.piece[1:]))
        return at, mixed(self.hashes[at] * np.uint64(_MULTIPLIER) + self.hashes[at + 1])

    def longer(self, at: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 3 on: the runs that hold only the pairs ``at`` these places, and their hashes."""
        paired = np.zeros(len(self.hashes), bool)
        paired[at] = True
        h = self.hashes[at] * np.uint64(_MULTIPLIER) + self.hashes[at + 1]
        for length in range(3, LONGEST + 1):
            kept = paired[at + length - 2]
            at = at[kept]
            h = h[kept] * np.uint64(_MULTIPLIER) + self.hashes[at + length - 1]
            yield length, at, mixed(h)

    def phrase(self, first: int, length: int) -> str:
        words = zip(self.begin[first : first + length], self.end[first : first + length])
        return b" ".join(self.text[b:e].tobytes() for b, e in words).decode()


def _parts(text: str) -> Iterator[str]:
    """A long text cut after stops, so that no piece is cut; a piece is never longer than its text."""
    at = 0
    while len(text) - at > CHUNK:
        cut = max(text.rfind(stop, at, at + CHUNK) for stop in STOPS) + 1
        if not cut:
            cut = min((found for stop in STOPS if (found := text.find(stop, at)) >= 0), default=len(text)) + 1
        yield text[at:cut]
        at = cut
    yield text[at:]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts, those of one language together, about ``CHUNK`` characters at a time."""
    held: dict[str, list[str]] = defaultdict(list)
    size: dict[str, int] = defaultdict(int)
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for part in _parts(text.as_py()):
                if held[language] and size[language] + len(part) > CHUNK:
                    yield language, Words("\n".join(held.pop(language)).encode(), language)
                    size[language] = 0
                held[language].append(part)
                size[language] += len(part) + 1
    for language, texts in held.items():
        yield language, Words("\n".join(texts).encode(), language)


def combined(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


class Summary:
    """A Misra-Gries summary that takes at most ``least`` // 2 off any count; should that not do, its capacity grows."""

    def __init__(self, least: int, capacity: int):
        self.least, self.capacity, self.taken = least, capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > 2 * self.capacity:
            self._settle()

    def _settle(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.waiting)
        self.keys, self.counts = combined(np.concatenate(keys), np.concatenate(counts))
        self.waiting, self.n_waiting = [], 0
        while len(self.keys) > self.capacity:
            at = len(self.keys) - self.capacity - 1
            off = int(np.partition(self.counts, at)[at])
            if self.taken + off > self.least // 2:
                self.capacity *= 2
                continue
            kept = self.counts > off
            self.keys, self.counts, self.taken = self.keys[kept], self.counts[kept] - off, self.taken + off

    def survivors(self) -> np.ndarray:
        """All keys that may have occurred ``least`` times, and none that occurred less than half as often."""
        self._settle()
        return self.keys[self.counts + self.taken >= self.least]


def _bitmap(hashes: DataFrame) -> tuple[bytes, int]:
    """A bit for each of the 2^27 highest parts of 64-bit ``hash``es: 16 MB, however many rows there are; and the sum of ``n``."""
    place = F.shiftrightunsigned("hash", 64 - BITMAP_BITS) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place))
    rows = hashes.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(bits.alias("bits"), F.sum("n").alias("n"))
    whole, total = bytearray(1 << (BITMAP_BITS - 3)), 0
    for row in rows.collect():
        start = (row["row"] - 1) * _BITS_OF_BITMAP_ROW // 8
        whole[start : start + len(row["bits"])] = row["bits"]
        total += row["n"]
    return bytes(whole), total


def _member(bitmap: bytes) -> Callable[[np.ndarray], np.ndarray]:
    bits = np.frombuffer(bitmap, np.uint8)

    def member(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - BITMAP_BITS)
        return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    return member


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["hash", "n"])

    for _, words in _by_language(batches):
        keys, counts = combined(np.concatenate([keys, words.hashes]), np.concatenate([counts, np.ones(len(words.hashes), np.int64)]))
        if len(keys) > HELD:
            yield rows()
            keys, counts = keys[:0], counts[:0]
    yield rows()


def _run_counts(texts: DataFrame, partitions: int, frequent_words, frequent_pairs=None) -> DataFrame:
    """Hashes and counts, packed by hash partition, of pairs of words; or of longer runs, if the pairs are known."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, held, size = _member(frequent_words.value), [], 0
        known = frequent_pairs and _member(frequent_pairs.value)

        def rows() -> pa.RecordBatch:
            keys = np.concatenate(held) if held else np.zeros(0, np.uint64)
            held.clear()
            keys.sort()
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            keys, n = keys[first], np.diff(first, append=len(keys)).astype(np.uint32)
            # Keys are in order, and partitions are ranges of their upper halves.
            part = ((keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)
            cuts = np.concatenate([np.flatnonzero(np.diff(part, prepend=-1)), [len(part)]])
            spans = list(zip(cuts[:-1], cuts[1:]))
            packed = [[part[a] for a, _ in spans], [keys[a:b].tobytes() for a, b in spans], [n[a:b].tobytes() for a, b in spans]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(packed, (pa.int64(), pa.binary(), pa.binary()))], ["part", "hashes", "counts"])

        for _, words in _by_language(batches):
            at, pairs = words.pairs(frequent(words.hashes))
            found = [h for _, _, h in words.longer(at[known(pairs)])] if known else [pairs]
            held += found
            size += sum(map(len, found))
            if size > HELD:
                yield rows()
                size = 0
        yield rows()

    return texts.mapInArrow(counted, "part long, hashes binary, counts binary")


def _survivors(runs: DataFrame, partitions: int, least: int, capacity: int) -> DataFrame:
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, summary = None, None

        def rows() -> pa.RecordBatch:
            kept = summary.survivors().view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(kept), pa.array(np.ones(len(kept), np.int64))], ["hash", "n"])

        for batch in batches:
            for part, hashes, counts in zip(*batch.columns):
                if part.as_py() != at:
                    if summary:
                        yield rows()
                    at, summary = part.as_py(), Summary(least, capacity)
                summary.merge(np.frombuffer(hashes.as_buffer(), np.uint64).copy(), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        if summary:
            yield rows()

    return runs.repartition(partitions // SUMMARIES, "part").sortWithinPartitions("part").mapInArrow(merged, "hash long, n long")


def _in_few_tasks(texts: DataFrame) -> DataFrame:
    return texts.coalesce(COUNTING_TASKS * texts.sparkSession.sparkContext.defaultParallelism)


def _exact_counts(texts: DataFrame, frequent_words, frequent_pairs, frequent_longer) -> DataFrame:
    """``lang``, ``phrase``, ``length`` and ``n`` of frequent words and runs; length 0 counts all words."""
    kinds = {"lang": pa.string(), "phrase": pa.string(), "length": pa.int32(), "n": pa.int64()}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, pair, run = (_member(b.value) for b in (frequent_words, frequent_pairs, frequent_longer))
        counts: dict[tuple[str, int], int] = {}
        phrases: dict[tuple[str, int], tuple[str, int]] = {}

        def rows() -> pa.RecordBatch:
            columns = zip(*((language, *phrases[language, h], n) for (language, h), n in counts.items()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

        for language, words in _by_language(batches):
            # The number of all words goes by an impossible hash.
            phrases[language, -1] = "", 0
            counts[language, -1] = counts.get((language, -1), 0) + len(words.hashes)
            frequent = word(words.hashes)
            at, pairs = words.pairs(frequent)
            kept = pair(pairs)
            at, pairs = at[kept], pairs[kept]
            found = [(1, np.flatnonzero(frequent), words.hashes[frequent]), (2, at, pairs)]
            found += [(length, at[kept], h[kept]) for length, at, h in words.longer(at) if len(kept := np.flatnonzero(run(h)))]
            for length, at, h in found:
                for h, i, n in zip(*(c.tolist() for c in np.unique(h, return_index=True, return_counts=True))):
                    if (language, h) not in phrases:
                        phrases[language, h] = words.phrase(at[i], length), length
                    counts[language, h] = counts.get((language, h), 0) + n
            if len(counts) > HELD // 4:
                yield rows()
                counts, phrases = {}, {}
        if counts:
            yield rows()

    found = _in_few_tasks(texts).mapInArrow(counted, "lang string, phrase string, length int, n long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``length`` (in words) and ``n``, the exact number of occurrences.

    Has every run of 2 to 5 words that occurs at least ``least`` times in a language, words that do
    so, and a row of length 0 with the number of all words.  A-Z count as lower case.  Words are
    split at spaces and tabs; no run goes beyond a stop or line end.  Null texts count as empty, a null
    language as ``und``, and repeated rows each time.  Other columns aren't read.
    """
    session = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = SUMMARIES * max(int(session.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES)

    words = texts.mapInArrow(_word_counts, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    bits, occurrences = _bitmap(words.where(F.col("n") >= least))
    frequent_words = session.sparkContext.broadcast(bits)
    # At most one run of each length begins at a word.
    capacity = ROOM * (LONGEST - 1) * occurrences // (partitions * least) + 1

    def frequent_runs(*shorter):
        return session.sparkContext.broadcast(_bitmap(_survivors(_run_counts(texts, partitions, *shorter), partitions, least, capacity))[0])

    pairs = frequent_runs(frequent_words)
    longer = frequent_runs(frequent_words, pairs)
    return _exact_counts(texts, frequent_words, pairs, longer).where((F.col("n") >= least) | (F.col("length") == 0))


def _words_of(phrase: Column, first: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language that tell most: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r`` occurrences, explain
    it best; ``score`` is 1000 a n / (l r), rounded down, for ``n`` words in all.  A phrase that never
    occurs outside one longer phrase is left out.  Equal scores are ranked by ``a``, then by phrase.
    See ``phrase_counts`` for what counts as a phrase.
    """
    counts = phrase_counts(documents, least).checkpoint()
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"))
    part = lambda name: counts.where("length > 0").select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"l_part": _words_of(F.col("phrase"), 1, F.col("cut")), "r_part": _words_of(F.col("phrase"), F.col("cut") + 1, F.col("length") - F.col("cut"))})
    totals = counts.where("length = 0").select("lang", F.col("n").alias("n"))
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
    # Decimals hold the products exactly.
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "n", "a")).alias("best")).select("lang", "phrase", "best.*")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda first: _words_of(F.col("phrase"), first, size))))
    covered = phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    own = scored.join(covered, ["lang", "phrase"], "left").where("within is null or within < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
