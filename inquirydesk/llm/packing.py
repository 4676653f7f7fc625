"""Pack tokenised documents into training windows of several lengths, with no padding.

Each document goes to the shortest window length that holds it.  Windows are packed from the
longest length down; what a document leaves free is filled with whole documents meant for shorter
windows, and the last gap with the beginning of one more.  What is left at the end of a partition
is cut into windows whose lengths are powers of two.  Windows of one length are numbered off into
step groups of equal token counts.  A task packs the rows it reads: nothing is shuffled, and a task
that is run again gives the same windows.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_ids import joined, pieces, portions, together

WINDOWS = (4096, 2048, 1024, 512)
END_OF_TEXT = 2
#: Tokens gathered before packing, and tokens in a step group.
GATHERED = 1 << 20
STEP_TOKENS = 1 << 16
#: Words a worker remembers.
KNOWN_WORDS = 800_000
WORD_END = "</w>"
STOPS = ".,;:!?"
#: Separators that are no white space to the tokenizer, letters whose lower case depends on the rules, and marks.
UNLIKE = r"[\x1c-\x1f\x{130}\x{3a3}]|<\|"

SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int32()), ("step_group", pa.int64()),
])


class WordTokenizer:
    """Token ids of many texts at once, remembering words.

    For tokenizers that lower-case, drop white space, split letters from other characters, and mark
    the last token of each such piece with ``WORD_END``.  New words are encoded many at a time and
    told apart by those marks.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: The number of each word met so far, and the ids of all of them.
        self.known, self.pieces = {}, pieces([])
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: list[str], found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.pieces = together(self.pieces, found)

    def _numbers(self, words: list[str]) -> list[int]:
        """Which of ``pieces`` each word is, after learning new ones."""
        numbers = list(map(self.known.get, words))
        new = list(dict.fromkeys(word for word, number in zip(words, numbers) if number is None))
        if not new:
            return numbers
        letters = [word for word in new if word.isalpha()]
        for at in range(0, len(letters), 5000):
            part = letters[at : at + 5000]
            ids = self._encoded([" ".join(part)])[0]
            ends = np.flatnonzero(self.ends[ids]) + 1
            # One by one if they don't come apart as expected.
            whole = len(ends) == len(part)
            self._remember(part, (ids, np.append(0, ends[:-1]), np.diff(ends, prepend=0)) if whole else pieces(self._encoded(part)))
        others = [word for word in new if not word.isalpha()]
        self._remember(others, pieces(self._encoded(others)))
        return [self.known[word] if number is None else number for word, number in zip(words, numbers)]

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts whose words can be encoded by themselves, and how many each text has."""
        lists = pc.utf8_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        words = [word.lower() for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        # Stops after a letter are split from it, so a word with stops is two pieces.
        stems = {i: len(stem) for i, word in enumerate(words) if word[-1:] in STOPS and (stem := word.rstrip(STOPS)).isalpha()}
        both = np.full((len(words), 2), -1)
        both[list(stems), 1] = self._numbers([words[i][n:] for i, n in stems.items()])
        for i, n in stems.items():
            words[i] = words[i][:n]
        both[:, 0] = self._numbers(words)
        size = np.where(both >= 0, self.pieces[2][both], 0).sum(1)
        ids, chosen = joined(*self.pieces, both[both >= 0]), coded.indices.to_numpy()
        before = np.append(0, np.cumsum(size[chosen]))
        return joined(ids, np.cumsum(size) - size, size, chosen), np.diff(before[lists.offsets.to_numpy() - lists.offsets[0].as_py()])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.pieces = {}, pieces([])
        whole = pc.match_substring_regex(texts, UNLIKE).to_numpy(zero_copy_only=False)
        found = pieces(self._encoded(texts.filter(pa.array(whole)).to_pylist()))
        if not whole.all():
            ids, size = self._split(texts.filter(pa.array(~whole)))
            found = together(found, (ids, np.cumsum(size) - size, size))
        order = np.argsort(np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole)]))
        return joined(*found, order), found[2][order]


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, which keeps the words it knows from task to task."""
    return WordTokenizer(path)


class Packer:
    """Holds pieces (length, number, start) in order of length and deals them out to full windows."""

    def __init__(self) -> None:
        self.pool: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, number: int, start: int, length: int) -> None:
        if length:
            insort(self.pool, (length, number, start))
            self.tokens += length

    def _take(self, at: int) -> tuple[int, int, int]:
        piece = self.pool.pop(at)
        self.tokens -= piece[0]
        return piece

    def _window(self, size: int, first: int) -> list[tuple[int, int, int]]:
        length, number, start = self._take(max(first, 0))
        window = [(min(length, size), number, start)]  # all may be longer than the window
        self.add(number, start + size, max(length - size, 0))
        free = size - window[0][0]
        while free:
            if at := bisect_right(self.pool, (free, 1 << 62, 0)):
                window.append(self._take(at - 1))  # the longest that fits
            else:
                length, number, start = self._take(0)
                window.append((free, number, start))
                self.add(number, start + free, length - free)
            free -= window[-1][0]
        return window

    def full_windows(self) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        while self.tokens >= WINDOWS[0] and self.pool[-1][0] >= WINDOWS[0]:
            length, number, start = self._take(len(self.pool) - 1)
            self.add(number, start + WINDOWS[0], length - WINDOWS[0])
            yield WINDOWS[0], [(WINDOWS[0], number, start)]
        for size in WINDOWS:
            # Documents of over half the window; in the shortest, all that are left.
            least = size // 2 if size != WINDOWS[-1] else 0
            while self.tokens >= size and self.pool[-1][0] > least:
                at = min(bisect_left(self.pool, (size + 1, 0, 0)), len(self.pool)) - 1
                yield size, self._window(size, at)

    def rest(self) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        yield from self.full_windows()
        while self.tokens:
            size, window = 1 << (self.tokens.bit_length() - 1), []
            free = size
            while free:
                length, number, start = self._take(len(self.pool) - 1)
                used = min(length, free)
                window.append((used, number, start))
                self.add(number, start + used, length - used)
                free -= used
            yield size, window


def pack(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of a document, with its place in a window; every token is in one piece.

    ``tokenizer_path`` is the tokenizer's file, present on every machine.  Each document's ids are
    followed by ``END_OF_TEXT``, so a null or empty text still has one token.  Repeated rows are
    packed as often as they occur.  ``ids_crc32`` is over the ids as little-endian 32-bit numbers.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = _tokenizer(tokenizer_path), Packer()
        base = TaskContext.get().partitionId() << 36
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        windows: dict[int, int] = {}
        count = number = 0

        def rows(dealt) -> pa.RecordBatch:
            nonlocal count
            out: list[list] = [[] for _ in SCHEMA]
            for size, window in dealt:
                group = base + (size << 20) + windows.get(size, 0) * size // STEP_TOKENS
                windows[size] = windows.get(size, 0) + 1
                offset = 0
                for length, n, start in window:
                    doc_id, ids = held[n]
                    row = (doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids), base + count, offset, size, group)
                    for column, value in zip(out, row):
                        column.append(value)
                    offset += length
                count += 1
            left = {n for _, n, _ in packer.pool}
            for n in [n for n in held if n not in left]:
                del held[n]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, SCHEMA)], schema=SCHEMA)

        for batch in batches:
            for portion in portions(batch.column("text")):
                part = batch.slice(portion.start, portion.stop - portion.start)
                tokens, sizes = encode(part.column("text"))
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), np.split(tokens, np.cumsum(sizes)[:-1])):
                    ids = np.append(ids, np.uint32(END_OF_TEXT))
                    held[number] = (doc_id, ids)
                    packer.add(number, 0, len(ids))
                    number += 1
                    if packer.tokens > GATHERED:
                        yield rows(packer.full_windows())
        yield rows(packer.rest())

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = {pa.int64(): "long", pa.int32(): "int"}
    return columns.mapInArrow(packed, ", ".join(f"{f.name} {kinds[f.type]}" for f in SCHEMA))
