"""Tokenised documents as Parquet files that can be read in part.

A row is a document: ``doc_id``, its number of tokens, how many tokens precede it in its file, and the
list of its token ids.  Rows are in ascending order of ``doc_id`` within and across files.  Ids are
dictionary-encoded, so a page holds each distinct id once and small numbers otherwise; the other
columns are delta-encoded.  Row groups and pages have set sizes and every file has page indexes: a reader that
asks for some documents skips the other pages, and one that asks for token counts reads no ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .word_ids import joined, pieces, portions, together

END_OF_TEXT = 0
ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 32 << 20, 256 << 10, 2000
#: Words a worker remembers.
KNOWN_WORDS = 800_000
STOPS = ".,;:!?"
#: How byte-level vocabularies write a space and a line end.
BLANK_BYTES = "\u0120\u010a"
#: Marks, white space after white space (but for one empty line) or at the end, and white space other than spaces and line ends.
UNSPLIT = (r"<\||  | \n|\n |\n\n\n|[ \n]$|[\t\x0b\x0c\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
}


class ByteTokenizer:
    """Token ids of many texts at once, remembering words.

    For byte-level tokenizers that split texts before white space: a word's ids, with the space or line end before it,
    are the same wherever it stands.  Texts in which white space follows white space, or that may hold the
    tokenizer's own marks, are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: The number of each word met so far, and the ids of all of them.
        self.known, self.pieces = {}, pieces([])
        #: Tokens that begin with white space, as only a word's first one does.
        self.begins = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.begins[[i for token, i in self.tokenizer.get_vocab().items() if token[0] in BLANK_BYTES]] = True

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words that begin with white space, many as one text, and tell them apart by their first tokens."""
        for at in range(0, len(words), 5000):
            part = words[at : at + 5000]
            ids = self._encoded(["".join(part)])[0]
            start = np.flatnonzero(self.begins[ids])
            found = (ids, start, np.diff(start, append=len(ids))) if len(start) == len(part) else pieces(self._encoded(part))
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
            self.pieces = together(self.pieces, found)

    def _numbers(self, words: list[str]) -> list[int]:
        """Which of ``pieces`` each word is, after learning new ones."""
        numbers = list(map(self.known.get, words))
        new = list(dict.fromkeys(word for word, number in zip(words, numbers) if number is None))
        self._learn([word for word in new if word[0] in " \n"])
        stops = [word for word in new if word[0] not in " \n"]
        self.known.update(zip(stops, range(len(self.known), len(self.known) + len(stops))))
        self.pieces = together(self.pieces, pieces(self._encoded(stops)))
        return [self.known[word] if number is None else number for word, number in zip(words, numbers)]

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that can be split, and how many each has."""
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        coded, first = lists.flatten().dictionary_encode(), lists.offsets.to_numpy()[:-1].astype(np.int64)
        words = [word if word[:1] == "\n" else " " + word for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        # Stops after a letter are split from it, so a word with stops is two pieces.
        stems = {i: len(stem) for i, word in enumerate(words) if word[-1] in STOPS and (stem := word.rstrip(STOPS))[-1:].isalpha()}
        both = np.full((len(words), 2), -1)
        both[list(stems), 1] = self._numbers([words[i][n:] for i, n in stems.items()])
        for i, n in stems.items():
            words[i] = words[i][:n]
        both[:, 0] = self._numbers(words)
        size = np.where(both >= 0, self.pieces[2][both], 0).sum(1)
        known = joined(*self.pieces, both[both >= 0]), np.cumsum(size) - size, size
        # A text's first word has no space before it.
        ids, start, size = together(known, pieces(self._encoded(lists.flatten().take(pa.array(first)).to_pylist())))
        chosen = coded.indices.to_numpy().astype(np.int64)
        chosen[first] = len(words) + np.arange(len(first))
        return joined(ids, start, size, chosen), np.add.reduceat(size[chosen], first)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.pieces = {}, pieces([])
        whole = pc.match_substring_regex(texts, UNSPLIT).to_numpy(zero_copy_only=False)
        found = pieces(self._encoded(texts.filter(pa.array(whole)).to_pylist()))
        if not whole.all():
            ids, size = self._split(texts.filter(pa.array(~whole)))
            found = together(found, (ids, np.cumsum(size) - size, size))
        order = np.argsort(np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole)]))
        return joined(*found, order), found[2][order]


@lru_cache(1)
def _tokenizer(path: str) -> ByteTokenizer:
    """One for each Python worker, which keeps the words it knows from task to task."""
    return ByteTokenizer(path)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode ``documents`` and write their ids to ``path``, which must not exist yet.

    ``tokenizer_path`` is the tokenizer's file, present on every machine.  Each document's ids are
    followed by ``END_OF_TEXT``, so a null or empty text still has one.  Rows with equal ids are written as
    often as they occur, in order of their texts; a null id comes first.  Other columns aren't read.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = _tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for portion in portions(batch.column("text")):
                rows = batch.slice(portion.start, portion.stop - portion.start)
                ids, sizes = encode(rows.column("text"))
                ids, sizes = np.insert(ids, np.cumsum(sizes), END_OF_TEXT), sizes + 1
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.view(np.int32)))
                columns = [rows.column("doc_id"), pa.array(np.full(len(sizes), part, np.int32)), pa.array(before + ends - sizes), pa.array(sizes), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file_no", "tokens_before", "n_tokens", "token_ids"])
                before += int(ends[-1])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encoded, "doc_id long, file_no int, tokens_before long, n_tokens long, token_ids array<int>")
    rows.write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and ``token_ids``.

    Choose rows by ``doc_id`` and columns as usual; only the pages concerned are read.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    # One row for each file: their running total is small work for one task.
    starts = sizes.select("file_no", F.expr("sum(size) over (order by file_no) - size").alias("file_start"))
    placed = files.join(F.broadcast(starts), "file_no")
    return placed.select("doc_id", (F.col("file_start") + F.col("tokens_before")).alias("start"), "n_tokens", "token_ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """The columns of ``read_token_files`` with ``ids_crc32``, over ids as little-endian 32-bit numbers, in place of the ids."""
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids, cuts = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")
