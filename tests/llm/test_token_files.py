"""Token files against plain encoding, and what a partial read touches."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from inquirydesk.llm import token_files

COLUMNS = "doc_id long, text string, n_tokens long, start string"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts(n: int) -> list[str]:
    """Made up: words, stops and white space of all sorts in random order."""
    r = random.Random(5)
    pieces = ["word", "Été", "don't", "東京", "x2", "2²", "…", "'s", "a", ".", ",", "?!", "́", "<|endoftext|>", "\x1c", "　", "\xa0", "\t", "\r\n"]
    blanks = [" "] * 12 + ["\n"] * 4 + ["\n\n", "  ", " \n", "\n\n\n", ""]
    return ["".join(r.choice(pieces[: r.choice([5, 12, 19])]) + r.choice(blanks) for _ in range(r.randint(0, 30))) for _ in range(n)]


def test_words_encode_as_whole_texts_do(tokenizer_path):
    texts = made_up_texts(5000) + ["", " ", "\n", "\n\n", " a", "a ", "\na", "a\n\nb", "a\n \nb", "a\t b", "a.\n"]
    plain = Tokenizer.from_file(tokenizer_path).encode_batch_fast(texts, add_special_tokens=False)
    encode = token_files.ByteTokenizer(tokenizer_path)
    for at in range(0, len(texts), 700):
        ids, sizes = encode(pa.array(texts[at : at + 700]))
        for text, found, whole in zip(texts[at:], np.split(ids, np.cumsum(sizes)), plain[at : at + 700]):
            assert found.tolist() == whole.ids, repr(text)


def test_round_trip(spark, tmp_path, tokenizer_path):
    texts = made_up_texts(300) + [None, "", "long " * 50_000]
    rows = [(7 * i % 303, t, 1, "x") for i, t in enumerate(texts)] + [(5, "again", 1, "x"), (None, "no id", 1, "x")]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, COLUMNS).repartition(5), path, tokenizer_path)
    tokens = token_files.read_token_files(spark, path)
    found = {(r.start): r for r in token_files.with_checksums(tokens).collect()}
    encode, start = Tokenizer.from_file(tokenizer_path).encode, 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found.pop(start)) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found
    chosen = tokens.where("doc_id = 3").select("doc_id", "n_tokens")
    plan = chosen._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,3)" in plan and "token_ids" not in plan.split("Physical Plan")[1]


def test_files_have_indexes_and_encodings(spark, tmp_path, tokenizer_path):
    path = tmp_path / "tokens"
    rows = [(i, "some words " * 40, 1, "x") for i in range(5000)]
    token_files.write_token_files(spark.createDataFrame(rows, COLUMNS).coalesce(1), str(path), tokenizer_path)
    group = pq.ParquetFile(next(path.glob("*.parquet"))).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert all(c.has_offset_index and c.has_column_index for name, c in columns.items() if "." not in name)
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings


def test_no_documents(spark, tmp_path, tokenizer_path):
    token_files.write_token_files(spark.createDataFrame([], COLUMNS), str(tmp_path / "none"), tokenizer_path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
