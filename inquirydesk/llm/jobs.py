"""The corpus operators as jobs over a folder of tables (``documents``, ``pages``, ``labels``, ``benchmark``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .boilerplate_lines import remove_boilerplate_lines
from .decontamination import contaminated
from .license_notices import license_notices
from .main_text import extract_main_text
from .near_duplicates import near_duplicate_classes
from .packing import pack
from .phrases import collocations
from .quality import fitted
from .repeated_text import without_repeats
from .token_files import read_token_files, with_checksums, write_token_files
from .web_archive import capture_history, read_archives, write_archives

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Documents are long: ten thousand rows at once would take much of a task's memory beside the words a tokenizer knows.
BATCH_BYTES = 8 << 20
#: Date of captures that carry none of their own.
CAPTURED_AT = "2024-01-01 00:00:00"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How fit each document is for training, learned from the labelled ones."""
    documents = table(spark, folder, "documents")
    return fitted(documents, table(spark, folder, "labels")).scores(documents)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the lines that many sites share."""
    return remove_boilerplate_lines(table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back, and list the captures by URL."""
    archives = new_run_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives, F.lit(CAPTURED_AT).cast("timestamp"))
    history = capture_history(read_archives(spark, archives))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "captured_at", "archive")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(table(spark, folder, "documents"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated text, and a digest of the rest."""
    return without_repeats(table(spark, folder, "documents")).drop("kept")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the training windows."""
    return pack(table(spark, folder, "documents"), tokenizer_path())


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, folder, "documents"))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and list each document's place and checksum."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    path = new_run_dir(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_path(name=BYTE_TOKENIZER))
    return with_checksums(read_token_files(spark, path))
