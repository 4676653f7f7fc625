"""From raw documents to training windows: the stages of corpus preparation in order.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before it kept; ``run``
writes every stage's result, so a lost machine costs at most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inquirydesk.llm.boilerplate_lines import remove_boilerplate_lines
from inquirydesk.llm.decontamination import without_benchmark
from inquirydesk.llm.jobs import table, tokenizer_path
from inquirydesk.llm.near_duplicates import one_of_each
from inquirydesk.llm.packing import pack
from inquirydesk.llm.quality import without_unfit
from inquirydesk.session import new_run_dir


def keep_fit(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return without_unfit(docs, table(spark, folder, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sites share, but for their first occurrence."""
    return remove_boilerplate_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training windows."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_fit),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
