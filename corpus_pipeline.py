"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last one returns the packed pieces. Between
stages the documents are stored, so a stage reads what was decided and nothing is
computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.llm import decontamination, near_duplicates, packing, personal_data, quality
from cellwatch.llm.jobs import tokenizer_folder
from cellwatch.llm.storage import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source."""
    return quality.keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.remove_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_folder())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
