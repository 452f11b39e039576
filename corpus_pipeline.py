"""Turning raw documents into packed training sequences, stage by stage.

Every stage takes (spark, documents, data folder) and returns a table; all but
the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visionframe.llm.decontamination import remove_leaks
from visionframe.llm.quality_rules import judge_quality
from visionframe.llm.rows import table
from visionframe.llm.sequence_packing import pack_documents
from visionframe.llm.simhash_dedup import drop_near_duplicates
from visionframe.llm.suffix_dedup import drop_repeated_passages
from visionframe.session import fresh_work_dir


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs).where("kept").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return drop_repeated_passages(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return remove_leaks(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, each piece with its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_prose),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
