"""Clean a document corpus for language-model training, stage by stage.

Each stage reads the table that the one before it wrote, and its decisions take
effect: rejected documents and repeated lines are gone for the later stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import bpe, decontaminate, line_dedup, quality_rules, simhash
from orderloom.llm.staging import shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # The row number keeps the filter above the rules; pushed below, it would work them out again for each use.
    judged = quality_rules.judge_quality(docs).withColumn("_at", F.monotonically_increasing_id())
    return judged.where("kept and _at >= 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus; one left without any line goes."""
    found = line_dedup.dedupe_lines(docs)
    return found.where("n_removed = 0 or n_removed < n_lines").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most 3 bits apart."""
    return simhash.keep_one_per_group(docs, shingle=3, distance=3).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with its token ids."""
    return bpe.encode_documents(docs.select("doc_id", "text", "lang", "source"), bpe.default_tokenizer()).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
