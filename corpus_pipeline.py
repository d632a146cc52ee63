"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then repeated lines, then all but one document of each
group of near duplicates, then documents that hold benchmark passages. What is
left is packed into sequences. Every stage is written to the session's shared
checkpoint folder and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.config import new_work_dir
from martforge.llm.decontamination import without_contaminated
from martforge.llm.line_dedup import without_repeated_lines
from martforge.llm.near_duplicates import first_of_each_class
from martforge.llm.packing import pack_documents
from martforge.llm.tables import read_table
from martforge.llm.toxicity import THRESHOLD, learned_from, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    grammar = learned_from(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(grammar) < THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; ``n_chars`` follows the text."""
    left = without_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return first_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
