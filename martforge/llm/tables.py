"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.config import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder, through Spark's own reader."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` as checkpointed rows in the shared checkpoint folder.

    Later steps read them instead of recomputing, and their partitions and row
    order stay as they are, also after an executor is lost. Spark removes the
    files when nothing refers to them any more (see ``build_session``).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_rest(documents: DataFrame) -> DataFrame:
    """doc_id, text and ``rest``, a struct of all other columns, whose names then can't clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct(F.lit(0), *others).alias("rest"))


def without_rest(found: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own ``columns`` again, in their order."""
    fields = iter(found.schema["rest"].dataType.names[1:])
    return found.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(next(fields)).alias(c)
                          for c in columns])
