"""Shards of near-equal bytes, with equal texts kept together.

Longest-processing-time scheduling: groups of equal texts, largest first, each
go to the shard with the fewest bytes so far, found through a heap. A corpus
has too many groups to schedule one by one on the Spark driver, so only groups
above a fixed fraction of all bytes are scheduled alone; the others travel in
bundles chosen by the hash of their text. Both kinds together are at most
twice ``bundles``, whatever the size of the corpus, and two shards differ by
little more than the largest unit placed.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.tables import pinned, read_table

# Added to each text's bytes for its length prefix in the shard file.
ROW_OVERHEAD = 8
SHARDS = 24
BUNDLES = 12_288
_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def longest_first(sizes: dict, shards: int) -> dict:
    """The shard of each unit: by falling size, always to the least-loaded shard (ties: lowest number)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_by_bytes(documents: DataFrame, shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the UTF-8 length plus ``ROW_OVERHEAD``; ``slot`` numbers the
    rows of a shard from 0 without gaps. Equal texts, however many, share a
    shard, so one text with more than a shard's share of the bytes leaves that
    shard larger than the rest. A null text counts as an empty one. Repeated
    rows each get a slot; an empty table gives an empty result; other columns
    are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = pinned(documents.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )).withColumn("row", F.monotonically_increasing_id())

    units = _units(rows, bundles)
    placed = longest_first(units, shards)
    spark = documents.sparkSession
    alone = spark.createDataFrame([(key, shard) for (kind, key), shard in placed.items() if kind == "text"],
                                  "text_key long, own_shard int")
    bundled = spark.createDataFrame([(key, shard) for (kind, key), shard in placed.items() if kind == "bundle"],
                                    "bundle long, bundle_shard int")
    # Both sides hold at most ``bundles`` rows of two numbers.
    sharded = (
        rows.withColumn("bundle", F.pmod("text_key", F.lit(bundles)))
        .join(F.broadcast(alone), "text_key", "left")
        .join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
        .withColumn("part", F.shiftright("row", _PARTITION_BITS))
        .select("doc_id", "size", "text_crc32", "shard", "part", "row")
    )
    # Slots: position among the shard's rows of one partition, after those of the partitions before it.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sharded.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "part").orderBy("row")
    return (
        sharded.withColumn("position", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                (F.col("offset") + F.col("position")).cast("long").alias("slot"),
                F.lit(None).cast("int").alias("grown_shard"))
    )


def _units(rows: DataFrame, bundles: int) -> dict:
    """Bytes of each unit to place: large groups by their text's key, the rest by bundle."""
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("bytes") * bundles > F.lit(total)
    found = (
        groups.select(F.when(large, "text").otherwise("bundle").alias("kind"),
                      F.when(large, F.col("text_key")).otherwise(F.pmod("text_key", F.lit(bundles))).alias("key"),
                      "bytes")
        .groupBy("kind", "key").agg(F.sum("bytes").alias("bytes"))
    )
    return {(r["kind"], r["key"]): r["bytes"] for r in found.collect()}


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_by_bytes(read_table(spark, folder, "documents"))
