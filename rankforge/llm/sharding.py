"""Spread records over weighted shards by rendezvous hashing.

Every shard bids for every record with a hash of the record's key and its own
number, and the highest bid wins. The placement needs no stored table, follows
the shards' weights, and when a shard is added only the records that it wins
move. Everything is a built-in Spark function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.numbering import number_rows
from rankforge.llm.tables import read_table

SHARDS = 40
SLOT_BUCKETS = 256
ROW_BYTES = 16


def _bid(key: Column, shard: Column, weight: Column) -> Column:
    """log(u) / weight for u uniform in (0, 1): the largest of such bids falls
    to each shard as often as its share of the weights."""
    bits = F.shiftrightunsigned(F.xxhash64(key, shard), 11)
    return F.try_divide(F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 53))), weight)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins key. A NULL key is a key like any other. A
    shard of weight 0 takes nothing, which drains it."""
    bids = F.transform(
        F.array(*(F.lit(float(w)) for w in weights)),
        lambda w, i: F.struct(_bid(key, i, w).alias("bid"), i.alias("shard")),
    )
    return F.array_max(bids)["shard"]


def place(rows: DataFrame, key: str, weights: Sequence[float], ties: Sequence[str] = ()) -> DataFrame:
    """Adds shard and slot, the record's place in its shard, gapless from 0.

    Slots are numbered in hash buckets of the key, so a shard is never numbered
    by one task. Rows with equal keys are ordered by ties.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(SLOT_BUCKETS)).cast("int")
    placed = rows.withColumns({"shard": shard_of(F.col(key), weights), "_bucket": bucket})
    return number_rows(
        placed, "slot", ["shard"], [F.col("_bucket")], ["_bucket"],
        [F.col(c) for c in (key, *ties)], start=0,
    ).drop("_bucket")


def write_shards(rows: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write rows below path with one folder per shard."""
    rows.withColumn("shard", shard_of(F.col(key), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, and its shard if there were one more."""
    data = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(data) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(data.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return place(docs, "doc_id", [1.0] * SHARDS, ["size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
        "grown_shard",
    )
