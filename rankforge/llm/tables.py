"""Helpers shared by the corpus operators: tables, words and running sums."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.functions.storage import checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path below the session's shared checkpoint folder that nothing uses yet."""
    return f"{checkpoint_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII blanks. NULL has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANK_RUN)
    )


def running_total(
    df: DataFrame, name: str, value: str, groups: Sequence[str], bucket: str, order: Sequence[Column]
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` up to and including each row of its group.

    Rows are ordered by ``bucket`` and then ``order``. Only one bucket at a time
    meets in a task, so a group of any size spreads over the cluster; buckets
    are linked by a table of one sum each. Neither groups nor bucket may be NULL.
    """
    keys = [*groups, bucket]
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    within = (
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(starts, keys)
        .withColumn(name, F.col("_start") + F.sum(value).over(within))
        .drop("_start")
    )
