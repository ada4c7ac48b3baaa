"""Dense, repeatable row numbers without a single-partition window.

A global ``row_number`` over an ordering moves every row into one task. Here
the ordering is split into buckets (a prefix of the sort key with far fewer
distinct values than rows): rows are numbered within their bucket in
parallel, and each bucket's running offset comes from a small table holding
one count per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.storage import stored


def number_rows(
    df: DataFrame,
    name: str,
    group_cols: Sequence[str],
    bucket_orders: Sequence[Column],
    bucket_cols: Sequence[str],
    row_orders: Sequence[Column],
    start: Column | int = 1,
) -> DataFrame:
    """Adds column ``name``: 1-based position (plus ``start - 1``) of each row
    within its group when sorted by ``bucket_orders`` then ``row_orders``.

    bucket_cols are the columns the bucket sort keys are computed from; every
    row of one bucket must sort before every row of a later bucket (the
    bucket key is a prefix of the full ordering). start may be a column of
    df (a per-group base, for example max(id) + 1).
    """
    group_cols = list(group_cols)
    keys = group_cols + list(bucket_cols)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_n"))
    running = Window.partitionBy(*group_cols).orderBy(*bucket_orders).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "_bucket_offset", F.coalesce(F.sum("_bucket_n").over(running), F.lit(0))
    ).drop("_bucket_n")
    within = Window.partitionBy(*keys).orderBy(*row_orders)
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        df.join(offsets, keys)
        .withColumn(name, (F.col("_bucket_offset") + F.row_number().over(within) + base - 1))
        .drop("_bucket_offset")
    )


def number_sorted(
    df: DataFrame, name: str, orders: Sequence[Column], start: Column | int = 1
) -> DataFrame:
    """Adds column ``name``: the position, from ``start``, of each row in the
    whole table sorted by ``orders``, which must tell all rows apart.

    Spark range-partitions the rows, so tasks get equal shares whatever the
    keys are, and the result is written once before the shares are counted.
    """
    shares = stored(df.repartitionByRange(*orders).withColumn("_share", F.spark_partition_id()))
    counts = shares.groupBy("_share").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_share", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_share").orderBy(*orders))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        shares.join(offsets, "_share")
        .withColumn(name, (F.col("_offset") + within + base - 1).cast("long"))
        .drop("_share", "_offset")
    )
