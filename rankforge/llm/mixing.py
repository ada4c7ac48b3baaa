"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document's virtual
finish time is the number of words that its source has served by then, divided
by the source's target. Sorted by that time, all sources progress evenly, each
in proportion to its target, and all reach their targets at time 1, which is
where the total budget ends. Small sources run through up to MAX_EPOCHS times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.functions.storage import stored
from rankforge.llm.tables import BLANK_RUN, read_table, running_total

MAX_EPOCHS = 3
SHUFFLE_BUCKETS = 4096
WORD = BLANK_RUN.replace("[", "[^", 1)


def cycle_weights(sources: DataFrame) -> DataFrame:
    """Adds weight 1, 2, 3, 1, 2, 3 ... to sources by name, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))


def set_targets(sources: DataFrame) -> DataFrame:
    """Adds target to one row per source (source_size, weight).

    All sizes together are shared by weight. No target exceeds MAX_EPOCHS times
    its source; what such a source leaves is shared among the others. Ordered by
    how soon a source is full, the words per unit of weight are found at once:
    before each source, take away what the fuller ones get and divide the rest.
    The largest of these quotients is the one at which the remainder fits.
    """
    most = MAX_EPOCHS * F.col("source_size")
    whole = Window.partitionBy()
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - F.coalesce(full, F.lit(0))) / open_weight
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(whole))
        .withColumn("target", F.least(most.cast("double"), F.col("_level") * F.col("weight")))
        .drop("_level")
    )


def schedule(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per document with ``finish``: the finish time of each copy that
    the mix takes, none for a document it leaves out.

    docs has doc_id, source, text and the carried columns, which stay. Sizes are words; a NULL text has none and
    is never taken. Only whole documents are taken: the one that the end of the
    budget cuts is taken if at least half of it lies before the end. The order
    is a hash of doc_id, so reruns agree.
    """
    sized = stored(
        docs.select(
            "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            *carried,
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = cycle_weights(totals).withColumn("source_no", F.monotonically_increasing_id())
    targets = stored(set_targets(numbered)).alias("t")
    key = F.xxhash64("doc_id", "size")
    queued = (
        sized.alias("d")
        .join(targets, F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "t.source_no", "t.source_size", "t.target", key.alias("key"))
        .withColumn("bucket", F.shiftright("key", 52) + SHUFFLE_BUCKETS // 2)
    )
    served = running_total(
        queued, "served", "size", ["source_no"], "bucket", [F.col("key"), F.col("doc_id")]
    )
    times = F.transform(
        F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1)),
        lambda epoch: F.struct(
            (F.try_divide(epoch * F.col("source_size") + F.col("served"), F.col("target"))).alias("finish"),
            (epoch * F.col("source_size") + F.col("served") - F.col("size") / 2 <= F.col("target")).alias("taken"),
        ),
    )
    taken = F.filter(times, lambda t: t["taken"] & (F.col("size") > 0))
    return served.select(
        "doc_id", "source", "size", "source_size", "target",
        F.transform(taken, lambda t: t["finish"]).alias("finish"), *carried,
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus with the columns of docs, sorted by finish time. A
    document taken several times appears as often."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    return (
        schedule(rows, ["row"])
        .select("doc_id", "row", F.explode("finish").alias("finish"))
        .orderBy("finish", "doc_id")
        .select("row.*")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return schedule(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("finish")).alias("taken"),
    )
