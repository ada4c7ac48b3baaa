"""Team balancing of lobbies whose names and parties arrive as streams.

The lobbies and parties streams are merged into one stream of tagged rows.
Each micro-batch keeps its rows, then rebalances only the lobbies it touched,
from all of their rows so far, against the current ratings; their new picks
replace the old ones and a lobby that became unusable loses its picks and is
listed, with its reason, among the rejected lobbies.

State, in a folder of the shared checkpoint area, bucketed by lobby:

* ``rows`` - every arrived lobby and party row;
* ``picks`` and ``rejected`` - what each micro-batch found for the lobbies it touched.
  Those of a lobby's latest micro-batch hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.functions.storage import materialize
from rankforge.operators import balance
from rankforge.plans.balance import Balancing
from rankforge.streaming.state import BATCH, BUCKET, append_batch, bucket_of, kept_rows, run_to_end

ROW_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("lobby_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("party_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

PICKS_SCHEMA = T.StructType(
    [
        T.StructField("lobby_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("imbalance", T.DoubleType()),
        T.StructField(
            "radiant",
            T.ArrayType(T.StructType([T.StructField("rating_shown", T.LongType()), T.StructField("name", T.StringType())])),
        ),
        T.StructField(
            "dire",
            T.ArrayType(T.StructType([T.StructField("rating_shown", T.LongType()), T.StructField("name", T.StringType())])),
        ),
        T.StructField("unknown_names", T.ArrayType(T.StringType())),
    ]
)

REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("lobby_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("n_names", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("unknown_names", T.ArrayType(T.StringType())),
    ]
)


def tagged_rows(lobbies: DataFrame, parties: DataFrame) -> DataFrame:
    """One stream of lobby and party rows, tagged by source."""
    lob = lobbies.select(
        F.lit("lobby").alias("source"), "lobby_id", "league_id",
        F.lit(None).cast("long").alias("party_id"), "name",
    )
    par = parties.select(
        F.lit("party").alias("source"), "lobby_id", F.lit(None).cast("long").alias("league_id"),
        "party_id", "name",
    )
    return lob.unionByName(par)


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of("lobby_id", buckets=buckets))


class BalancingStream:
    """Keeps the picks of arriving lobbies current in state_dir.

    players and ratings (league_id, player_id, rating) are static frames.
    """

    def __init__(
        self,
        spark: SparkSession,
        players: DataFrame,
        ratings: DataFrame,
        state_dir: str,
        buckets: int = 64,
    ):
        self.spark = spark
        self.players = players
        self.ratings = ratings
        self.state_dir = state_dir.rstrip("/")
        self.buckets = buckets

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the batch's rows and rebalance the lobbies it touched."""
        fresh = materialize(_with_bucket(batch.select(*ROW_SCHEMA.fieldNames()), self.buckets))
        append_batch(fresh, self._path("rows"), batch_id)
        lobby_ids = materialize(fresh.select("lobby_id", BUCKET).distinct())
        touched = [r[0] for r in lobby_ids.select(BUCKET).distinct().collect()]
        if not touched:
            return
        rows = kept_rows(self.spark, self._path("rows"), ROW_SCHEMA, batch_id + 1, touched).join(
            lobby_ids.select("lobby_id"), "lobby_id", "left_semi"
        )
        job = Balancing(
            self.spark, None,
            lobbies=rows.where(F.col("source") == "lobby").select("lobby_id", "league_id", "name"),
            parties=rows.where(F.col("source") == "party").select("lobby_id", "party_id", "name"),
            players=self.players,
            ratings=self.ratings,
        )
        resolved = job.resolved()
        fair = balance.fair_splits(job.picks(resolved))
        rejected = resolved.where(F.col("status") != "ok")
        for name, found, schema in (("picks", fair, PICKS_SCHEMA), ("rejected", rejected, REJECTED_SCHEMA)):
            found = _with_bucket(found.select(*schema.fieldNames()), self.buckets)
            append_batch(found, self._path(name), batch_id)

    def _current(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows that each lobby's latest micro-batch found."""
        arrived = kept_rows(self.spark, self._path("rows"), ROW_SCHEMA)
        latest = arrived.groupBy("lobby_id").agg(F.max(BATCH).alias(BATCH))
        found = kept_rows(self.spark, self._path(name), schema)
        return found.join(latest, ["lobby_id", BATCH], "left_semi").select(*schema.fieldNames())

    def picks(self) -> DataFrame:
        """The current picks of every lobby."""
        return self._current("picks", PICKS_SCHEMA)

    def rejected(self) -> DataFrame:
        """The lobbies that cannot be balanced, with why."""
        return self._current("rejected", REJECTED_SCHEMA)

    def run(self, rows_stream: DataFrame, checkpoint_location: str) -> DataFrame:
        """Consume every available micro-batch of the tagged rows, then
        return the picks."""
        run_to_end(rows_stream, self.process_batch, checkpoint_location, "fair_splits_stream")
        return self.picks()
