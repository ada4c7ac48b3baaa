"""Pairs of players who met in valid games: as opponents and as teammates.

A valid game has exactly five players a side, so the pairs of one game are
bounded (25 opponent pairs, 2 x 10 teammate pairs). They come from a
self-join on match_id of rows already partitioned by match_id, so the join
itself needs no shuffle; only the per-pair totals are shuffled, after a
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = ["match_id", "league_id", "player_id", "is_radiant", "side_won"]
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = rows.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    return a, b


def head_to_head(rows: DataFrame) -> DataFrame:
    """Per league and pair of opponents (player_a < player_b): games against
    each other and the wins of each.

    rows: clean rows of valid games with league_id, match_id, player_id,
    is_radiant and side_won (1 when the row's side won).
    """
    a, b = _sides(rows)
    met = a.join(
        b,
        (F.col("a_match_id") == F.col("b_match_id"))
        & (F.col("a_is_radiant") != F.col("b_is_radiant"))
        & (F.col("a_player_id") < F.col("b_player_id")),
    )
    return met.groupBy(
        F.col("a_league_id").alias("league_id"),
        F.col("a_player_id").alias("player_a"),
        F.col("b_player_id").alias("player_b"),
    ).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("a_side_won")).cast("long").alias("a_wins"),
        F.sum(F.col("b_side_won")).cast("long").alias("b_wins"),
    )


def teammate_synergy(rows: DataFrame) -> DataFrame:
    """Per league and pair of teammates (player_a < player_b): games together,
    wins and win rate."""
    a, b = _sides(rows)
    together = a.join(
        b,
        (F.col("a_match_id") == F.col("b_match_id"))
        & (F.col("a_is_radiant") == F.col("b_is_radiant"))
        & (F.col("a_player_id") < F.col("b_player_id")),
    )
    return together.groupBy(
        F.col("a_league_id").alias("league_id"),
        F.col("a_player_id").alias("player_a"),
        F.col("b_player_id").alias("player_b"),
    ).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("a_side_won")).cast("long").alias("wins"),
    ).withColumn("win_rate", F.col("wins") / F.col("games"))
