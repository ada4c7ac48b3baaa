"""A player's season in one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.operators import matchups, streaks
from rankforge.operators.streaks import PLAYER


def _most_often(counts: DataFrame, name: str) -> DataFrame:
    """Per player the candidate with the highest count above 0, ties to the lowest
    id. counts: league_id, player_id, candidate, times."""
    best = F.max(F.struct("times", (-F.col("candidate")).alias("negated")))
    found = counts.where(F.col("times") > 0).groupBy(*PLAYER).agg(best.alias("best"))
    return found.select(*PLAYER, (-F.col("best.negated")).alias(name))


def _both_ways(pairs: DataFrame, times_a: Column, times_b: Column) -> DataFrame:
    """Each pair seen by both its players, with the count that matters to each."""
    def seen(player: str, other: str, times: Column) -> Column:
        return F.struct(F.col(player).alias("player_id"), F.col(other).alias("candidate"), times.alias("times"))

    views = F.array(seen("player_a", "player_b", times_a), seen("player_b", "player_a", times_b))
    return pairs.select("league_id", F.inline(views))


def season_recap(season: DataFrame, picks: DataFrame) -> DataFrame:
    """Every player's games, wins, rating change, best game, longest winning run,
    favourite hero, best partner (most wins together) and toughest rival (most games
    lost to), per league.

    season: the rating history of the season. picks: match_id, player_id, hero_id of
    known heroes. Ties go to the lowest id, of best games to the latest; what no game
    counts for is NULL."""
    best = F.struct(F.round("delta", 6), "finished_at", "match_id")
    totals = season.groupBy(*PLAYER).agg(
        F.count(F.lit(1)).alias("games"), F.sum("is_winner").cast("long").alias("wins"),
        F.sum("delta").alias("rating_change"), F.max_by("match_id", best).alias("best_match_id"),
    )
    runs = streaks.streak_runs(streaks.label_streaks(season)).groupBy(*PLAYER).agg(
        F.max(F.when(F.col("is_winner") == 1, F.col("length")).otherwise(0)).alias("win_run")
    )
    heroes = season.select(*PLAYER, "match_id").join(picks, ["match_id", "player_id"]).groupBy(
        *PLAYER, F.col("hero_id").alias("candidate")
    ).agg(F.count(F.lit(1)).alias("times"))
    sides = season.select(*PLAYER, "match_id", "is_radiant", F.col("is_winner").alias("side_won"))
    partners = _both_ways(matchups.teammate_synergy(sides), F.col("wins"), F.col("wins"))
    rivals = _both_ways(matchups.head_to_head(sides), F.col("b_wins"), F.col("a_wins"))
    favourites = [
        _most_often(heroes, "hero_id"), _most_often(partners, "partner_id"), _most_often(rivals, "rival_id"),
    ]
    return reduce(lambda table, found: table.join(found, PLAYER, "left"), [runs, *favourites], totals)
