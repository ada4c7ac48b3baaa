"""Report jobs over the rating history of a store folder: each takes
(spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.columns import outcome_flag
from rankforge.operators import matchups, reports, scoring
from rankforge.plans.core import STAT_COLUMNS, MatchPipeline
from rankforge.sources.tables import write_report


def match_report(spark: SparkSession, folder: str) -> DataFrame:
    """The readable rating history of every rated player and game."""
    return reports.match_report(MatchPipeline(spark, folder).replay_with(keep=STAT_COLUMNS, names=True))


def write_match_report(spark: SparkSession, folder: str, out: str) -> None:
    """Whole report job: the match report as tab-separated files with a
    header row, overwriting the folder."""
    write_report(match_report(spark, folder), out)


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per rated game: score, side net worth, skews and pool."""
    p = MatchPipeline(spark, folder)
    worth = scoring.team_net_worth(p.valid_clean)
    return reports.match_summary(p.valid_matches, worth, p.games)


def upset_matches(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k biggest upsets by pre-game strength ratio."""
    return reports.upset_matches(MatchPipeline(spark, folder).games, k)


def th_skew_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How often the side favoured by ratings won, by how strongly."""
    return reports.th_skew_calibration(MatchPipeline(spark, folder).games)


def rating_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Rating at the start and end of every month a player played."""
    return reports.rating_trajectory(MatchPipeline(spark, folder).history)


def player_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins and rating change per league, player and year."""
    return reports.player_season_summary(MatchPipeline(spark, folder).history)


def league_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per league: rated players, valid games and the rating spread."""
    p = MatchPipeline(spark, folder)
    return reports.league_rating_summary(p.ratings, p.valid_matches)


def rating_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate rating percentiles per league."""
    return reports.rating_percentiles_approx(MatchPipeline(spark, folder).ratings)


def active_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Valid games and approximate distinct players per league and month."""
    p = MatchPipeline(spark, folder)
    return reports.active_players_approx(p.valid_clean.select("match_id", "player_id"), p.valid_matches)


def _rows_with_side_won(p: MatchPipeline) -> DataFrame:
    outcome = p.valid_matches.select("match_id", "radiant_won")
    rows = p.valid_clean.join(outcome, "match_id")
    return rows.withColumn("side_won", outcome_flag(F.col("is_radiant"), F.col("radiant_won")))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Games and wins of every pair of opponents per league."""
    return matchups.head_to_head(_rows_with_side_won(MatchPipeline(spark, folder)))


def teammate_synergy(spark: SparkSession, folder: str) -> DataFrame:
    """Games and win rate of every pair of teammates per league."""
    return matchups.teammate_synergy(_rows_with_side_won(MatchPipeline(spark, folder)))


def hero_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Picks, wins and win rate of every hero over valid games."""
    p = MatchPipeline(spark, folder)
    n_games = p.valid_matches.agg(F.count(F.lit(1)).alias("games"))
    return reports.hero_usage(_rows_with_side_won(p), p.store.heroes, n_games)


def side_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one side has an advantage: Radiant and Dire per league and measure."""
    p = MatchPipeline(spark, folder)
    return reports.side_comparison(p.played, p.valid_matches, p.games).select(
        "league_id", "row_no", "measure", "radiant", "dire"
    )
