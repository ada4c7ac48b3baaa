"""Per-match scoring jobs over a store folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import scoring
from rankforge.operators.quality import clean_results
from rankforge.plans.core import MatchPipeline
from rankforge.sources.tables import MatchStore


def enrich_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean result joined to its match and registered player."""
    s = MatchStore(spark, folder)
    return scoring.enrich_results(clean_results(s.results), s.matches, s.players, line_ups=s.results)


def flag_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched result marked as a win (1) or a loss (0)."""
    return enrich_results(spark, folder).transform(scoring.flag_winners).select(
        "match_id", "player_id", "is_radiant", "radiant_won", "is_winner"
    )


# What team_net_worth returns, stated as SQL over the player_results table.
TEAM_NET_WORTH_SQL = """
SELECT match_id, is_radiant, SUM(net_worth) AS team_net_worth, COUNT(*) AS n_rows
FROM (SELECT DISTINCT * FROM player_results) AS clean
GROUP BY match_id, is_radiant
"""


def team_net_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Total net worth of each side of each match."""
    return scoring.team_net_worth(clean_results(MatchStore(spark, folder).results))


def net_worth_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's share of the side's net worth."""
    return MatchPipeline(spark, folder).scored.select(
        "match_id", "player_id", "is_radiant", "net_worth", "team_net_worth", "nw_share"
    )


def score_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's positive impact from kills, assists, role and deaths."""
    return MatchPipeline(spark, folder).scored.select(
        "match_id", "player_id", "is_radiant", "contribution", "impact"
    )


def score_negative_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How much each player hurt the side."""
    return MatchPipeline(spark, folder).scored.select(
        "match_id", "player_id", "is_radiant", "negative_impact"
    )


def impact_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Who carried and who ruined each match."""
    return MatchPipeline(spark, folder).scored.select(
        "match_id", "player_id", "is_radiant", "is_winner", "impact", "negative_impact",
        "carried", "ruined",
    )


def match_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly Radiant dominated each match."""
    return scoring.match_dominance(MatchStore(spark, folder).matches)


def rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched result with its side's and its match's line-up."""
    return enrich_results(spark, folder).transform(scoring.rosters).select(
        "match_id", "player_id", "is_radiant", "teammates", "match_players"
    )


def opponents(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's opponents in a match."""
    return (
        enrich_results(spark, folder)
        .transform(scoring.rosters)
        .transform(scoring.opponents)
        .select("match_id", "player_id", "is_radiant", "opponents")
    )


def position_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How much each role carries wins and ruins losses, over valid games."""
    rows = MatchPipeline(spark, folder).rated_rows
    return (
        rows.where(F.col("pos").between(1, 5))
        .groupBy("pos")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("impact").alias("mean_impact"),
            F.avg(F.when(F.col("is_winner") == 1, F.col("carried"))).alias("mean_carried"),
            F.avg(F.when(F.col("is_winner") == 0, F.col("ruined"))).alias("mean_ruined"),
        )
    )
