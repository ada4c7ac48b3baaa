"""Data-quality jobs over a store folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankforge.operators import quality
from rankforge.sources.tables import MatchStore


def validate_games(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded match with the rules a rated game must meet that it breaks."""
    s = MatchStore(spark, folder)
    return quality.validate_games(s.matches, s.results, s.players)


def dedupe_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every match mapped to the lowest match_id of the same game."""
    s = MatchStore(spark, folder)
    return quality.dedupe_matches(s.matches, s.results)


def orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per match_id that has result rows but no matches row: what those rows hold."""
    s = MatchStore(spark, folder)
    return quality.orphan_results(s.results, s.matches)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Games loaded after a later game of their league, forcing a replay."""
    return quality.late_arrivals(MatchStore(spark, folder).matches)


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Registered nicknames that differ only in letter case."""
    return quality.name_collisions(MatchStore(spark, folder).players)


def write_quality_tables(spark: SparkSession, folder: str, out: str) -> None:
    """Quarantine job: invalid games with their issues, orphan result rows and
    the de-duplicated matches and results, each written as Parquet."""
    s = MatchStore(spark, folder)
    validation = quality.validate_games(s.matches, s.results, s.players)
    quality.invalid_games(validation).write.mode("overwrite").parquet(f"{out}/invalid_games")
    quality.orphan_rows(s.results, s.matches).write.mode("overwrite").parquet(f"{out}/orphan_results")
    mapping = quality.dedupe_matches(s.matches, s.results)
    matches, results = quality.drop_duplicate_games(s.matches, s.results, mapping)
    matches.write.mode("overwrite").parquet(f"{out}/matches")
    results.write.mode("overwrite").parquet(f"{out}/player_results")
