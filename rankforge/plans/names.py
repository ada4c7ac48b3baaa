"""Jobs on player names over a store folder: each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankforge.operators import names
from rankforge.plans.ingest import parse_log
from rankforge.sources import match_log
from rankforge.sources.tables import MatchStore


def suggest_players(spark: SparkSession, folder: str) -> DataFrame:
    """For every unregistered name typed for a lobby or in a match log, the player
    of that league who was probably meant."""
    store = MatchStore(spark, folder)
    lines = match_log.log_player_lines(parse_log(store.match_log)).select("log_file", "name")
    logged = lines.join(match_log.file_leagues(store.match_log), "log_file")
    typed = store.lobbies.select("league_id", "name").unionByName(logged.select("league_id", "name"))
    return names.suggest_players(
        names.unknown_names(typed, store.players), names.league_players(store.results, store.players)
    )
