"""Shared building blocks of the jobs: one store folder, its validated games,
their scores and the materialized rating history.

A job builds one ``MatchPipeline`` and reads the stages it needs; each stage
is defined once and reused. The replayed games are written to the shared folder with
the players' stats beside their ratings, so that reports reading them several times
never validate or replay games twice, nor join the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.storage import stored
from rankforge.operators import quality, rating, records, reports, scoring, streaks
from rankforge.operators.rating import DEFAULT_PARAMS, HISTORY_COLUMNS, REPLAY_COLUMNS, RatingParams
from rankforge.operators.streaks import Follow
from rankforge.sources.tables import MatchStore


STAT_COLUMNS = ["kill", "death", "assist", "net_worth"]


class MatchPipeline:
    """Stages of the rating and report jobs over one store folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        params: RatingParams = DEFAULT_PARAMS,
        store: MatchStore | None = None,
    ):
        """Stages over the tables of folder, or over store when given (any
        object with matches, results and players frames)."""
        self.spark = spark
        self.store = store if store is not None else MatchStore(spark, folder)
        self.params = params

    @cached_property
    def clean(self) -> DataFrame:
        return quality.clean_results(self.store.results)

    @cached_property
    def names(self) -> DataFrame:
        """player_id and name of the registered players."""
        return self.store.players.select(F.col("user_id").alias("player_id"), "name")

    @cached_property
    def validation(self) -> DataFrame:
        return quality.validate_games(self.store.matches, self.store.results, self.store.players)

    @cached_property
    def valid_ids(self) -> DataFrame:
        return self.validation.where("is_valid").select("match_id")

    @cached_property
    def valid_clean(self) -> DataFrame:
        """Clean result rows of valid games."""
        return self.clean.join(self.valid_ids, "match_id", "left_semi")

    @cached_property
    def scored(self) -> DataFrame:
        """Every enriched clean result with outcome, shares and impacts."""
        return scoring.scored_results(self.clean, self.store.matches, self.store.players)

    @cached_property
    def scored_games(self) -> DataFrame:
        """Valid games with their scored players, one row per game."""
        return scoring.scored_games(self.store.results, self.store.matches, self.store.players)

    @cached_property
    def scored_valid(self) -> DataFrame:
        """The players' rows of scored_games, without names."""
        rows = self.scored_games.select("league_id", "match_id", "finished_at", "pr_skew", F.inline("players"))
        return rows.select(*REPLAY_COLUMNS, "impact", *STAT_COLUMNS)

    @cached_property
    def rated_rows(self) -> DataFrame:
        """scored_valid, written once for jobs that read it several times."""
        return stored(self.scored_valid)

    @cached_property
    def replay(self) -> DataFrame:
        """The rating replay with the players' stats beside it. It is worked out
        anew wherever it is read: read it once, or played."""
        return self.replay_with(keep=STAT_COLUMNS)

    @cached_property
    def played(self) -> DataFrame:
        """replay, written once."""
        return stored(self.replay)

    @cached_property
    def history(self) -> DataFrame:
        return self.played.select(*HISTORY_COLUMNS)

    @cached_property
    def ratings(self) -> DataFrame:
        return rating.current_ratings(self.history)

    @cached_property
    def latest_ratings(self) -> DataFrame:
        """ratings for jobs that read nothing else of the history, which then is not
        written. It is worked out anew wherever it is read."""
        return rating.current_ratings(self.replay_with())

    @cached_property
    def labelled(self) -> DataFrame:
        return streaks.label_streaks(stored(self.replay.select(*streaks.PLAYER, *streaks.ORDER, "is_winner")))

    @cached_property
    def runs(self) -> DataFrame:
        return streaks.streak_runs(self.labelled)

    @cached_property
    def league_names(self) -> DataFrame:
        """names of the players seen in each league."""
        return self.store.results.select("league_id", "player_id").distinct().join(self.names, "player_id")

    def replay_with(self, follow: Follow | None = None, keep: Sequence[str] = (), names: bool = False) -> DataFrame:
        """A replay that also adds what follow works out, the values keep of each player
        and, if asked for, names."""
        return rating.replay_games(
            self.scored_games, self.params, keep=keep, names=self.league_names if names else None, follow=follow
        )

    @cached_property
    def facts(self) -> DataFrame:
        return records.performance_facts(self.replay_with(streaks.follow_runs(), STAT_COLUMNS, names=True))

    def season(self, year: int) -> DataFrame:
        """Performance facts of one calendar year; ratings and streaks are
        computed over all time first."""
        return records.filter_season(self.facts, year)

    @cached_property
    def games(self) -> DataFrame:
        """One row per rated game."""
        return reports.game_level(self.history)

    @cached_property
    def valid_matches(self) -> DataFrame:
        return quality.valid_matches(self.store.matches, self.validation)
