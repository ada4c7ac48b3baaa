"""Rating jobs over a store folder: each takes (spark, folder)."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.storage import checkpoint_dir, materialize, stored
from rankforge.operators import quality, rating, scoring, skills
from rankforge.operators.rating import HISTORY_COLUMNS, PUBLISHED_PARAMS, REPLAY_COLUMNS, RatingParams
from rankforge.plans.core import MatchPipeline
from rankforge.sources.tables import MatchStore


def rating_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the replay needs per valid game and player that does not
    depend on ratings, line-ups included."""
    p = MatchPipeline(spark, folder)
    rows = scoring.with_names(p.scored_valid, p.store.players, p.store.results)
    with_rosters = rows.transform(scoring.rosters).transform(scoring.opponents)
    return with_rosters.select(
        "league_id", "match_id", "finished_at", "player_id", "name", "is_radiant", "pos",
        "is_winner", "carried", "ruined", "pr_skew", "teammates", "opponents",
    )


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every league's valid games replayed in time order into ratings. They are worked
    out where the result is read, not written first."""
    return MatchPipeline(spark, folder).replay_with()


def rating_history_published_formula(spark: SparkSession, folder: str) -> DataFrame:
    """The replay with the documented formula: exponent 0.3 and no cap."""
    return MatchPipeline(spark, folder, PUBLISHED_PARAMS).replay_with()


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's rating after their latest rated game, per league."""
    return MatchPipeline(spark, folder).latest_ratings


def order_free_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Skills estimated from all valid games of a league at once, on the scale of the
    rating and beside it, to show how much the rating owes to the order of games."""
    p = MatchPipeline(spark, folder)
    found = skills.order_free_skills(p.played)
    return found.join(p.ratings.select("league_id", "player_id", "rating"), ["league_id", "player_id"]).select(
        "league_id", "player_id", (F.lit(p.params.start) + 100 * F.col("skill")).alias("skill_rating"),
        "rating", "games",
    )


def _lineups_with_today(p: MatchPipeline) -> DataFrame:
    lineups = p.played.select("league_id", "match_id", "player_id", "is_radiant", "pos")
    return rating.team_strength(lineups, p.ratings, p.params)


def team_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid game's two line-ups scored against today's ratings."""
    return _lineups_with_today(MatchPipeline(spark, folder))


def _pools(p: MatchPipeline) -> DataFrame:
    strength = _lineups_with_today(p)
    dominance = p.played.select("match_id", "pr_skew").dropDuplicates(["match_id"])
    return strength.join(dominance, "match_id").withColumn(
        "pool", rating.pool_column(F.col("th_skew"), F.col("pr_skew"), p.params)
    )


def rating_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Points at stake per valid game if it were scored with today's ratings."""
    return _pools(MatchPipeline(spark, folder)).select(
        "match_id", "league_id", "th_skew", "pr_skew", "pool"
    )


def rating_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's change per valid game if scored with today's ratings."""
    p = MatchPipeline(spark, folder)
    shares = p.played.select(
        "match_id", "player_id", "is_radiant", "is_winner", "carried", "ruined"
    )
    return rating.rating_deltas(shares, _pools(p)).select(
        "match_id", "player_id", "is_winner", "pool", "delta"
    )


def resume_ratings(
    p: MatchPipeline, saved_history: DataFrame, cutoff: str, params: RatingParams | None = None
) -> DataFrame:
    """Replay only the valid games finishing at or after cutoff, starting from
    the ratings the saved history holds at the cutoff."""
    start = rating.ratings_at(saved_history, cutoff)
    later = p.rated_rows.where(F.col("finished_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    return rating.replay_ratings(later, params or p.params, initial=start)


RESUME_CUTOFF = "2024-01-01 00:00:00"


def rating_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the replay at 2024-01-01 from the ratings saved before it.

    The saved state is the history of the games finished before the cutoff,
    replayed and checkpointed on its own; the games from the cutoff on are
    then replayed from it."""
    p = MatchPipeline(spark, folder)
    cutoff = F.lit(RESUME_CUTOFF).cast("timestamp_ntz")
    earlier = materialize(
        rating.replay_ratings(p.rated_rows.where(F.col("finished_at") < cutoff), p.params)
    )
    return resume_ratings(p, earlier, RESUME_CUTOFF)


def lookup_player_history(
    spark: SparkSession, folder: str, keys: DataFrame | None = None
) -> DataFrame:
    """Rating history rows of the given (league_id, player_id) pairs; by
    default the pair (1, 1)."""
    if keys is None:
        keys = spark.createDataFrame([(1, 1)], "league_id bigint, player_id bigint")
    store = MatchStore(spark, folder)
    # Leagues are rated independently, so only those asked for are replayed.
    matches = store.matches.join(keys.select("league_id").distinct(), "league_id", "left_semi")
    asked = SimpleNamespace(matches=matches, results=store.results, players=store.players)
    history = MatchPipeline(spark, folder, store=asked).history
    return history.join(keys.select("league_id", "player_id"), ["league_id", "player_id"], "left_semi").select(
        "league_id", "match_id", "finished_at", "player_id", "is_radiant", "pos", "is_winner",
        "th_skew", "pool", "delta", "rating_before", "rating_after",
    )


def write_history(p: MatchPipeline, history: DataFrame, out: str) -> None:
    """Write a rating history, the ratings it ends with and the games it leaves out.

    The ratings have no folder per league: with thousands of leagues every task would
    write thousands of tiny files."""
    history.select(*HISTORY_COLUMNS).withColumn("year", F.year("finished_at")).write.mode(
        "overwrite"
    ).partitionBy("year").parquet(f"{out}/rating_history")
    rating.current_ratings(history).write.mode("overwrite").parquet(f"{out}/current_ratings")
    p.validation.where(~F.col("is_valid")).write.mode("overwrite").parquet(f"{out}/invalid_games")


def _corrected(store: MatchStore) -> dict[str, DataFrame]:
    """The base tables without games recorded twice and with players under two
    spellings merged, and the dropped games and merged ids."""
    mapping = stored(quality.dedupe_matches(store.matches, store.results))
    merged = stored(quality.merged_players(store.players))
    matches, results = quality.drop_duplicate_games(store.matches, store.results, mapping)
    results, players = quality.merge_players(results, store.players, merged)
    return {
        "matches": matches, "player_results": results, "players": players,
        "dropped_games": mapping.where("is_duplicate"), "merged_players": merged,
    }


def write_corrected_tables(spark: SparkSession, folder: str, out: str) -> None:
    """Write the corrected base tables to out, each as <name>.parquet, so that out
    is a store folder of its own; dropped_games and merged_players tell what changed."""
    for name, table in _corrected(MatchStore(spark, folder)).items():
        table.write.mode("overwrite").parquet(f"{out}/{name}.parquet")


def corrected_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Current ratings after games recorded twice are dropped and players under two
    spellings are merged, beside the ratings without these repairs."""
    out = f"{checkpoint_dir(spark)}/corrected-{uuid.uuid4().hex}"
    write_corrected_tables(spark, folder, out)
    merged = spark.read.parquet(f"{out}/merged_players.parquet").groupBy(
        F.col("merged_into").alias("player_id")
    ).agg(F.array_sort(F.collect_list("user_id")).alias("merged_ids"))
    before = MatchPipeline(spark, folder).latest_ratings.select(
        "league_id", "player_id", F.col("rating").alias("rating_uncorrected"),
        F.col("games").alias("games_uncorrected"),
    )
    rated = MatchPipeline(spark, out).latest_ratings.select("league_id", "player_id", "rating", "games")
    return rated.join(before, ["league_id", "player_id"], "left").join(merged, "player_id", "left").select(
        "league_id", "player_id", "rating", "games", "rating_uncorrected", "games_uncorrected",
        F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
    )


def write_rating_tables(spark: SparkSession, folder: str, out: str) -> None:
    """Whole rating job: history partitioned by year, current ratings, and the
    invalid games set aside with their issues."""
    p = MatchPipeline(spark, folder)
    write_history(p, p.history, out)


def _catch_up(p: MatchPipeline, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Saved history rows that stay, and the games that are rated now or again."""
    cuts = stored(rating.first_changes(p.rated_rows, history))
    return rating.replay_changes(p.rated_rows.select(*REPLAY_COLUMNS), history, cuts, p.params)


LOADED_SINCE = "2024-07-01 00:00:00"


def rating_catch_up(spark: SparkSession, folder: str, since: str = LOADED_SINCE) -> DataFrame:
    """What changes when the games loaded from since on reach a history that was
    saved before: every game rated for the first time or again, with the rating
    saved for it."""
    p = MatchPipeline(spark, folder)
    known = p.store.matches.where(F.col("loaded_at") < F.lit(since).cast("timestamp_ntz"))
    earlier = SimpleNamespace(matches=known, results=p.store.results, players=p.store.players)
    saved = MatchPipeline(spark, None, p.params, store=earlier).history
    _, replayed = _catch_up(p, saved)
    before = saved.select("match_id", "player_id", F.col("rating_after").alias("rating_saved"))
    return replayed.join(before, ["match_id", "player_id"], "left").select(
        "league_id", "match_id", "finished_at", "player_id", F.col("rating_saved").isNull().alias("is_new"),
        "rating_saved", "rating_before", "rating_after",
    )


def update_rating_tables(spark: SparkSession, folder: str, saved: str, out: str) -> None:
    """Bring the tables that an earlier run wrote to saved up to date and write
    them to the new folder out.

    Each league resumes after its last unchanged game, so a game that arrived
    late is rated in its place and a league without news is only copied. saved
    is left as it is, so an update that fails can simply run again."""
    p = MatchPipeline(spark, folder)
    history = spark.read.parquet(f"{saved}/rating_history").select(*HISTORY_COLUMNS)
    kept, replayed = _catch_up(p, history)
    write_history(p, stored(kept.unionByName(replayed)), out)
