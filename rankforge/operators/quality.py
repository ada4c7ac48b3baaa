"""Data-quality operators: exact-repeat removal, game validation, duplicate
games, orphan results, late loads and ambiguous nicknames.

Only valid games are rated, reported or used for records, so every downstream
job starts from ``validate_games``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.storage import stored

ISSUE_CODES = (
    "no_time",
    "no_outcome",
    "no_score",
    "bad_duration",
    "side_size",
    "repeated_player",
    "bad_pos",
    "missing_stat",
    "unknown_player",
)


def clean_results(results: DataFrame) -> DataFrame:
    """player_results with exact repeated rows counted once.

    The rows are hash-partitioned by match_id before the de-duplication, so
    the one shuffle also serves every later per-match window, join and
    aggregate (a partitioning on match_id satisfies any grouping that contains
    match_id).
    """
    return results.repartition("match_id").dropDuplicates()


def unregistered_players(results: DataFrame, players: DataFrame) -> DataFrame:
    """The distinct player_ids of results that players lacks, NULL left out."""
    registered = players.select(F.col("user_id").alias("player_id"))
    seen = results.where("player_id is not null").select("player_id").distinct()
    return seen.join(registered, "player_id", "left_anti")


def bad_position() -> Column:
    return F.col("pos").isNull() | (F.col("pos") < 1) | (F.col("pos") > 5)


def missing_stat() -> Column:
    return F.col("kill").isNull() | F.col("death").isNull() | F.col("assist").isNull() | F.col("net_worth").isNull()


def _per_match_stats(clean: DataFrame, unregistered: DataFrame) -> DataFrame:
    """Per match_id: side sizes, repeated players, bad roles, missing stats and
    unknown players, in two aggregation levels that both keep the match_id
    partitioning."""
    per_player = clean.groupBy("match_id", "player_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("is_radiant").cast("int")).alias("n_rad"),
        F.sum((~F.col("is_radiant")).cast("int")).alias("n_dire"),
        F.max(bad_position().cast("int")).alias("bad_pos"),
        F.max(missing_stat().cast("int")).alias("missing_stat"),
    )
    per_player = per_player.join(
        unregistered.withColumn("unregistered", F.lit(True)), "player_id", "left"
    )
    return per_player.groupBy("match_id").agg(
        F.sum("n_rad").alias("n_rad"),
        F.sum("n_dire").alias("n_dire"),
        F.max("n").alias("max_rows_per_player"),
        F.max("bad_pos").alias("bad_pos"),
        F.max("missing_stat").alias("missing_stat"),
        F.max((F.col("unregistered") | F.col("player_id").isNull()).cast("int")).alias("unknown_player"),
    )


def broken_rules() -> Column:
    """The sorted codes of the rules that a game breaks, from its matches row and
    what its result rows add up to: n_rad, n_dire, max_rows_per_player, bad_pos,
    missing_stat and unknown_player."""
    checks = {
        "no_time": F.col("finished_at").isNull(),
        "no_outcome": F.col("radiant_won").isNull(),
        "no_score": F.col("radiant_kills").isNull() | F.col("dire_kills").isNull(),
        "bad_duration": F.col("duration_sec").isNull() | (F.col("duration_sec") <= 0),
        "side_size": (F.coalesce(F.col("n_rad"), F.lit(0)) != 5)
        | (F.coalesce(F.col("n_dire"), F.lit(0)) != 5),
        "repeated_player": F.coalesce(F.col("max_rows_per_player"), F.lit(0)) > 1,
        "bad_pos": F.coalesce(F.col("bad_pos"), F.lit(0)) == 1,
        "missing_stat": F.coalesce(F.col("missing_stat"), F.lit(0)) == 1,
        "unknown_player": F.coalesce(F.col("unknown_player"), F.lit(0)) == 1,
    }
    flagged = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks.items()])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def validate_games(matches: DataFrame, results: DataFrame, players: DataFrame) -> DataFrame:
    """One row per matches row with the sorted list of rules it breaks.

    Columns: match_id, league_id, issues (array of codes), is_valid.

    The few unregistered players are found first and written as a small table,
    so the result rows need not be shuffled by player.
    """
    stats = _per_match_stats(clean_results(results), stored(unregistered_players(results, players)))
    m = matches.select(
        "match_id", "league_id", "finished_at", "radiant_won", "radiant_kills",
        "dire_kills", "duration_sec",
    ).join(stats, "match_id", "left")
    return m.select(
        "match_id",
        "league_id",
        broken_rules().alias("issues"),
    ).withColumn("is_valid", F.size("issues") == 0)


def valid_matches(matches: DataFrame, validation: DataFrame) -> DataFrame:
    """The matches rows of valid games."""
    ok = validation.where("is_valid").select("match_id")
    return matches.join(ok, "match_id", "left_semi")


def invalid_games(validation: DataFrame) -> DataFrame:
    """Quarantine view: the games that break at least one rule, with why."""
    return validation.where(~F.col("is_valid"))


def _lineups(clean: DataFrame) -> DataFrame:
    """Per match_id its sorted distinct (player_id, side): about ten of them."""
    return clean.groupBy("match_id").agg(
        F.sort_array(F.collect_set(F.struct("player_id", "is_radiant"))).alias("lineup")
    )


def dedupe_matches(matches: DataFrame, results: DataFrame) -> DataFrame:
    """Map every matches row to the lowest match_id of the same game.

    Same game: equal league_id, equal non-NULL finished_at and equal, non-empty
    line-ups. Columns: match_id, league_id, canonical_match_id, is_duplicate.
    """
    lineups = _lineups(clean_results(results))
    m = matches.select("match_id", "league_id", "finished_at").join(lineups, "match_id", "left")
    game = Window.partitionBy("league_id", "finished_at", "lineup")
    comparable = F.col("finished_at").isNotNull() & F.col("lineup").isNotNull()
    canonical = F.when(comparable, F.min("match_id").over(game)).otherwise(F.col("match_id"))
    return m.select(
        "match_id", "league_id", canonical.alias("canonical_match_id")
    ).withColumn("is_duplicate", F.col("match_id") != F.col("canonical_match_id"))


def drop_duplicate_games(
    matches: DataFrame, results: DataFrame, mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Matches without the duplicate rows, and results without the
    duplicates' rows."""
    dups = mapping.where("is_duplicate").select("match_id")
    return (
        matches.join(dups, "match_id", "left_anti"),
        results.join(dups, "match_id", "left_anti"),
    )


def orphan_results(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Clean result rows whose match_id has no matches row, one row per such
    match_id: league_id (smallest), n_rows, n_players, n_radiant."""
    orphans = clean_results(results).join(
        matches.select("match_id"), "match_id", "left_anti"
    )
    per_player = orphans.groupBy("match_id", "player_id").agg(
        F.min("league_id").alias("league_id"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("is_radiant").cast("long")).alias("n_rad"),
    )
    return per_player.groupBy("match_id").agg(
        F.min("league_id").alias("league_id"),
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_players"),
        F.sum("n_rad").alias("n_radiant"),
    )


def orphan_rows(results: DataFrame, matches: DataFrame) -> DataFrame:
    """The orphan clean result rows themselves, for a quarantine table."""
    return clean_results(results).join(matches.select("match_id"), "match_id", "left_anti")


def late_arrivals(matches: DataFrame) -> DataFrame:
    """Games loaded after a later game (by finished_at, match_id) of their
    league, with the lag and the earliest finish time a replay must start from.

    The suffix minimum of loaded_at is computed in monthly buckets: a window
    inside each (league, month) plus a small window over the per-month minima,
    so a league holding a large share of the games is not one task.
    """
    m = matches.where(F.col("finished_at").isNotNull()).select(
        "league_id", "match_id", "finished_at", "loaded_at",
        F.date_trunc("month", "finished_at").alias("bucket"),
    )
    in_bucket = (
        Window.partitionBy("league_id", "bucket")
        .orderBy(F.col("finished_at").desc(), F.col("match_id").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    m = m.withColumn("later_in_bucket", F.min("loaded_at").over(in_bucket))
    bucket_min = m.groupBy("league_id", "bucket").agg(F.min("loaded_at").alias("bucket_min"))
    later_buckets = (
        Window.partitionBy("league_id")
        .orderBy(F.col("bucket").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_min = bucket_min.withColumn(
        "later_buckets", F.min("bucket_min").over(later_buckets)
    ).drop("bucket_min")
    m = m.join(bucket_min, ["league_id", "bucket"])
    later = F.least("later_in_bucket", "later_buckets")
    late = m.where(later < F.col("loaded_at"))
    micros = F.expr("timestampdiff(MICROSECOND, finished_at, loaded_at)")
    lag = F.expr("(d - pmod(d, 1000000)) div 1000000").alias("lag_seconds")
    late = late.withColumn("d", micros).select(
        "league_id", "match_id", "finished_at", "loaded_at", lag
    )
    replay = late.groupBy("league_id").agg(F.min("finished_at").alias("replay_from"))
    return late.join(replay, "league_id")


def name_collisions(players: DataFrame) -> DataFrame:
    """Nicknames that are equal under Unicode lower-casing but belong to two
    or more user_ids: folded_name, user_ids (sorted), names (sorted, distinct).
    """
    p = players.where(F.col("name").isNotNull()).select(
        "user_id", "name", F.lower("name").alias("folded_name")
    )
    shared = p.groupBy("folded_name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        p.join(shared.select("folded_name"), "folded_name", "left_semi")
        .groupBy("folded_name")
        .agg(
            F.array_sort(F.collect_list("user_id")).alias("user_ids"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.size("user_ids") >= 2)
    )


def merged_players(players: DataFrame) -> DataFrame:
    """Who becomes whom when players whose names differ only in letter case, or not
    at all, are taken for one: user_id and merged_into, the lowest of their ids.
    Players with a NULL or empty name are merged with nobody."""
    same = name_collisions(players.where("name <> ''"))
    return same.select(
        F.explode(F.slice("user_ids", F.lit(2), F.size("user_ids"))).alias("user_id"),
        F.get("user_ids", F.lit(0)).alias("merged_into"),
    )


def merge_players(
    results: DataFrame, players: DataFrame, merged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Results and players with the ids of merged (merged_players()) replaced."""
    renamed = merged.select(F.col("user_id").alias("player_id"), "merged_into")
    rewritten = results.join(renamed, "player_id", "left").withColumn(
        "player_id", F.coalesce("merged_into", "player_id")
    )
    return rewritten.select(results.columns), players.join(merged, "user_id", "left_anti").select(players.columns)
