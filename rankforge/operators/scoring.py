"""Per-player scoring of each match: who carried and who ruined it.

The chain is enrich -> net-worth share -> impact and negative impact -> side
shares. Sides are (match_id, is_radiant); every side-level value is a window
over that side, which needs no extra shuffle once rows are partitioned by
match_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.columns import one_if_zero, outcome_flag, ratio
from rankforge.functions.storage import stored
from rankforge.operators import quality
from rankforge.operators.quality import clean_results



def side_window() -> Window:
    """A side of a match: (match_id, is_radiant)."""
    return Window.partitionBy("match_id", "is_radiant")


def match_window() -> Window:
    return Window.partitionBy("match_id")

RESULT_COLUMNS = (
    "match_id", "player_id", "league_id", "is_radiant", "pos", "net_worth",
    "kill", "death", "assist", "hero_id",
)
MATCH_COLUMNS = (
    "finished_at", "duration_sec", "radiant_kills", "dire_kills", "radiant_won",
)


def team_net_worth(clean: DataFrame) -> DataFrame:
    """Total net worth and row count of each side, over all clean results."""
    return clean.groupBy("match_id", "is_radiant").agg(
        F.sum("net_worth").alias("team_net_worth"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _with_side_net_worth(clean: DataFrame) -> DataFrame:
    return clean.withColumn("team_net_worth", F.sum("net_worth").over(side_window()))


def with_names(rows: DataFrame, players: DataFrame, line_ups: DataFrame | None = None) -> DataFrame:
    """Adds the name of each row's player; rows without a registered player drop out.

    Only ids travel to the players, and names come back as one small row per match,
    so rows that are partitioned by match_id stay where they are. line_ups: a table with
    match_id and player_id of all rows at least, if one is cheaper to read than rows."""
    seen = (rows if line_ups is None else line_ups).select("match_id", "player_id")
    names = players.select(F.col("user_id").alias("player_id"), "name")
    known = seen.join(names, "player_id").groupBy("match_id").agg(
        F.collect_set(F.struct("player_id", "name")).alias("_names")
    )
    own = F.filter("_names", lambda p: p["player_id"] == F.col("player_id"))
    return rows.join(known, "match_id").withColumn("_own", F.explode(own)).select(*rows.columns, "_own.name")


def enrich_results(
    clean: DataFrame, matches: DataFrame, players: DataFrame | None, keep_side_totals: bool = False,
    line_ups: DataFrame | None = None,
) -> DataFrame:
    """Star join of clean results to their match and registered player.

    Rows without a match or a player drop out. With keep_side_totals the
    side's net worth over *all* clean rows rides along as team_net_worth, so
    that shares are taken against the whole side even where a row is lost to
    the inner joins. Without players, no player is looked up and no name added.
    line_ups: see with_names().
    """
    base = _with_side_net_worth(clean) if keep_side_totals else clean
    extra = ["team_net_worth"] if keep_side_totals else []
    name = []
    if players is not None:
        base = with_names(base, players, line_ups)
        name = ["name"]
    joined = base.join(matches.select("match_id", *MATCH_COLUMNS), "match_id")
    return joined.select(*RESULT_COLUMNS, *name, *MATCH_COLUMNS, *extra)


def flag_winners(enriched: DataFrame) -> DataFrame:
    """Adds is_winner: 1 for a win, 0 for a loss, NULL with no outcome."""
    return enriched.withColumn("is_winner", outcome_flag(F.col("is_radiant"), F.col("radiant_won")))


def net_worth_share(enriched: DataFrame) -> DataFrame:
    """Adds nw_share = net_worth / team_net_worth (NULL for a 0 or NULL total)."""
    return enriched.withColumn("nw_share", ratio(F.col("net_worth"), F.col("team_net_worth")))


def contribution() -> F.Column:
    """kill + assist/2 + pos with true division."""
    return F.col("kill").cast("double") + F.col("assist").cast("double") / 2.0 + F.col(
        "pos"
    ).cast("double")


def score_impact(df: DataFrame) -> DataFrame:
    """Adds contribution and impact = contribution / death^0.2, where a zero
    or NULL divisor counts as 1 (so 0 and 1 deaths score alike)."""
    divisor = one_if_zero(F.pow(F.col("death").cast("double"), F.lit(0.2)))
    return df.withColumn("contribution", contribution()).withColumn(
        "impact", F.col("contribution") / divisor
    )


def score_negative_impact(df: DataFrame) -> DataFrame:
    """Adds negative_impact = death^1.2 / (contribution x nw_share); a zero or
    NULL contribution counts as 1; a NULL or zero share gives NULL."""
    c = one_if_zero(contribution())
    return df.withColumn(
        "negative_impact",
        F.try_divide(F.pow(F.col("death").cast("double"), F.lit(1.2)), c * F.col("nw_share")),
    )


def impact_shares(scored: DataFrame) -> DataFrame:
    """Adds carried and ruined: each player's share of the side's impact and
    negative impact (side sums over the rows present; NULL for a NULL value or
    a 0 or NULL side sum)."""
    return scored.withColumn(
        "carried", ratio(F.col("impact"), F.sum("impact").over(side_window()))
    ).withColumn(
        "ruined", ratio(F.col("negative_impact"), F.sum("negative_impact").over(side_window()))
    )


def scored_results(
    clean: DataFrame, matches: DataFrame, players: DataFrame | None = None
) -> DataFrame:
    """Every enriched result with is_winner, nw_share, impact, negative_impact,
    carried and ruined, built in one pass. players may be left out when all
    players are known to be registered and names aren't needed."""
    enriched = enrich_results(clean, matches, players, keep_side_totals=True)
    return impact_shares(score_negative_impact(score_impact(net_worth_share(flag_winners(enriched)))))


PLAYER_COLUMNS = (
    "player_id", "is_radiant", "pos", "carried", "ruined", "impact", "kill", "death", "assist", "net_worth",
    "hero_id",
)


def _clean_in_order(results: DataFrame) -> DataFrame:
    """clean_results() sorted by match and side, which is the only sort that the steps
    on sides and matches need."""
    others = F.struct(*[c for c in results.columns if c not in ("match_id", "is_radiant")])
    before = F.lag(others).over(side_window().orderBy("player_id", others))
    rows = results.where("match_id is not null").repartition("match_id").withColumn("_again", before.eqNullSafe(others))
    return rows.where("not _again").drop("_again")


def scored_games(results: DataFrame, matches: DataFrame, players: DataFrame) -> DataFrame:
    """One row per valid game: league_id, match_id, finished_at, pr_skew and players,
    an array with PLAYER_COLUMNS and is_winner of each player, by player_id.

    Result rows are moved and sorted once. They are scored side by side, and only
    whole games meet the matches table. All players of a valid game are registered and
    present, so shares need neither table."""
    unknown = stored(quality.unregistered_players(results, players)).withColumn("_unknown", F.lit(True))
    rows = _clean_in_order(results.join(unknown, "player_id", "left"))
    scored = impact_shares(score_negative_impact(score_impact(net_worth_share(_with_side_net_worth(rows)))))
    game = match_window().orderBy("is_radiant")
    whole = game.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    flag = lambda condition: F.max(condition.cast("int")).over(whole)
    games = scored.select(
        "match_id",
        F.row_number().over(game).alias("_row"),
        F.collect_list(F.struct(*PLAYER_COLUMNS, "league_id")).over(whole).alias("players"),
        F.count_if("is_radiant").over(whole).alias("n_rad"),
        F.count_if(~F.col("is_radiant")).over(whole).alias("n_dire"),
        flag(quality.bad_position()).alias("bad_pos"),
        flag(quality.missing_stat()).alias("missing_stat"),
        flag(F.col("_unknown") | F.col("player_id").isNull()).alias("unknown_player"),
    ).where("_row = 1")
    ids = F.col("players.player_id")
    games = games.withColumn("max_rows_per_player", 1 + F.size(ids) - F.size(F.array_distinct(ids)))
    valid = games.join(matches.select("match_id", *MATCH_COLUMNS), "match_id").where(F.size(quality.broken_rules()) == 0)
    # A game whose rows name several leagues counts in each with the rows that name it.
    valid = valid.withColumn("league_id", F.explode(F.array_distinct("players.league_id")))
    own = F.filter("players", lambda p: p["league_id"].eqNullSafe(F.col("league_id")))
    player = lambda p: F.struct(
        *[p[c].alias(c) for c in PLAYER_COLUMNS], outcome_flag(p["is_radiant"], F.col("radiant_won")).alias("is_winner")
    )
    return valid.select(
        "league_id", "match_id", "finished_at", pr_skew_column().alias("pr_skew"),
        F.sort_array(F.transform(own, player)).alias("players"),
    )


def match_dominance(matches: DataFrame) -> DataFrame:
    """radiant_kd = radiant_kills / dire_kills (a zero divisor counts as 1) and
    pr_skew = radiant_kd ^ (5400 / duration_sec); above 1 Radiant dominated."""
    return matches.select(
        "match_id", "league_id", radiant_kd_column().alias("radiant_kd"),
        pr_skew_column().alias("pr_skew"),
    )


def radiant_kd_column() -> F.Column:
    """Radiant kills over Dire kills, a zero divisor counting as 1."""
    dire = F.when(F.col("dire_kills") == 0, F.lit(1)).otherwise(F.col("dire_kills"))
    return F.col("radiant_kills").cast("double") / dire.cast("double")


def pr_skew_column() -> F.Column:
    """radiant_kd ^ (5400 / duration_sec); NULL for a duration not above 0."""
    exponent = F.when(
        F.col("duration_sec") > 0, F.lit(5400.0) / F.col("duration_sec").cast("double")
    )
    return F.pow(radiant_kd_column(), exponent)


def rosters(enriched: DataFrame) -> DataFrame:
    """Adds teammates (own side, self included) and match_players (whole
    match): sorted arrays of (player_id, pos), repeats kept."""
    pair = F.struct("player_id", "pos")
    return enriched.withColumn(
        "teammates", F.sort_array(F.collect_list(pair).over(side_window()))
    ).withColumn("match_players", F.sort_array(F.collect_list(pair).over(match_window())))


def opponents(with_rosters: DataFrame) -> DataFrame:
    """Adds opponents: the distinct pairs of match_players not in teammates."""
    return with_rosters.withColumn(
        "opponents", F.sort_array(F.array_except("match_players", "teammates"))
    )


__all__ = [
    "clean_results", "team_net_worth", "enrich_results", "flag_winners", "net_worth_share",
    "score_impact", "score_negative_impact", "impact_shares", "scored_results",
    "scored_games", "match_dominance", "rosters", "opponents",
]
