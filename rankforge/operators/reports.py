"""Reports over the rating history: the readable match report, per-game and
per-period summaries, upsets, calibration of the expected strength, and
approximate league statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.columns import outcome_flag, ratio, result_letter, shown
from rankforge.functions.storage import stored
from rankforge.operators.tables import transpose_table


def _timeline_key() -> F.Column:
    return F.struct("finished_at", "match_id")


def match_report(history: DataFrame) -> DataFrame:
    """The readable history: one line per rated game and player, every number
    truncated on its own; newest game first, losers before winners.

    history: rating history with kill, death, assist, net_worth and name. Numbers become text only after the rows have been sorted.
    """
    numbers = stored(history.select(
        "league_id", "match_id", "player_id", "name", "finished_at", "is_radiant", "is_winner", "pos", "net_worth",
        "kill", "death", "assist", (F.col("delta") > 0).alias("gained"),
        *[shown(F.col(c) * 50.0).alias(c) for c in ("th_skew", "pr_skew")],
        *[shown(F.col(c) * 100.0).alias(c) for c in ("ruined", "carried")],
        *[shown(F.col(c)).alias(c) for c in ("pool", "rating_before", "rating_after", "delta")],
    ))
    rows = numbers.orderBy(
        F.col("finished_at").desc(), F.col("match_id").desc(), F.col("is_winner").asc(), F.col("player_id").asc(),
    )
    percent = lambda name: F.concat(F.col(name).cast("string"), F.lit("%")).alias(name)
    delta_text = F.concat(
        F.when(F.col("gained"), F.lit("+")).otherwise(F.lit("")), F.col("delta").cast("string"),
    )
    mmr = F.concat(
        F.col("rating_before").cast("string"), F.lit(" -> "), F.col("rating_after").cast("string"),
    )
    kda = F.concat_ws("/", *[F.col(c).cast("string") for c in ("kill", "death", "assist")])
    return rows.select(
        "league_id", "match_id", "player_id",
        F.col("finished_at").alias("match"),
        F.when(F.col("is_radiant"), F.lit("RAD")).otherwise(F.lit("DIR")).alias("team"),
        percent("th_skew"), percent("pr_skew"), "pool",
        result_letter(F.col("is_winner")).alias("r"),
        F.col("name").alias("username"),
        "pos", "net_worth",
        kda.alias("kda"),
        percent("ruined"), percent("carried"),
        mmr.alias("mmr"),
        delta_text.alias("delta"),
    )


def game_level(history: DataFrame) -> DataFrame:
    """One row per rated game with its strengths, skews, pool and outcome."""
    return history.groupBy("league_id", "match_id", "finished_at").agg(
        F.first("radiant_strength").alias("radiant_strength"),
        F.first("dire_strength").alias("dire_strength"),
        F.first("th_skew").alias("th_skew"),
        F.first("pr_skew").alias("pr_skew"),
        F.first("pool").alias("pool"),
        F.max(F.when(F.col("is_radiant"), F.col("is_winner"))).alias("radiant_won"),
    )


def match_summary(valid_matches: DataFrame, side_worth: DataFrame, games: DataFrame) -> DataFrame:
    """Per valid game: score, outcome, each side's net worth and the game's
    th_skew, pr_skew and pool from the replay.

    side_worth: match_id, is_radiant, team_net_worth (clean rows).
    """
    worth = side_worth.groupBy("match_id").agg(
        F.sum(F.when(F.col("is_radiant"), F.col("team_net_worth"))).alias("radiant_net_worth"),
        F.sum(F.when(~F.col("is_radiant"), F.col("team_net_worth"))).alias("dire_net_worth"),
    )
    return (
        valid_matches.select(
            "match_id", "league_id", "finished_at", "duration_sec", "radiant_kills",
            "dire_kills", "radiant_won",
        )
        .join(worth, "match_id", "left")
        .join(games.select("match_id", "th_skew", "pr_skew", "pool"), "match_id", "left")
    )


def upset_matches(games: DataFrame, k: int = 100) -> DataFrame:
    """The k games whose winners were weakest against their opponents before
    the game (winner strength / loser strength below 1), over all leagues.

    The top-k is a per-partition top-k merged on the driver side of the plan
    (Spark's ordered take), so only k rows per partition move.
    """
    won = F.col("radiant_won") == 1
    ratio_col = F.when(won, ratio(F.col("radiant_strength"), F.col("dire_strength"))).otherwise(
        ratio(F.col("dire_strength"), F.col("radiant_strength"))
    )
    upsets = games.select(
        "match_id", "league_id", "finished_at",
        F.when(won, F.lit("radiant")).otherwise(F.lit("dire")).alias("winner"),
        ratio_col.alias("ratio"), "pool",
    ).where(F.col("ratio") < 1)
    top = upsets.orderBy("ratio", "match_id").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy("ratio", "match_id")).cast("long")
    )
    return ranked.select("rank", "match_id", "league_id", "finished_at", "winner", "ratio", "pool")


def th_skew_calibration(games: DataFrame, width: float = 0.05, last_bin: int = 20) -> DataFrame:
    """How often the side favoured by ratings won, binned by how strongly it
    was favoured (r = max(th_skew, 1/th_skew))."""
    th = F.col("th_skew")
    fav_radiant = th > 1
    r = F.greatest(th, F.lit(1.0) / th)
    fav_won = F.when(fav_radiant, F.col("radiant_won") == 1).otherwise(F.col("radiant_won") == 0)
    b = F.least(F.lit(last_bin), F.floor((r - 1.0) / F.lit(width)).cast("int"))
    return (
        games.where(th.isNotNull() & (th != 1.0))
        .select(b.alias("bin"), fav_won.cast("int").alias("fav_won"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("fav_won").cast("long").alias("favourite_wins"))
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.lit(1.0) + F.lit(width) * F.col("bin")).alias("ratio_from"),
            "games", "favourite_wins",
            ratio(F.col("favourite_wins"), F.col("games")).alias("win_rate"),
        )
    )


def _period_summary(history: DataFrame, period: F.Column, name: str) -> DataFrame:
    return history.withColumn(name, period).groupBy("league_id", "player_id", name).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("is_winner") == 1, 1).otherwise(0)).cast("long").alias("wins"),
        F.min_by("rating_before", _timeline_key()).alias("rating_start"),
        F.max_by("rating_after", _timeline_key()).alias("rating_end"),
    )


def rating_trajectory(history: DataFrame) -> DataFrame:
    """Rating at the start and end of every month a player played, per league."""
    month = F.trunc(F.to_date("finished_at"), "month")
    return _period_summary(history, month, "month").select(
        "league_id", "player_id", "month", "games", "rating_start", "rating_end"
    )


def player_season_summary(history: DataFrame) -> DataFrame:
    """Games, wins and rating change per league, player and calendar year."""
    return _period_summary(history, F.year("finished_at"), "year").select(
        "league_id", "player_id", F.col("year").cast("int").alias("year"), "games", "wins",
        "rating_start", "rating_end", (F.col("rating_end") - F.col("rating_start")).alias("change"),
    )


def league_rating_summary(ratings: DataFrame, valid_matches: DataFrame) -> DataFrame:
    """Per league: rated players, valid games and the spread of current ratings."""
    games = valid_matches.groupBy("league_id").agg(F.count(F.lit(1)).alias("games"))
    spread = ratings.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.stddev_pop("rating").alias("stddev_rating"),
    )
    return spread.join(games, "league_id").select(
        "league_id", "players", "games", "mean_rating", "min_rating", "max_rating", "stddev_rating"
    )


PERCENTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def rating_percentiles_approx(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate rating percentiles per league from a mergeable quantile
    sketch (Greenwald-Khanna), never sorting a league in one task."""
    qs = F.array(*[F.lit(q) for q in PERCENTILES])
    per_league = ratings.groupBy("league_id").agg(
        F.percentile_approx("rating", qs, accuracy).alias("values")
    )
    return per_league.select(
        "league_id",
        F.posexplode("values").alias("i", "rating"),
    ).select("league_id", qs.getItem(F.col("i")).alias("q"), "rating")


def active_players_approx(rows: DataFrame, valid_matches: DataFrame, size: int = 14) -> DataFrame:
    """Valid games and an estimate of distinct players per league and month.

    A theta sketch keeps up to 2**size players and is exact until then; beyond,
    its error is about 1 / sqrt(2**size), under 1% by default."""
    month = F.trunc(F.to_date("finished_at"), "month")
    games = valid_matches.groupBy("league_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("games")
    )
    rows = rows.select("match_id", "player_id").join(
        valid_matches.select("match_id", "league_id", "finished_at"), "match_id"
    )
    players = rows.groupBy("league_id", month.alias("month")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("player_id", size)).alias("approx")
    )
    return games.join(players, ["league_id", "month"], "left").select(
        "league_id", "month", "games",
        F.least(F.coalesce(F.col("approx"), F.lit(0)), F.col("games") * 10).cast("long").alias("active_players"),
    )


def hero_usage(rows: DataFrame, heroes: DataFrame, n_games: DataFrame) -> DataFrame:
    """Picks, wins and win rate of every hero over valid games, with its share
    of games. heroes is a fixed table of about a hundred rows, so it is
    broadcast.

    rows: clean rows of valid games with hero_id and radiant_won.
    n_games: one row with column games.
    """
    picks = rows.where(F.col("hero_id").isNotNull()).groupBy("hero_id").agg(
        F.count(F.lit(1)).alias("picks"),
        F.count(F.when(outcome_flag(F.col("is_radiant"), F.col("radiant_won")) == 1, True)).alias("wins"),
    )
    joined = F.broadcast(heroes.select("hero_id", "name")).join(picks, "hero_id", "left")
    total = F.broadcast(n_games.select("games", F.lit(1).alias("_one")))
    return joined.withColumn("_one", F.lit(1)).join(total, "_one").select(
        "hero_id", "name",
        F.coalesce(F.col("picks"), F.lit(0)).alias("picks"),
        F.coalesce(F.col("wins"), F.lit(0)).alias("wins"),
        ratio(F.col("wins"), F.col("picks")).alias("win_rate"),
        ratio(F.coalesce(F.col("picks"), F.lit(0)), F.col("games")).alias("pick_share"),
    )


SIDE_MEASURES = ("win_rate", "kills", "deaths", "net_worth", "strength")


def side_comparison(rows: DataFrame, valid_matches: DataFrame, games: DataFrame) -> DataFrame:
    """Radiant and Dire side by side: per league one row per measure, each the mean
    over the league's valid games.

    rows: scored rows of valid games. games: game_level()."""
    sides = {"radiant": "is_radiant", "dire": "not is_radiant"}
    players = rows.groupBy("match_id").agg(*[
        F.sum(F.expr(f"if({is_side}, {stat}, null)")).alias(f"{side}_{name}")
        for side, is_side in sides.items() for stat, name in (("death", "deaths"), ("net_worth", "net_worth"))
    ])
    scores = valid_matches.select("match_id", "radiant_kills", "dire_kills")
    per_game = games.join(scores, "match_id").join(players, "match_id").withColumns({
        "radiant_win_rate": F.col("radiant_won"), "dire_win_rate": 1 - F.col("radiant_won"),
    })
    means = per_game.groupBy("league_id").agg(*[
        F.avg(f"{side}_{measure}").cast("double").alias(f"{side}_{measure}")
        for side in sides for measure in SIDE_MEASURES
    ])
    table = means.select("league_id", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), *[F.col(f"{side}_{m}").alias(m) for m in SIDE_MEASURES])
        for side in sides
    ])))
    return transpose_table(table, "side", SIDE_MEASURES, list(sides), ["league_id"], label="measure")
