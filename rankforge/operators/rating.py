"""The zero-sum rating: what a game puts at stake and how it is shared out,
and the ordered replay of every league's games.

Everything that does not depend on ratings (validation, shares, dominance)
is built-in Spark. The replay itself is a true recurrence - the stake of a game
depends non-linearly on the ratings its ten players hold before it - so it
runs as an ordered fold: games are hash-partitioned by league, sorted within
each partition by (league, finished_at, match_id) and folded by a streaming
Arrow function that keeps only the current league's ratings in memory.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.functions.columns import position_weight, ratio, shown
from rankforge.functions.shipping import ship_by_value
from rankforge.functions.storage import stored
from rankforge.operators.streaks import Follow


@dataclass(frozen=True)
class RatingParams:
    """Constants of the rating.

    start: rating of a player's first game; base_pool and exponent shape the
    stake; cap bounds it (None: no cap); fallback_pool is the stake when a
    skew is not positive and finite.
    """

    start: float = 500.0
    base_pool: float = 50.0
    exponent: float = 0.2
    cap: float | None = 100.0
    fallback_pool: float = 100.0


DEFAULT_PARAMS = RatingParams()
# The formula as documented in prose: a stronger exponent and no cap.
PUBLISHED_PARAMS = RatingParams(exponent=0.3, cap=None)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("is_radiant", T.BooleanType()),
        T.StructField("pos", T.LongType()),
        T.StructField("is_winner", T.IntegerType()),
        T.StructField("radiant_strength", T.DoubleType()),
        T.StructField("dire_strength", T.DoubleType()),
        T.StructField("th_skew", T.DoubleType()),
        T.StructField("pr_skew", T.DoubleType()),
        T.StructField("pool", T.DoubleType()),
        T.StructField("carried", T.DoubleType()),
        T.StructField("ruined", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("rating_before", T.DoubleType()),
        T.StructField("rating_after", T.DoubleType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# What a replay needs of every player of a game.
REPLAY_COLUMNS = [
    "league_id", "match_id", "finished_at", "player_id", "is_radiant", "pos",
    "is_winner", "carried", "ruined", "pr_skew",
]


# ---------------------------------------------------------------------------
# Stake and shares as column expressions (scoring line-ups against a table of
# ratings, without a replay).
# ---------------------------------------------------------------------------


def _positive_finite(x: F.Column) -> F.Column:
    return x.isNotNull() & ~F.isnan(x) & (x > 0) & (x < F.lit(float("inf")))


def pool_column(th_skew: F.Column, pr_skew: F.Column, params: RatingParams = DEFAULT_PARAMS) -> F.Column:
    """Points at stake: base x (hi/lo)^exponent, capped; the fallback when a
    skew is not positive and finite."""
    hi, lo = F.greatest(th_skew, pr_skew), F.least(th_skew, pr_skew)
    raw = F.lit(params.base_pool) * F.pow(hi / lo, F.lit(params.exponent))
    capped = raw if params.cap is None else F.least(raw, F.lit(params.cap))
    ok = _positive_finite(th_skew) & _positive_finite(pr_skew)
    return F.when(ok, capped).otherwise(F.lit(params.fallback_pool))


def team_strength(lineups: DataFrame, ratings: DataFrame, params: RatingParams = DEFAULT_PARAMS) -> DataFrame:
    """Per game, each side's sum of rating x (2.25 - pos/4) and th_skew.

    lineups: league_id, match_id, player_id, is_radiant, pos.
    ratings: league_id, player_id, rating; a player without one counts as
    params.start.
    """
    rated = lineups.join(ratings.select("league_id", "player_id", "rating"), ["league_id", "player_id"], "left")
    weighted = F.coalesce(F.col("rating"), F.lit(params.start)) * position_weight(F.col("pos"))
    per_game = rated.groupBy("match_id", "league_id").agg(
        F.sum(F.when(F.col("is_radiant"), weighted).otherwise(0.0)).alias("radiant_strength"),
        F.sum(F.when(~F.col("is_radiant"), weighted).otherwise(0.0)).alias("dire_strength"),
    )
    return per_game.withColumn("th_skew", ratio(F.col("radiant_strength"), F.col("dire_strength")))


def rating_deltas(shares: DataFrame, pools: DataFrame) -> DataFrame:
    """Each player's change: a winner gains pool x carried, a loser drops
    pool x ruined. A NULL share counts 0; when a whole side's shares are NULL
    its players split the pool evenly. Sums to zero per game.

    shares: match_id, player_id, is_radiant, is_winner, carried, ruined.
    pools: match_id, pool.
    """
    side = Window.partitionBy("match_id", "is_radiant")
    share = F.when(F.col("is_winner") == 1, F.col("carried")).otherwise(F.col("ruined"))
    df = shares.join(pools.select("match_id", "pool"), "match_id").withColumn("_share", share)
    side_known = F.count("_share").over(side)
    side_n = F.count(F.lit(1)).over(side)
    even = F.lit(1.0) / side_n.cast("double")
    eff = F.when(side_known == 0, even).otherwise(F.coalesce(F.col("_share"), F.lit(0.0)))
    sign = F.when(F.col("is_winner") == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    return df.withColumn("delta", sign * F.col("pool") * eff).drop("_share")


# ---------------------------------------------------------------------------
# Ordered replay.
# ---------------------------------------------------------------------------

_GAME_KIND, _SEED_KIND = 1, 0


def line_ups(inputs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per game with its players as an array of structs (sorted by
    player_id), from per-player rating inputs and the columns keep beside them."""
    player = F.struct("player_id", "is_radiant", "pos", "is_winner", "carried", "ruined", *keep)
    return inputs.groupBy("league_id", "match_id", "finished_at", "pr_skew").agg(
        F.sort_array(F.collect_list(player)).alias("players")
    )


def games_for_replay(games: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The games of line_ups() with a parallel array for each value of the players."""
    return games.select(
        "league_id",
        F.lit(_GAME_KIND).alias("kind"),
        "finished_at",
        "match_id",
        "pr_skew",
        F.lit(None).cast("double").alias("seed_rating"),
        F.col("players.player_id").alias("p_id"),
        F.col("players.is_radiant").alias("p_rad"),
        F.col("players.pos").alias("p_pos"),
        F.col("players.is_winner").alias("p_win"),
        F.col("players.carried").alias("p_carried"),
        F.col("players.ruined").alias("p_ruined"),
        *[F.col("players")[name].alias(name) for name in keep],
    )


def seeds_for_replay(known: DataFrame) -> DataFrame:
    """What is known of players before the replay (league_id, player_id and rating or
    name) as rows that sort before every game of their league."""
    rating = F.col("rating") if "rating" in known.columns else F.lit(None)
    return known.select(
        "league_id",
        F.lit(_SEED_KIND).alias("kind"),
        F.lit(None).cast("timestamp_ntz").alias("finished_at"),
        F.lit(None).cast("long").alias("match_id"),
        F.lit(None).cast("double").alias("pr_skew"),
        rating.cast("double").alias("seed_rating"),
        *[F.col(c).alias("seed_name") for c in known.columns if c == "name"],
        F.array(F.col("player_id")).alias("p_id"),
        F.array(F.lit(None).cast("boolean")).alias("p_rad"),
        F.array(F.lit(None).cast("bigint")).alias("p_pos"),
        F.array(F.lit(None).cast("int")).alias("p_win"),
        F.array(F.lit(None).cast("double")).alias("p_carried"),
        F.array(F.lit(None).cast("double")).alias("p_ruined"),
    )


def _stake(th: float | None, pr: float | None, params: RatingParams) -> float:
    def ok(x):
        return x is not None and math.isfinite(x) and x > 0

    if not (ok(th) and ok(pr)):
        return params.fallback_pool
    hi, lo = max(th, pr), min(th, pr)
    raw = params.base_pool * (hi / lo) ** params.exponent
    return raw if params.cap is None else min(raw, params.cap)


def _signed_shares(
    game: np.ndarray, won: np.ndarray, carried: pa.Array, ruined: pa.Array
) -> np.ndarray:
    """The part of the stake that each player gains (above 0) or loses. A NULL
    share counts 0 unless the whole side has none: then it is split evenly."""
    side = 2 * game + won
    known = np.where(won, carried.is_valid(), ruined.is_valid())
    share = np.where(
        won, carried.fill_null(0.0).to_numpy(zero_copy_only=False), ruined.fill_null(0.0).to_numpy(zero_copy_only=False)
    )
    even = np.bincount(side, weights=known)[side] == 0
    share = np.where(even, 1.0 / np.bincount(side)[side], share)
    return np.where(won, share, -share)


def _make_fold(params: RatingParams, keep: Sequence[str], with_names: bool):
    """The per-partition fold. Rows arrive sorted by (league_id, kind,
    finished_at, match_id); state is one league's ratings.

    Only what depends on earlier games is worked out game by game."""
    columns = [*HISTORY_COLUMNS, *keep, *(["name"] if with_names else [])]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        league = None
        ratings: dict[int, float] = {}
        names: dict[int, str] = {}
        start = params.start
        for batch in batches:
            if batch.num_rows == 0:
                continue
            players = {
                name: batch.column(name).flatten()
                for name in ("p_id", "p_rad", "p_pos", "p_win", "p_carried", "p_ruined")
            }
            sizes = np.diff(batch.column("p_id").offsets.to_numpy())
            game = np.repeat(np.arange(batch.num_rows), sizes)
            won = players["p_win"].fill_null(0).to_numpy(zero_copy_only=False) == 1
            signed = _signed_shares(game, won, players["p_carried"], players["p_ruined"])
            weights = 2.25 - players["p_pos"].to_numpy(zero_copy_only=False) / 4.0
            ids, shares, weights = players["p_id"].to_pylist(), signed.tolist(), weights.tolist()
            radiant = players["p_rad"].to_pylist()
            pr_skews, seeds = batch.column("pr_skew").to_pylist(), batch.column("seed_rating").to_pylist()
            seed_names = batch.column("seed_name").to_pylist() if with_names else []

            before: list[float] = []
            called: list[str | None] = []
            strengths: list[tuple] = []
            hi = 0
            rows = zip(batch.column("league_id").to_pylist(), batch.column("kind").to_pylist(), sizes.tolist())
            for i, (row_league, kind, size) in enumerate(rows):
                if row_league != league:
                    league = row_league
                    ratings, names = {}, {}
                lo, hi = hi, hi + size
                if kind == _SEED_KIND:
                    if seeds[i] is not None:
                        ratings[ids[lo]] = seeds[i]
                    elif with_names:
                        names[ids[lo]] = seed_names[i]
                    continue
                line_up = ids[lo:hi]
                held = [ratings.get(player, start) for player in line_up]
                rad_s = dire_s = 0.0
                for rating, weight, is_radiant in zip(held, weights[lo:hi], radiant[lo:hi]):
                    if is_radiant:
                        rad_s += rating * weight
                    else:
                        dire_s += rating * weight
                th = rad_s / dire_s if dire_s != 0 else None
                pool = _stake(th, pr_skews[i], params)
                for player, rating, share in zip(line_up, held, shares[lo:hi]):
                    ratings[player] = rating + pool * share
                before += held
                if with_names:
                    called += [names.get(player) for player in line_up]
                strengths.append((rad_s, dire_s, th, pool))
            if not strengths:
                continue
            is_game = batch.column("kind").to_numpy() == _GAME_KIND
            played = is_game[game]
            rated = np.repeat(np.arange(len(strengths)), sizes[is_game])
            per_game = [pa.array(values, pa.float64()).take(pa.array(rated)) for values in zip(*strengths)]
            delta = per_game[3].to_numpy() * signed[played]
            held = np.array(before)
            mask, of_game = pa.array(played), pa.array(game[played])
            arrays = {name: batch.column(name).take(of_game) for name in ("league_id", "match_id", "finished_at", "pr_skew")}
            arrays |= dict(zip(("radiant_strength", "dire_strength", "th_skew", "pool"), per_game))
            arrays |= {"delta": pa.array(delta), "rating_before": pa.array(held), "rating_after": pa.array(held + delta)}
            named = {
                "player_id": "p_id", "is_radiant": "p_rad", "pos": "p_pos", "is_winner": "p_win",
                "carried": "p_carried", "ruined": "p_ruined",
            }
            arrays |= {name: players[column].filter(mask) for name, column in named.items()}
            arrays |= {"pos": arrays["pos"].cast(pa.int64()), "is_winner": arrays["is_winner"].cast(pa.int32())}
            # Start ratings have no values here, so nothing is left out.
            arrays |= {name: batch.column(name).flatten() for name in keep}
            arrays["name"] = pa.array(called, pa.string())
            yield pa.RecordBatch.from_arrays([arrays[c] for c in columns], names=columns)

    return fold


def replay_ratings(
    inputs: DataFrame,
    params: RatingParams = DEFAULT_PARAMS,
    initial: DataFrame | None = None,
    num_partitions: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replay games in (finished_at, match_id) order per league.

    inputs: one row per game and player with league_id, match_id, finished_at,
    player_id, is_radiant, pos, is_winner, carried, ruined, pr_skew. For the
    others see replay_games()."""
    return replay_games(line_ups(inputs, keep), params, initial, num_partitions, keep)


def replay_games(
    games: DataFrame,
    params: RatingParams = DEFAULT_PARAMS,
    initial: DataFrame | None = None,
    num_partitions: int | None = None,
    keep: Sequence[str] = (),
    names: DataFrame | None = None,
    follow: Follow | None = None,
) -> DataFrame:
    """Replay games (line_ups()) in (finished_at, match_id) order per league.

    initial: optional start ratings (league_id, player_id, rating); others
    start at params.start. keep: further values of the players that come out beside the
    ratings, which saves joining them to the history. names: league_id, player_id and
    name of all players, to add names. follow: what else to work out from the games in
    their order, while they pass by.

    Leagues are independent, so they are spread over tasks by hash; one
    league's fold is one sequential task, streamed in Arrow batches, whose
    memory holds that league's ratings only.
    """
    stream = games_for_replay(games, keep)
    if initial is not None:
        stream = stream.unionByName(seeds_for_replay(initial), allowMissingColumns=True)
    if names is not None:
        stream = stream.unionByName(seeds_for_replay(names), allowMissingColumns=True)
    parted = (
        stream.repartition(num_partitions, "league_id")
        if num_partitions
        else stream.repartition("league_id")
    )
    ordered = parted.sortWithinPartitions("league_id", "kind", "finished_at", "match_id")
    ship_by_value(sys.modules[__name__])
    values = games.schema["players"].dataType.elementType
    fields = [*HISTORY_SCHEMA.fields, *[values[name] for name in keep]]
    if names is not None:
        fields.append(T.StructField("name", T.StringType()))
    fold = _make_fold(params, keep, names is not None)
    if follow is None:
        return ordered.mapInArrow(fold, T.StructType(fields))
    return ordered.mapInArrow(lambda batches: follow.run(fold(batches)), T.StructType([*fields, *follow.fields]))


def current_ratings(history: DataFrame) -> DataFrame:
    """Each player's rating after their latest game per league, exact and as
    shown, with their game count and last game time."""
    last = F.struct("finished_at", "match_id")
    return history.groupBy("league_id", "player_id").agg(
        F.max_by("rating_after", last).alias("rating"),
        F.count(F.lit(1)).alias("games"),
        F.max("finished_at").alias("last_played"),
    ).select(
        "league_id", "player_id", "rating", shown(F.col("rating")).alias("rating_shown"),
        "games", "last_played",
    )


def ratings_at(history: DataFrame, cutoff: str) -> DataFrame:
    """Saved state at a cutoff: each player's rating_after of their last game
    finishing before it, per league."""
    before = history.where(F.col("finished_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return before.groupBy("league_id", "player_id").agg(
        F.max_by("rating_after", F.struct("finished_at", "match_id")).alias("rating")
    )


def first_changes(inputs: DataFrame, history: DataFrame) -> DataFrame:
    """Per league the first game, in replay order, that only one of inputs and
    history has: new since the history was saved, late ones included, or no
    longer valid. Returns league_id, cut_time, cut_id; unchanged leagues have
    no row."""
    game = ["league_id", "finished_at", "match_id"]
    now, saved = inputs.select(*game).distinct(), history.select(*game).distinct()
    changed = now.join(saved, game, "left_anti").union(saved.join(now, game, "left_anti"))
    first = F.min(F.struct("finished_at", "match_id"))
    return changed.groupBy("league_id").agg(first.alias("cut")).select(
        "league_id", F.col("cut.finished_at").alias("cut_time"), F.col("cut.match_id").alias("cut_id")
    )


def replay_changes(
    inputs: DataFrame, history: DataFrame, cuts: DataFrame, params: RatingParams = DEFAULT_PARAMS,
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """History rows that stay, and the replay of each league in cuts
    (first_changes()) from its cut on, starting from the ratings its players
    had there."""
    redone = F.struct("finished_at", "match_id") >= F.struct("cut_time", "cut_id")
    marked = history.join(cuts, "league_id", "left")
    kept = marked.where(F.col("cut_time").isNull() | ~redone)
    last = F.struct("finished_at", "match_id")
    start = kept.where("cut_time is not null").groupBy("league_id", "player_id").agg(
        F.max_by("rating_after", last).alias("rating")
    )
    later = inputs.join(cuts, "league_id").where(redone)
    return kept.drop("cut_time", "cut_id"), replay_ratings(later, params, start, num_partitions)


def replay_in_slices(
    inputs: DataFrame, starts: Sequence[str], params: RatingParams = DEFAULT_PARAMS
) -> DataFrame:
    """replay_ratings() in slices of time that begin at starts (ascending; what
    is earlier makes the first slice).

    Each slice is written before the next one begins with the ratings reached, so
    that a lost executor costs a league one slice and not its whole history.
    """
    bounds = [None, *starts, None]
    parts, ratings = [], None
    for start, end in zip(bounds, bounds[1:]):
        rows = inputs
        if start is not None:
            rows = rows.where(F.col("finished_at") >= F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            rows = rows.where(F.col("finished_at") < F.lit(end).cast("timestamp_ntz"))
        part = stored(replay_ratings(rows, params, ratings))
        parts.append(part)
        if end is not None:
            reached = current_ratings(part).select("league_id", "player_id", "rating")
            if ratings is not None:
                idle = ratings.join(reached, ["league_id", "player_id"], "left_anti")
                reached = reached.unionByName(idle)
            ratings = stored(reached)
    return reduce(DataFrame.unionByName, parts)
