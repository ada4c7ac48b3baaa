"""Skills estimated from all games of a league at once.

The skills s of a league minimise

    sum over games of ln(1 + exp(-d))  +  sum over players of s^2 / 2,

where d is the sum of the winners' skills minus that of the losers. The sum is
strictly convex, so there is one answer whatever the order of the games.

Leagues are solved by Newton's method. Each step's linear system is solved by
conjugate gradients, which needs only one pass over the games per iteration: players'
values go to their games, sums of games go back to their players.

Leagues are independent, so each is solved by itself in one task, many at a time.
A league too large for that is solved by passes of all tasks over its games; no league,
vector or matrix has to fit into one task then. What Spark's driver reads after such a
pass is one number: how far the worst league is from its solution.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.shipping import ship_by_value
from rankforge.functions.storage import materialize, stored

PLAYER = ["league_id", "player_id"]

# A league's skills are at most this far from the exact ones: the penalty s^2 / 2 gives
# the sum a curvature of at least 1, so the error is never longer than the gradient.
MAX_ERROR = 1e-5

# Each linear system is solved until its residual is this part of the gradient; the
# next Newton step makes up for the rest.
SYSTEM_ACCURACY = 0.1

# Rows (games times players) up to which one task solves a league. They take it about
# 100 bytes each.
TASK_ROWS = 10_000_000


def _wanted(distance: float, max_error: float) -> float:
    """The residual down to which a Newton step's linear system is solved."""
    return max(SYSTEM_ACCURACY * min(1.0, distance) * distance, max_error / 10)


def _solve_league(player: np.ndarray, game: np.ndarray, sign: np.ndarray, max_error: float) -> np.ndarray:
    """The skills of a league's players, numbered from 0 like its games. Each row says
    that player won (sign 1) or lost (-1) game."""
    n = player.max() + 1

    def margins(of_players: np.ndarray) -> np.ndarray:
        return np.bincount(game, sign * of_players[player])

    def sums(of_games: np.ndarray) -> np.ndarray:
        return np.bincount(player, sign * of_games[game], n)

    skill = np.zeros(n)
    while True:
        lost = 1.0 / (1.0 + np.exp(margins(skill)))
        residual = sums(lost) - skill
        distance = np.linalg.norm(residual)
        if distance <= max_error:
            return skill
        curvature = lost * (1.0 - lost)
        diagonal = np.bincount(player, curvature[game], n) + 1.0
        direction, step = residual / diagonal, np.zeros(n)
        wanted = _wanted(distance, max_error)
        while np.linalg.norm(residual) > wanted:
            bent = sums(curvature * margins(direction)) + direction
            before = residual @ (residual / diagonal)
            length = before / (direction @ bent)
            step += length * direction
            residual = residual - length * bent
            direction = residual / diagonal + residual @ (residual / diagonal) / before * direction
        # Shortened as in _moved().
        change = np.abs(margins(step)).max()
        skill += step * (np.log1p(change) / change if change > 0 else 1.0)


def _solved_in_tasks(signed: DataFrame, max_error: float) -> DataFrame:
    """league_id, player_id and skill, each league solved by one task."""
    ship_by_value(sys.modules[__name__])

    def solve(league: pa.Table) -> pa.Table:
        players, games = (league[c].combine_chunks().dictionary_encode() for c in ("player_id", "match_id"))
        skill = _solve_league(
            players.indices.to_numpy(), games.indices.to_numpy(), league["sign"].to_numpy(), max_error
        )
        ids = players.dictionary
        return pa.table({"league_id": pa.repeat(league["league_id"][0], len(ids)), "player_id": ids, "skill": skill})

    return signed.groupBy("league_id").applyInArrow(solve, "league_id long, player_id long, skill double")


def _sums_of_games(rows: DataFrame, state: DataFrame, **columns: str) -> DataFrame:
    """state's columns on every row of rows, and per name the game's sum of that
    column over the winners minus that over the losers."""
    game = Window.partitionBy("match_id")
    return rows.join(state, PLAYER).withColumns(
        {name: F.sum(F.col("sign") * F.col(column)).over(game) for name, column in columns.items()}
    )


def _chance_lost(margin: Column) -> Column:
    """1 / (1 + exp(margin)), the chance that the losers had."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(margin))


def _curvature(margin: Column) -> Column:
    return _chance_lost(margin) * _chance_lost(-margin)


def _gradient(rows: DataFrame, skills: DataFrame) -> DataFrame:
    """Start of a Newton step: per player the skill, the residual (the gradient with
    its sign turned), the diagonal of the curvature and a first direction."""
    games = _sums_of_games(rows, skills, margin="skill")
    return games.groupBy(*PLAYER).agg(
        F.first("skill").alias("skill"),
        (F.sum(F.col("sign") * _chance_lost(F.col("margin"))) - F.first("skill")).alias("residual"),
        (F.sum(_curvature(F.col("margin"))) + 1).alias("diagonal"),
    ).withColumns({"direction": F.col("residual") / F.col("diagonal"), "step": F.lit(0.0)})


def _bent(rows: DataFrame, state: DataFrame) -> DataFrame:
    """state with the curvature applied to direction, as column bent."""
    games = _sums_of_games(rows, state, margin="skill", change="direction")
    bent = F.sum(F.col("sign") * _curvature(F.col("margin")) * F.col("change")) + F.first("direction")
    kept = [F.first(c).alias(c) for c in ("skill", "residual", "diagonal", "direction", "step")]
    return games.groupBy(*PLAYER).agg(*kept, bent.alias("bent"))


def _conjugate_step(state: DataFrame, wanted: float) -> DataFrame:
    """One iteration of conjugate gradients in every league whose residual is still
    longer than wanted."""
    r, q, d = F.col("residual"), F.col("bent"), F.col("diagonal")
    sums = state.groupBy("league_id").agg(
        F.sum(r * r / d).alias("rr"), F.sum(r * q / d).alias("rq"), F.sum(q * q / d).alias("qq"),
        F.sum(F.col("direction") * q).alias("pq"), F.sqrt(F.sum(r * r)).alias("distance"),
    )
    length = F.when(F.col("distance") > wanted, F.col("rr") / F.col("pq")).otherwise(0.0)
    left = F.greatest(F.lit(0.0), F.col("rr") - 2 * F.col("length") * F.col("rq") + F.col("length") ** 2 * F.col("qq"))
    leagues = sums.withColumn("length", length).select(
        "league_id", "length", F.when(F.col("rr") > 0, left / F.col("rr")).otherwise(0.0).alias("keep")
    )
    moved = state.join(leagues, "league_id").withColumns({
        "step": F.col("step") + F.col("length") * F.col("direction"),
        "residual": r - F.col("length") * q,
    })
    return moved.withColumn("direction", F.col("residual") / d + F.col("keep") * F.col("direction")).select(
        *PLAYER, "skill", "residual", "diagonal", "direction", "step"
    )


def _longest(state: DataFrame) -> float:
    """The length of the residual in the league where it is longest."""
    per_league = state.groupBy("league_id").agg(F.sqrt(F.sum(F.col("residual") ** 2)).alias("length"))
    return per_league.agg(F.max("length")).first()[0] or 0.0


def _moved(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Skills after the Newton step, shortened where it is long.

    If a step changes no game's margin by more than c, the part ln(1 + c) / c of it
    always brings the sum down; for short steps that is nearly the whole step."""
    change = F.max(F.abs("change")).alias("change")
    leagues = _sums_of_games(rows, state.select(*PLAYER, "step"), change="step").groupBy("league_id").agg(change)
    part = F.when(F.col("change") > 0, F.log1p("change") / F.col("change")).otherwise(1.0)
    return state.join(leagues, "league_id").select(*PLAYER, (F.col("skill") + part * F.col("step")).alias("skill"))


def _solved_by_passes(signed: DataFrame, max_error: float) -> DataFrame:
    """league_id, player_id and skill, all leagues solved together by all tasks."""
    rows = materialize(signed.repartition("match_id").sortWithinPartitions("match_id"))
    skills = rows.select(*PLAYER).distinct().withColumn("skill", F.lit(0.0))
    while True:
        state = stored(_gradient(rows, skills))
        distance = _longest(state)
        if distance <= max_error:
            return state.select(*PLAYER, "skill")
        wanted = _wanted(distance, max_error)
        while distance > wanted:
            state = _conjugate_step(stored(_bent(rows, state)), wanted)
            distance = _longest(state)
        skills = stored(_moved(rows, state))


def order_free_skills(games: DataFrame, max_error: float = MAX_ERROR, task_rows: int = TASK_ROWS) -> DataFrame:
    """Each player's skill per league: league_id, player_id, skill, games.

    games: one row per game and player with league_id, match_id, player_id and
    is_winner (1 or 0). Within a league the skills add up to 0, and the distance
    to the exact ones (root of the summed squares) is at most max_error. Leagues of
    more than task_rows rows are solved by all tasks together."""
    signed = games.select(*PLAYER, "match_id", F.when(F.col("is_winner") == 1, 1.0).otherwise(-1.0).alias("sign"))
    played = signed.groupBy(*PLAYER).agg(F.count(F.lit(1)).alias("games"))
    large = stored(signed.groupBy("league_id").count().where(F.col("count") > task_rows).select("league_id"))
    if large.isEmpty():
        skills = _solved_in_tasks(signed, max_error)
    else:
        skills = _solved_in_tasks(signed.join(large, "league_id", "left_anti"), max_error).unionByName(
            _solved_by_passes(signed.join(large, "league_id", "left_semi"), max_error)
        )
    return skills.join(played, PLAYER)
