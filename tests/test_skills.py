"""Order-free skills against a dense Newton solution of made-up leagues."""

import random

import numpy as np
import pytest

from rankforge.operators.skills import order_free_skills


def dense_skills(games, players):
    """games: (winners, losers). Newton's method on the whole matrix, halving
    steps that don't bring the sum down."""
    x = np.zeros((len(games), len(players)))
    for row, (winners, losers) in zip(x, games):
        row[[players.index(p) for p in winners]] = 1
        row[[players.index(p) for p in losers]] = -1

    def total(s):
        return np.logaddexp(0, -x @ s).sum() + s @ s / 2

    s = np.zeros(len(players))
    for _ in range(100):
        lost = 1 / (1 + np.exp(x @ s))
        step = np.linalg.solve(np.eye(len(s)) + x.T @ (x * (lost * (1 - lost))[:, None]), x.T @ lost - s)
        while total(s + step) > total(s) + 1e-12:
            step /= 2
        s = s + step
    return s


# Rows that one task may solve: all leagues, only the single game, none.
@pytest.mark.parametrize("task_rows", [10_000, 10, 0])
def test_skills_equal_a_dense_solution(spark, task_rows):
    rnd = random.Random(3)
    leagues = {
        1: [(g[:5], g[5:]) for g in (sorted(rnd.sample(range(2, 30), 9) + [1], key=lambda p: p + 25 * rnd.random())
                                     for _ in range(150))],  # low numbers win more; player 1 is in every game
        2: [(list(range(5)), list(range(5, 10)))],           # a single game
        3: [(list(range(5)), list(range(5, 10)))] * 60,      # one side always wins
    }
    rows, match_id = [], 0
    for league, games in leagues.items():
        for winners, losers in games:
            match_id += 1
            rows += [(league, match_id, p, int(p in winners)) for p in [*winners, *losers]]
    rnd.shuffle(rows)
    played = spark.createDataFrame(rows, "league_id long, match_id long, player_id long, is_winner int")
    found = order_free_skills(played, task_rows=task_rows)
    got = {(r.league_id, r.player_id): r for r in found.collect()}
    for league, games in leagues.items():
        players = sorted({p for sides in games for side in sides for p in side})
        want = dense_skills(games, players)
        assert np.allclose([got[league, p].skill for p in players], want, atol=1e-5)
        assert sum(got[league, p].games for p in players) == 10 * len(games)
        assert abs(sum(got[league, p].skill for p in players)) < 1e-4
    assert len(got) == 29 + 10 + 10


def test_no_games_give_no_skills(spark):
    empty = spark.createDataFrame([], "league_id long, match_id long, player_id long, is_winner int")
    assert order_free_skills(empty).count() == 0
