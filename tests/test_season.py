"""The job from match logs to the leaderboard, judged teams, compared sides and ids
given out batch by batch."""

import itertools
import random

import pytest

from rankforge.operators import reports


def _score(team):
    return sum(r * (2.25 - k / 4) for k, r in enumerate(sorted(team, reverse=True), 1))


def test_sides_are_compared_per_game(spark):
    rows = spark.createDataFrame(
        [(m, side, 2 * m + int(side), 1000 * m) for m in (1, 2) for side in (True, False) for _ in range(5)],
        "match_id long, is_radiant boolean, death long, net_worth long",
    )
    matches = spark.createDataFrame([(1, 30, 10), (2, 20, 40)], "match_id long, radiant_kills long, dire_kills long")
    games = spark.createDataFrame(
        [(7, 1, 1, 90.0, 80.0), (7, 2, 1, 70.0, 100.0)],
        "league_id long, match_id long, radiant_won int, radiant_strength double, dire_strength double",
    )
    got = reports.side_comparison(rows, matches, games).orderBy("row_no")
    assert [(r.league_id, r.row_no, r.measure, r.radiant, r.dire) for r in got.collect()] == [
        (7, 1, "win_rate", 1.0, 0.0), (7, 2, "kills", 25.0, 25.0), (7, 3, "deaths", 20.0, 15.0),
        (7, 4, "net_worth", 7500.0, 7500.0), (7, 5, "strength", 80.0, 90.0),
    ]
