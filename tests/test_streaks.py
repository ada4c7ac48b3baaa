"""Streaks and form against plain loops over made-up histories."""

import datetime as dt
import random
from itertools import groupby

import pyarrow as pa
import pytest
from rankforge.plans.core import MatchPipeline

START = dt.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def histories():
    """Games of made-up players: many in a month, one in many months, long runs, equal times."""
    rng, rows = random.Random(7), []
    for player in range(40):
        rating, hours, luck = 500.0, rng.choice([1, 20, 500, 3000]), rng.choice([0.1, 0.5, 0.95, 1.0])
        at = START
        for match in range(rng.choice([1, 2, 9, 10, 11, 60, 200])):
            at += dt.timedelta(hours=rng.randrange(2 * hours))
            won = int(rng.random() < luck)
            after = rating + rng.uniform(1, 9) * (1 if won else -1)
            rows.append((player % 3, player, player * 1000 + match, at, won, rating, after))
            rating = after
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def history(spark, histories):
    schema = ("league_id long, player_id long, match_id long, finished_at timestamp_ntz, is_winner int, "
              "rating_before double, rating_after double")
    return spark.createDataFrame(histories, schema)


def timelines(rows):
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[3], r[2]))
    return [list(games) for _, games in groupby(ordered, lambda r: r[:2])]


def test_facts_come_from_the_replay_without_a_shuffle_by_player_and_year(spark, small_store):
    plan = MatchPipeline(spark, small_store).season(2024)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
    assert "year#" not in plan
