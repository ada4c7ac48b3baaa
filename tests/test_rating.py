"""The ordered rating replay against a plain Python loop over the same
made-up games, plus its invariants: zero-sum games, a league mean that stays
at the start rating, independence from partitioning, and resuming from
saved ratings."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rankforge.operators import rating
from rankforge.operators.rating import DEFAULT_PARAMS, RatingParams
from rankforge.plans import rating as rating_jobs

INPUT_SCHEMA = (
    "league_id bigint, match_id bigint, finished_at timestamp_ntz, player_id bigint, "
    "is_radiant boolean, pos bigint, is_winner int, carried double, ruined double, pr_skew double"
)


def make_games(seed=7, leagues=(1, 2), games_per_league=12, pool=14):
    rnd = random.Random(seed)
    rows, mid = [], 0
    t0 = dt.datetime(2023, 1, 1, 12, 0)
    for league in leagues:
        for g in range(games_per_league):
            mid += 1
            # Two games of league 1 share a finish time: match_id breaks the tie.
            when = t0 + dt.timedelta(minutes=30 * (g // 2 if league == 1 else g))
            players = rnd.sample(range(1, pool + 1), 10)
            radiant_won = rnd.random() < 0.5
            pr_skew = [0.0, None, rnd.uniform(0.3, 3.0), rnd.uniform(0.3, 3.0)][g % 4]
            for side in (True, False):
                team = players[:5] if side else players[5:]
                carried = [rnd.random() for _ in team]
                ruined = [rnd.random() for _ in team]
                if g % 7 == 2:
                    ruined[0] = None  # one player without a ruined share
                cs = sum(carried)
                rs = sum(x for x in ruined if x is not None)
                for k, p in enumerate(team):
                    r = None if ruined[k] is None else ruined[k] / rs
                    if g % 5 == 3 and side:
                        r = None  # a whole side without one
                    rows.append((league, mid, when, 1000 * league + p, side, k + 1,
                                 int(side == radiant_won), carried[k] / cs, r, pr_skew))
    return rows


def brute_replay(rows, params=DEFAULT_PARAMS, initial=None):
    ratings = dict(initial or {})
    out = {}
    games = {}
    for r in rows:
        games.setdefault((r[0], r[2], r[1]), []).append(r)
    for (league, _, mid), members in sorted(games.items()):
        before = {r[3]: ratings.get((league, r[3]), params.start) for r in members}
        strength = {True: 0.0, False: 0.0}
        for r in members:
            strength[r[4]] += before[r[3]] * (2.25 - r[5] / 4)
        th = strength[True] / strength[False] if strength[False] else None
        pr = members[0][9]
        good = [x for x in (th, pr) if x is not None and x > 0]
        if len(good) < 2:
            stake = params.fallback_pool
        else:
            stake = params.base_pool * (max(good) / min(good)) ** params.exponent
            stake = stake if params.cap is None else min(stake, params.cap)
        for won in (0, 1):
            side = [r for r in members if r[6] == won]
            shares = [r[7] if won else r[8] for r in side]
            if all(s is None for s in shares):
                shares = [1 / len(side)] * len(side)
            for r, s in zip(side, shares):
                d = stake * (s or 0.0) * (1 if won else -1)
                ratings[(league, r[3])] = before[r[3]] + d
                out[(mid, r[3])] = (before[r[3]], d, before[r[3]] + d, stake)
    return out


@pytest.fixture(scope="module")
def rows():
    return make_games()


@pytest.mark.parametrize("params", [DEFAULT_PARAMS, RatingParams(exponent=0.3, cap=None)])
def test_replay_matches_plain_loop(spark, rows, params):
    inputs = spark.createDataFrame(rows, INPUT_SCHEMA)
    got = {
        (r.match_id, r.player_id): (r.rating_before, r.delta, r.rating_after, r.pool)
        for r in rating.replay_ratings(inputs, params).collect()
    }
    want = brute_replay(rows, params)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-12, abs=1e-9), key


def test_games_are_zero_sum_and_means_stay_at_start(spark, rows):
    history = rating.replay_ratings(spark.createDataFrame(rows, INPUT_SCHEMA))
    sums = history.groupBy("match_id").agg(F.sum("delta").alias("s")).collect()
    assert all(abs(r.s) < 1e-9 for r in sums)
    means = rating.current_ratings(history).groupBy("league_id").agg(
        F.avg("rating").alias("m")).collect()
    assert all(abs(r.m - 500.0) < 1e-9 for r in means)


def test_replay_does_not_depend_on_partitions_or_row_order(spark, rows):
    shuffled = list(rows)
    random.Random(3).shuffle(shuffled)
    a = rating.replay_ratings(spark.createDataFrame(rows, INPUT_SCHEMA), num_partitions=1)
    b = rating.replay_ratings(spark.createDataFrame(shuffled, INPUT_SCHEMA).repartition(5),
                              num_partitions=7)
    key = ["match_id", "player_id"]
    assert sorted(a.select(*key, "rating_after").collect()) == sorted(
        b.select(*key, "rating_after").collect())


def test_resume_from_saved_ratings_equals_full_replay(spark, rows):
    full = rating.replay_ratings(spark.createDataFrame(rows, INPUT_SCHEMA))
    cutoff = "2023-01-01 14:00:00"
    saved = rating.ratings_at(full, cutoff)
    later = spark.createDataFrame(rows, INPUT_SCHEMA).where(
        F.col("finished_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    resumed = rating.replay_ratings(later, initial=saved)
    want = {(r.match_id, r.player_id): r.rating_after
            for r in full.where(F.col("finished_at") >= F.lit(cutoff).cast("timestamp_ntz")).collect()}
    got = {(r.match_id, r.player_id): r.rating_after for r in resumed.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-9) for k, v in want.items())


def test_replay_in_slices_equals_one_replay(spark, rows):
    inputs = spark.createDataFrame(rows, INPUT_SCHEMA)
    want = {(r.match_id, r.player_id): r.rating_after for r in rating.replay_ratings(inputs).collect()}
    times = sorted(r.finished_at for r in inputs.select("finished_at").distinct().collect())
    starts = [str(times[len(times) * i // 4]) for i in (1, 2, 3)]
    sliced = rating.replay_in_slices(inputs, starts).collect()
    assert len(sliced) == len(want)
    assert {(r.match_id, r.player_id): r.rating_after for r in sliced} == pytest.approx(want)


@pytest.mark.parametrize("history", [rating_jobs.rating_history, rating_jobs.rating_history_published_formula])
def test_a_history_is_not_written_before_it_is_read(spark, small_store, history):
    assert "MapInArrow" in history(spark, small_store)._jdf.queryExecution().executedPlan().toString()
