"""Report rules on a few hand-built games, with results worked out by hand."""

from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rankforge.functions.columns import shown
from rankforge.operators import forecast, quality, rating, records, reports, scoring
from rankforge.plans import rating as rating_jobs
from rankforge.plans.core import MatchPipeline

DAY = datetime(2024, 3, 1, 12)


def make_store(spark, games, poor=()):
    """Five against five: players 1-5 are Radiant, 6-10 Dire. games maps match_id
    to (days after DAY, radiant_won); poor holds (match_id, player_id) without gold."""
    matches = [(m, 1, 1800, 30, 20, won, DAY + timedelta(days=d), DAY) for m, (d, won) in games.items()]
    results = [
        (p, 0 if (m, p) in poor else 10_000 + 100 * p, p, 3, 4, m, p <= 5, (p - 1) % 5 + 1, p, 1)
        for m in games for p in range(1, 11)
    ]
    return SimpleNamespace(
        matches=spark.createDataFrame(
            matches, "match_id long, league_id long, duration_sec long, radiant_kills long, dire_kills long, "
            "radiant_won boolean, finished_at timestamp_ntz, loaded_at timestamp_ntz"),
        results=spark.createDataFrame(
            results, "player_id long, net_worth long, kill long, death long, assist long, match_id long, "
            "is_radiant boolean, pos long, hero_id long, league_id long"),
        players=spark.createDataFrame([(p, f"P{p}") for p in range(1, 11)], "user_id long, name string"),
    )


@pytest.fixture(scope="module")
def store(spark):
    return make_store(spark, {1: (0, True), 2: (1, True), 3: (2, False)}, poor={(2, 1), (1, 6)})


def test_shown_keeps_null_and_truncates(spark):
    values = [(None,), (float("nan"),), (57.99999999999,), (-1.9,), (float("inf"),)]
    got = [r[0] for r in spark.createDataFrame(values, "x double").select(shown(F.col("x"))).collect()]
    assert got[:4] == [None, None, 58, -1] and got[4] > 9e18


def test_a_missing_share_stays_out_of_facts_and_extremes(store):
    pipeline = MatchPipeline(None, None, store=store)
    facts = {(r.match_id, r.player_id): r for r in pipeline.facts.collect()}
    assert len(facts) == 30
    blank = {key for key, row in facts.items() if row.ruined is None}
    assert blank == {(2, 1), (1, 6)}
    assert all(row.ruined >= 0 for key, row in facts.items() if key not in blank)


def test_streaks_follow_time(store):
    runs = MatchPipeline(None, None, store=store).labelled.where("player_id = 1").orderBy("finished_at")
    assert [r.is_winner for r in runs.collect()] == [1, 1, 0]


def test_validation_names_what_is_broken(spark, store):
    short = store.results.where("not (match_id = 3 and player_id = 10)")
    checked = {r.match_id: r.is_valid for r in quality.validate_games(store.matches, short, store.players).collect()}
    assert checked == {1: True, 2: True, 3: False}


def test_games_recorded_twice_have_equal_lineups(spark):
    twice = make_store(spark, {5: (0, True), 7: (0, True), 8: (1, True)})
    other = make_store(spark, {9: (0, True)})
    results = twice.results.union(other.results.withColumn("is_radiant", ~F.col("is_radiant")))
    mapping = quality.dedupe_matches(twice.matches.union(other.matches), results)
    assert {r.match_id: r.canonical_match_id for r in mapping.collect()} == {5: 5, 7: 5, 8: 8, 9: 9}


def test_active_players_are_exact_in_small_months(spark):
    months = make_store(spark, {m: (31 * m, True) for m in range(200)})
    rows = months.results.withColumn("player_id", F.col("player_id") + 1000 * F.col("match_id"))
    counted = reports.active_players_approx(rows, months.matches).collect()
    assert all(r.active_players == 10 * r.games for r in counted)


def test_only_a_first_game_is_a_debut(store):
    features = forecast.pregame_features(MatchPipeline(None, None, store=store).history)
    debuts = {r.match_id: (r.radiant_debuts, r.dire_debuts) for r in features.collect()}
    assert debuts == {1: (5, 5), 2: (0, 0), 3: (0, 0)}


def test_a_first_game_scored_by_tables_equals_the_replay(spark, store):
    """Strength, pool and deltas from a table of ratings give what the replay gives."""
    pipeline = MatchPipeline(None, None, store=store)
    rows = pipeline.rated_rows.where("match_id = 1")
    nobody = spark.createDataFrame([], "league_id long, player_id long, rating double")
    strength = rating.team_strength(rows, nobody).join(rows.select("match_id", "pr_skew").distinct(), "match_id")
    pools = strength.withColumn("pool", rating.pool_column(F.col("th_skew"), F.col("pr_skew")))
    first = pools.first()
    # Five players of 500 with weights 2, 1.75, 1.5, 1.25 and 1 a side; 30 kills to 20 in half an hour.
    assert (first.radiant_strength, first.dire_strength, first.th_skew) == (3750, 3750, 1)
    assert first.pr_skew == pytest.approx(1.5**3) and first.pool == pytest.approx(50 * 3.375**0.2)
    deltas = {r.player_id: r.delta for r in rating.rating_deltas(rows, pools).collect()}
    replayed = {r.player_id: r.delta for r in pipeline.history.where("match_id = 1").collect()}
    assert deltas == pytest.approx(replayed) and sum(deltas.values()) == pytest.approx(0)


def test_extremes_of_each_position(store):
    season = MatchPipeline(None, None, store=store).season(2024)
    facts = season.collect()
    extremes = records.position_extremes(season).collect()
    assert len(extremes) == 5 * len(records.METRICS)
    for r in extremes:
        values = [f[r.metric] for f in facts if f.pos == r.pos and f[r.metric] is not None]
        assert (r.min_value, r.max_value) == (min(values, default=None), max(values, default=None))


def test_merged_spellings_and_repeated_games(spark, store):
    """Players 3 and 12 are one person, who is on both sides of game 3; empty names are nobody."""
    players = store.players.where("user_id <> 3").union(
        spark.createDataFrame([(3, "Ann"), (12, "aNN"), (13, ""), (14, ""), (15, None)], store.players.schema))
    other = F.when((F.col("match_id") == 3) & (F.col("player_id") == 8) | (F.col("match_id") == 2) & (F.col("player_id") == 3), 12)
    results = store.results.withColumn("player_id", other.otherwise(F.col("player_id")).cast("long"))
    merged = quality.merged_players(players)
    assert [tuple(r) for r in merged.collect()] == [(12, 3)]
    rewritten, left = quality.merge_players(results, players, merged)
    assert {r.user_id for r in left.collect()} == {*range(1, 11), 13, 14, 15}
    valid = {r.match_id: r.is_valid for r in quality.validate_games(store.matches, rewritten, left).collect()}
    assert valid == {1: True, 2: True, 3: False}


def test_corrected_ratings_keep_the_league_mean(spark, small_store):
    rows = rating_jobs.corrected_ratings(spark, small_store).collect()
    leagues = {}
    for r in rows:
        leagues.setdefault(r.league_id, []).append(r.rating)
        assert r.merged_ids == sorted(r.merged_ids) and r.player_id not in r.merged_ids
    assert all(sum(v) / len(v) == pytest.approx(500) for v in leagues.values())


def test_catching_up_gives_the_whole_history(spark, small_store):
    """The saved rows that stay and those rated now make up the history of all games."""
    whole = {(r.match_id, r.player_id): r for r in rating_jobs.rating_history(spark, small_store).collect()}
    changed = rating_jobs.rating_catch_up(spark, small_store).collect()
    first = {}
    for r in changed:
        row = whole[r.match_id, r.player_id]
        assert (r.rating_before, r.rating_after) == pytest.approx((row.rating_before, row.rating_after))
        if r.is_new:
            first[r.league_id] = min(first.get(r.league_id, (row.finished_at, r.match_id)), (row.finished_at, r.match_id))
    later = {k for k, r in whole.items() if r.league_id in first and (r.finished_at, r.match_id) >= first[r.league_id]}
    assert {(r.match_id, r.player_id) for r in changed} == later and 0 < len(later) < len(whole)


def test_stats_come_with_the_replay(store):
    pipeline = MatchPipeline(None, None, store=store)
    row = pipeline.played.where("match_id = 2 and player_id = 1").first()
    assert (row.kill, row.assist, row.death, row.net_worth) == (1, 4, 3, 0)
    fact = pipeline.facts.where("match_id = 2 and player_id = 1").first()
    assert (fact.name, fact.kill, fact.networth, fact.winstreak, fact.losestreak) == ("P1", 1, 0, 2, None)


def test_names_reach_the_rows_of_their_match(spark):
    rows = spark.createDataFrame([(1, 1, 5), (1, 1, 6), (1, 2, 7), (2, 1, 8), (2, 3, 9)], "match_id long, player_id long, kill long")
    players = spark.createDataFrame([(1, "A"), (2, None)], "user_id long, name string")
    for line_ups in (None, rows.union(rows)):
        found = scoring.with_names(rows, players, line_ups).collect()
        assert {tuple(r) for r in found} == {(1, 1, 5, "A"), (1, 1, 6, "A"), (1, 2, 7, None), (2, 1, 8, "A")}
        assert len(found) == 4


def test_scored_games_are_the_valid_ones_with_the_shares_of_the_plain_steps(spark, small_store):
    p = MatchPipeline(spark, small_store)
    plain = p.scored.join(p.valid_ids, "match_id", "left_semi")
    columns = ["match_id", "player_id", "league_id", "is_radiant", "is_winner", "carried", "ruined"]

    def values(rows):
        return {r[:2]: (*r[2:5], *[x and round(x, 9) for x in r[5:]]) for r in rows.select(*columns).collect()}

    # Exact repeats of result rows change nothing.
    store = SimpleNamespace(matches=p.store.matches, results=p.store.results.union(p.store.results), players=p.store.players)
    found = MatchPipeline(spark, None, store=store).scored_valid
    assert values(found) == values(plain)
    assert found.count() == plain.count()
