"""Two invented games worked out by hand, run through the jobs from stored tables to
written results, and the rating tables updated when games arrive late."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rankforge.plans import quality, rating, reports, scoring
from rankforge.sources.tables import SCHEMAS

# match, player, Radiant, pos, net worth, kills, deaths, assists; then the
# expected carried and ruined shares, rating change and new rating.
ROWS = """
5 1 1 1 14200 6 7 5 0.195083 0.100391 -7.759255 492.240745
5 2 1 2 11050 3 9 6 0.156227 0.207122 -16.008589 483.991411
5 3 1 3 9800 5 6 4 0.211780 0.114853 -8.877072 491.122928
5 4 1 4 7300 3 8 10 0.239927 0.181464 -14.025495 485.974505
5 5 1 5 5600 1 11 9 0.196982 0.396170 -30.620213 469.379787
5 6 0 1 21900 11 3 12 0.193803 0.105945 14.979136 514.979136
5 7 0 2 19400 9 4 15 0.188049 0.164343 14.534437 514.534437
5 9 0 3 16750 14 5 9 0.209005 0.214074 16.154107 516.154107
5 8 0 4 10300 4 2 21 0.216012 0.134735 16.695684 516.695684
5 10 0 5 8150 2 4 24 0.193132 0.380903 14.927260 514.927260
9 1 1 1 23300 12 2 11 0.244118 0.036263 14.011593 506.252338
9 11 1 2 20100 8 5 16 0.197748 0.129732 11.350116 511.350116
9 12 1 3 15400 7 6 13 0.174778 0.229895 10.031722 510.031722
9 8 1 4 11900 3 3 22 0.219019 0.118708 12.571006 529.266691
9 13 1 5 9050 2 7 18 0.164337 0.485402 9.432399 509.432399
9 6 0 1 17600 7 6 6 0.196860 0.085467 -4.905552 510.073583
9 7 0 2 13900 5 8 9 0.194301 0.146190 -8.390872 506.143566
9 14 0 3 12200 6 7 7 0.216913 0.130548 -7.493066 492.506934
9 9 0 4 8400 4 10 8 0.193899 0.303014 -17.392067 498.762040
9 2 0 5 6700 1 9 12 0.198028 0.334779 -19.215279 464.776131
"""
SAMPLE = [[float(x) if "." in x else int(x) for x in line.split()] for line in ROWS.split("\n") if line]
FIRST, SECOND = datetime(2023, 3, 14), datetime(2023, 10, 2, 20, 40)
MATCHES = [(9, 1, 2640, 32, 23, True, SECOND, SECOND), (5, 1, 1980, 18, 40, False, FIRST, FIRST)]


def save(spark, folder, matches, results, n_players):
    tables = {
        "matches": matches,
        "player_results": results,
        "players": [(p, f"p{p}") for p in range(1, n_players + 1)],
        "heroes": [(1, "Ogre"), (2, "Lich")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    results = [
        (p, nw, k, d, a, m, bool(rad), pos, 1 if p == 8 else None, 1)
        for m, p, rad, pos, nw, k, d, a, *_ in SAMPLE
    ]
    # An exact repeat of a row counts once.
    return save(spark, tmp_path_factory.mktemp("store"), MATCHES, results + results[:1], 14)


def test_history_has_the_shares_and_ratings_worked_out(spark, store):
    got = {(r.match_id, r.player_id): r for r in rating.rating_history(spark, store).collect()}
    assert len(got) == len(SAMPLE)
    for m, p, *_, carried, ruined, delta, after in SAMPLE:
        row = got[m, p]
        assert (row.carried, row.ruined, row.delta, row.rating_after) == pytest.approx(
            (carried, ruined, delta, after), abs=2e-6)
    game = got[9, 8]
    assert (game.radiant_strength, game.dire_strength, game.th_skew, game.pr_skew, game.pool) == pytest.approx(
        (3755.351096, 3809.577581, 0.985766, 1.965004, 57.396836), abs=1e-6)


def test_match_report_truncates_each_number(spark, store):
    lines = reports.match_report(spark, store).collect()
    assert [r.match_id for r in lines] == [9] * 10 + [5] * 10
    assert [r.r for r in lines[:10]] == ["L"] * 5 + ["W"] * 5
    shown = {(r.match_id, r.player_id): tuple(r)[4:] for r in lines}
    assert shown[9, 8] == (
        "RAD", "49%", "98%", 57, "W", "p8", 4, 11900, "3/3/22", "11%", "21%", "516 -> 529", "+12")
    assert shown[5, 1] == ("RAD", "50%", "5%", 77, "L", "p1", 1, 14200, "6/7/5", "10%", "19%", "500 -> 492", "-7")


def test_line_ups_and_net_worth(spark, store):
    seen = scoring.opponents(spark, store).where("match_id = 5 and player_id = 1").first()
    assert [o.player_id for o in seen.opponents] == [6, 7, 8, 9, 10]
    side = scoring.team_net_worth(spark, store).where("match_id = 5 and is_radiant").first()
    assert (side.team_net_worth, side.n_rows) == (47950, 5)
    share = scoring.net_worth_share(spark, store).where("match_id = 5 and player_id = 1").first()
    assert share.nw_share == pytest.approx(14200 / 47950)
    usage = {r["name"]: (r.picks, r.wins, r.pick_share) for r in reports.hero_usage(spark, store).collect()}
    assert usage == {"Ogre": (2, 2, 1.0), "Lich": (0, 0, 0.0)}


def made_up_games(ids):
    """Games of two leagues, an hour apart in the order of their ids."""
    start = datetime(2023, 12, 31, 20)
    matches = [
        (m, m % 2 + 1, 1800 + 60 * m, 20 + m, 30, m % 3 == 0, start + timedelta(hours=m), start) for m in ids
    ]
    results = [
        (p, 9000 + 400 * p + 10 * m, (p * m) % 9, 1 + (p + m) % 7, p, m, (p + m) % 2 == 0, (p - 1) // 2 + 1, None,
         m % 2 + 1)
        for m in ids for p in range(1, 11)
    ]
    return matches, results


def test_updated_rating_tables_equal_a_full_run(spark, tmp_path):
    late, withdrawn = {4, 11, 12}, 13
    everything = range(1, 13)
    before = save(spark, tmp_path / "before", *made_up_games([m for m in range(1, 14) if m not in late]), 10)
    after = save(spark, tmp_path / "after", *made_up_games(everything), 10)
    saved, updated, full = (str(tmp_path / n) for n in ("saved", "updated", "full"))
    rating.write_rating_tables(spark, before, saved)
    rating.update_rating_tables(spark, after, saved, updated)
    rating.write_rating_tables(spark, after, full)
    for table, value in (("rating_history", "rating_after"), ("current_ratings", "rating")):
        rows = lambda out: sorted(
            (r[0], r[1], r[2], round(r[3], 9)) for r in spark.read.parquet(f"{out}/{table}")
            .select("league_id", "player_id", "match_id" if table == "rating_history" else "games", value).collect()
        )
        assert rows(updated) == rows(full)
    assert spark.read.parquet(f"{updated}/rating_history").where(F.col("match_id") == withdrawn).count() == 0


def test_ratings_of_many_leagues_are_written_to_few_files(spark, tmp_path):
    matches, results = made_up_games(range(1, 41))
    alone = lambda rows, match_at, league_at: [(*r[:league_at], r[match_at], *r[league_at + 1:]) for r in rows]
    folder = save(spark, tmp_path / "store", alone(matches, 0, 1), alone(results, 5, 9), 10)
    rating.write_rating_tables(spark, folder, str(tmp_path / "out"))
    written = tmp_path / "out" / "current_ratings"
    assert spark.read.parquet(str(written)).select("league_id").distinct().count() == 40
    assert len(list(written.rglob("*.parquet"))) <= 4


def test_broken_games_are_set_aside_with_their_reasons(spark, tmp_path):
    matches, results = made_up_games(range(1, 9))
    change = lambda row, at, value: (*row[:at], value, *row[at + 1:])
    broken = {1: (6, None), 2: (5, None), 3: (3, None), 4: (2, 0)}
    matches = [change(m, *broken[m[0]]) if m[0] in broken else m for m in matches]
    of_game = lambda m, p: next(i for i, r in enumerate(results) if (r[5], r[0]) == (m, p))
    results[of_game(5, 1)] = change(results[of_game(5, 1)], 7, 6)
    results[of_game(6, 1)] = change(results[of_game(6, 1)], 0, 99)
    results[of_game(7, 1)] = change(results[of_game(7, 1)], 2, None)
    results.append((1, 1, 1, 1, 1, 50, True, 1, None, 1))
    folder = save(spark, tmp_path / "store", matches, results, 10)
    quality.write_quality_tables(spark, folder, str(tmp_path / "out"))
    read = lambda name: spark.read.parquet(str(tmp_path / "out" / name))
    assert {r.match_id: r.issues for r in read("invalid_games").collect()} == {
        1: ["no_time"], 2: ["no_outcome"], 3: ["no_score"], 4: ["bad_duration"], 5: ["bad_pos"],
        6: ["unknown_player"], 7: ["missing_stat"],
    }
    assert [r.match_id for r in read("orphan_results").collect()] == [50]


def test_late_games_say_where_to_replay_from(spark, tmp_path):
    matches, results = made_up_games([2, 4, 6])
    loaded = {2: 30, 4: 10, 6: 20}
    matches = [(*m[:7], datetime(2024, 1, 1) + timedelta(hours=loaded[m[0]])) for m in matches]
    folder = save(spark, tmp_path / "store", matches, results, 10)
    [late] = quality.late_arrivals(spark, folder).collect()
    assert (late.match_id, late.lag_seconds, late.replay_from) == (2, 32 * 3600, late.finished_at)
