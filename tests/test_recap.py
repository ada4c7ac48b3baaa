"""Season recaps against a plain count over made-up games."""

import random
from collections import Counter
from datetime import datetime, timedelta

from rankforge.operators.recap import season_recap


def test_recap_equals_a_plain_count(spark):
    rnd = random.Random(11)
    games, picks = [], {}
    for m in range(25):
        players = rnd.sample(range(1, 14), 10)
        won = rnd.random() < 0.6
        when = datetime(2024, 1, 1) + timedelta(days=9 * (m // 2))
        for i, p in enumerate(players):
            games.append((1, m, when, p, i < 5, int((i < 5) == won), float(rnd.randint(1, 3)) * (1 if (i < 5) == won else -1)))
            if rnd.random() < 0.7 and p != 13:
                picks[m, p] = rnd.randint(1, 3)
    history = spark.createDataFrame(
        games, "league_id long, match_id long, finished_at timestamp_ntz, player_id long, is_radiant boolean, "
        "is_winner int, delta double")
    heroes = spark.createDataFrame([(*k, h) for k, h in picks.items()], "match_id long, player_id long, hero_id long")
    got = {r.player_id: r.asDict() for r in season_recap(history, heroes).collect()}

    def top(values):
        counts = Counter(values)
        return min(counts, key=lambda v: (-counts[v], v)) if counts else None

    assert sorted(got) == sorted({g[3] for g in games})
    for p, row in got.items():
        mine = sorted((g for g in games if g[3] == p), key=lambda g: (g[2], g[1]))
        run = longest = 0
        for g in mine:
            run = run + 1 if g[5] else 0
            longest = max(longest, run)
        met = [(g, o) for g in mine for o in games if o[1] == g[1] and o[3] != p]
        assert row == {
            "league_id": 1, "player_id": p, "games": len(mine), "wins": sum(g[5] for g in mine),
            "rating_change": sum(g[6] for g in mine), "best_match_id": max(mine, key=lambda g: (g[6], g[2], g[1]))[1],
            "win_run": longest, "hero_id": top(picks[g[1], p] for g in mine if (g[1], p) in picks),
            "partner_id": top(o[3] for g, o in met if g[5] and o[4] == g[4]),
            "rival_id": top(o[3] for g, o in met if not g[5] and o[4] != g[4]),
        }
