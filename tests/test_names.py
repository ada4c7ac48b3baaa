"""Name suggestions against a comparison of all pairs, on made-up names."""

import random

from rankforge.operators import names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def mutated(rng, name):
    for _ in range(rng.randrange(4)):
        i = rng.randrange(len(name) + 1)
        name = name[:i] + rng.choice(["", "a", "Ж", "😀", "_"]) + name[i + rng.randrange(2) :]
    return name


def test_suggestions_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    word = lambda n: "".join(rng.choice("abcЖ +_A") for _ in range(n))
    known = [(rng.randrange(2), i, word(rng.choice([0, 1, 2, 4, 8, 13, 14, 15, 16, 17, 18, 19, 30, 200])))
             for i in range(300)]
    known += [(0, 900, None), (0, 901, "z" * 40), (1, 5, "Same"), (1, 4, "sAME")]
    typed = [(rng.randrange(2), mutated(rng, name or "x"), i) for i, (_, _, name) in enumerate(known)]
    typed += [(1, "same", -1), (0, "", -2), (0, None, -3), (7, "same", -4), (0, "z" * 42, -5), (0, "z" * 43, -6)]
    found = names.suggest_players(
        spark.createDataFrame(typed, "league_id long, name string, row int"),
        spark.createDataFrame(known, "league_id long, player_id long, name string"),
    ).collect()
    assert len(found) == len(typed)
    near = 0
    for r in found:
        pairs = [(edits(r.name.lower(), name.lower()), player)
                 for league, player, name in known if league == r.league_id and name and r.name]
        want = min([p for p in pairs if p[0] <= 2], default=(None, None))
        assert (r.distance, r.player_id) == want, r
        near += r.distance in (1, 2)
    assert near > 100


def test_unknown_names_are_counted_exactly(spark):
    typed = spark.createDataFrame([(1, "Ann"), (1, "ann"), (1, "ann"), (2, "ann"), (1, "")], "league_id long, name string")
    players = spark.createDataFrame([(1, "Ann"), (2, None)], "user_id long, name string")
    found = {tuple(r) for r in names.unknown_names(typed, players).collect()}
    assert found == {(1, "ann", 2), (2, "ann", 1), (1, "", 1)}
    assert names.unknown_names(typed.limit(0), players).count() == 0


def test_keys_are_never_sent_to_every_executor(spark, capsys):
    typed = spark.createDataFrame([(1, "Anna")], "league_id long, name string")
    known = spark.createDataFrame([(1, 1, "Ann")], "league_id long, player_id long, name string")
    names.suggest_players(typed, known).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "_key" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
