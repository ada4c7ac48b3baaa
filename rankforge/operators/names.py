"""Suggest registered players for names that were typed wrong.

Comparing every typed name with every player of a league grows with the product of
both. Instead both are indexed under keys that two names within two edits of each
other must share, so a plain equi-join on league and key finds all such pairs, and
only these are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions.storage import stored

EDITS = 2
# Names up to this length are indexed under what is left without any two of their
# characters, about length squared over two keys; longer ones under their thirds.
SHORT = 16


def _without_one(name: Column) -> Column:
    n = F.char_length(name)
    cut = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, n))
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), cut)).otherwise(F.array().cast("array<string>"))


def _short_keys(name: Column) -> Column:
    """What is left of a name without up to two characters. Two names within two
    edits have one such rest in common: drop what the edits touch."""
    one = _without_one(name)
    rests = F.array_distinct(F.concat(F.array(name), one, F.flatten(F.transform(one, _without_one))))
    return F.transform(rests, lambda rest: F.xxhash64(F.lit(-1), rest))


def _third(name: Column, length: Column, k: Column, shift: Column | int = 0) -> Column:
    """Key of the k-th third of names of this length, read shift characters further on."""
    first, after = F.floor(k * length / 3), F.floor((k + 1) * length / 3)
    text = F.substring(name, (first + shift + 1).cast("int"), (after - first).cast("int"))
    return F.xxhash64(k + 3 * length, text)


def _long_keys(name: Column) -> Column:
    return F.transform(F.array(*map(F.lit, range(3))), lambda k: _third(name, F.char_length(name), k))


def _long_probes(name: Column) -> Column:
    """The keys that a name within two edits may have: these leave one third whole
    and move it by at most two characters."""
    near = [F.lit(i) for i in range(-EDITS, EDITS + 1)]
    n = F.char_length(name)
    return F.flatten(F.transform(F.array(*near), lambda more: F.flatten(
        F.transform(F.array(*map(F.lit, range(3))), lambda k: F.transform(
            F.filter(F.array(*near), lambda shift: F.floor(k * (n + more) / 3) + shift >= 0),
            lambda shift: _third(name, n + more, k, shift),
        ))
    )))


def suggest_players(typed: DataFrame, candidates: DataFrame) -> DataFrame:
    """The nearest candidate of the same league for each typed name, within two edits.

    typed: league_id, name and any further columns, which stay. candidates:
    league_id, player_id, name. Adds player_id and distance: the fewest characters
    to insert, delete or replace, letter case aside; of equals the lowest player_id
    wins. Both are NULL if nobody is near enough or the typed name is empty or NULL.
    """
    folded = F.lower("name").alias("_folded")
    known = stored(
        candidates.where("name <> ''").groupBy("league_id", folded).agg(F.min("player_id").alias("player_id"))
    )
    asked = stored(typed.where("name <> ''").select("league_id", folded).distinct())
    same = ["league_id", "_folded"]
    exact = asked.join(known, same).withColumn("distance", F.lit(0))

    name, n = F.col("_folded"), F.char_length("_folded")
    none = F.array().cast("array<bigint>")
    probes = F.when(n <= SHORT, _short_keys(name)).otherwise(_long_probes(name))
    keys = F.concat(
        F.when(n <= SHORT + EDITS, _short_keys(name)).otherwise(none),
        F.when(n > SHORT - EDITS, _long_keys(name)).otherwise(none),
    )
    left = asked.join(known, same, "left_anti").select(*same, F.explode(F.array_distinct(probes)).alias("_key"))
    right = known.select("league_id", F.col("_folded").alias("_known"), "player_id", F.explode(keys).alias("_key"))
    distance = F.levenshtein("_folded", "_known", EDITS)
    # The keys are many times larger than the names that they come from, by which
    # Spark would judge whether to send them all to every executor.
    near = (
        left.join(right.hint("merge"), ["league_id", "_key"])
        .select(*same, distance.alias("distance"), "player_id")
        .where("distance >= 0")
        .groupBy(*same)
        .agg(F.min(F.struct("distance", "player_id")).alias("_best"))
        .select(*same, "_best.player_id", "_best.distance")
    )
    found = exact.select(*same, "player_id", "distance").unionByName(near)
    return typed.withColumn("_folded", F.lower("name")).join(found, same, "left").drop("_folded")


def unknown_names(typed: DataFrame, players: DataFrame) -> DataFrame:
    """Each league's typed names that no player bears exactly, and how many times
    each was typed."""
    counted = typed.groupBy("league_id", "name").agg(F.count(F.lit(1)).alias("times"))
    return counted.join(players.select("name"), "name", "left_anti").select("league_id", "name", "times")


def league_players(results: DataFrame, players: DataFrame) -> DataFrame:
    """The named players of each league: league_id, player_id, name."""
    seen = results.select("league_id", "player_id").distinct()
    return seen.join(players.select(F.col("user_id").alias("player_id"), "name"), "player_id")
