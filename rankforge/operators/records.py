"""Season records per league and position: who holds the best and worst of
nine metrics, as long tables, a wide board and two highlight boards.

All extremes of the nine metrics come from one aggregate, instead of one
join per metric and direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions.columns import result_letter, shown, year_range
from rankforge.operators.tables import transpose_table

# The nine record metrics, in board column order.
METRICS = (
    "kill", "assist", "death", "networth", "ruined", "carried", "winstreak", "losestreak",
    "rating_diff",
)

# Board label columns: max and min of every metric, in board order.
BOARD_COLUMNS = tuple(f"{d}_{m}" for m in METRICS for d in ("max", "min"))

# Rows of the best-of board, in display order.
BEST_RECORDS = (
    "max_rating_diff", "max_winstreak", "max_kill", "max_assist", "min_death",
    "max_networth", "max_carried", "min_ruined",
)

# Rows of the worst-of board, in display order.
WORST_RECORDS = (
    "min_rating_diff", "max_losestreak", "min_kill", "min_assist", "max_death",
    "min_networth", "min_carried", "max_ruined",
)

POSITIONS = (1, 2, 3, 4, 5)


def performance_facts(history: DataFrame) -> DataFrame:
    """Per rated game and player: name, role, day, outcome and the nine
    record metrics. A streak metric is set on the game that ends the run.

    history: rating history with kill, death, assist, net_worth, name and what
    streaks.follow_runs() adds."""
    def streak(outcome: int) -> Column:
        return F.when(F.col("ends_run") & (F.col("is_winner") == outcome), F.col("streak_length")).cast("long")

    return history.select(
        "league_id", "match_id", "player_id", "name", "pos", "finished_at",
        F.date_format("finished_at", "yyyy-MM-dd").alias("day"),
        result_letter(F.col("is_winner")).alias("result"),
        "kill", "assist", "death", F.col("net_worth").alias("networth"),
        shown(F.col("ruined") * 100.0).alias("ruined"),
        shown(F.col("carried") * 100.0).alias("carried"),
        shown(F.col("delta")).alias("rating_diff"),
        streak(1).alias("winstreak"), streak(0).alias("losestreak"),
    )


def filter_season(df: DataFrame, year: int, column: str = "finished_at") -> DataFrame:
    """Rows whose time lies in one calendar year (a range predicate, so it
    reaches a Parquet scan as a pushed filter)."""
    return df.where(year_range(F.col(column), year))


def active_positions(season: DataFrame) -> DataFrame:
    """Distinct (league, pos) among season rows."""
    return season.select("league_id", "pos").distinct()


def position_extremes(season: DataFrame) -> DataFrame:
    """Min and max of each metric per league and position, NULLs skipped;
    a position stays with NULLs when a metric has no value."""
    extremes = [
        F.struct(
            F.lit(m).alias("metric"), F.min(F.col(m).cast("long")).alias("min_value"),
            F.max(F.col(m).cast("long")).alias("max_value"),
        ) for m in METRICS
    ]
    found = season.groupBy("league_id", "pos").agg(F.array(*extremes).alias("extremes"))
    return found.select("league_id", "pos", F.inline("extremes"))


def _extreme_holders(season: DataFrame) -> DataFrame:
    """One row per active (league, pos) with who holds each extreme in columns
    max_<metric> and min_<metric>; their value is NULL where there is none.

    All are taken in one aggregate, so that season rows are not repeated per metric."""
    tie = [F.col("finished_at"), F.col("match_id"), F.col("player_id")]

    def holder(column: str) -> Column:
        direction, metric = column.split("_", 1)
        value = F.col(metric).cast("long")
        who = F.struct(value.alias("value"), "name", "result", "day", "match_id", "player_id")
        return F.max_by(who, F.struct(value if direction == "max" else -value, *tie)).alias(column)

    return season.groupBy("league_id", "pos").agg(*map(holder, BOARD_COLUMNS))


def record_holders(season: DataFrame) -> DataFrame:
    """Who holds each extreme; ties go to the latest finished_at, then the
    highest match_id, then the highest player_id, for maxima and minima alike."""
    long = _extreme_holders(season).unpivot(["league_id", "pos"], list(BOARD_COLUMNS), "column", "h")
    return long.where("h.value is not null").select(
        "league_id", "pos", F.expr("substring(column, 5)").alias("metric"),
        F.left("column", F.lit(3)).alias("direction"),
        "h.value", "h.name", "h.result", "h.day", "h.match_id", "h.player_id",
    )


def record_board(season: DataFrame) -> DataFrame:
    """One row per active (league, pos): 18 labels '<name> | <value> | <W or L>
    | <yyyy-MM-dd>', max and min of every metric; NULL where there is no value."""
    bar = F.lit(" | ")

    def label(column: str) -> Column:
        value, name, result, day = (F.col(f"{column}.{c}") for c in ("value", "name", "result", "day"))
        return F.concat(name, bar, value.cast("string"), bar, result, bar, day).alias(column)

    return _extreme_holders(season).select("league_id", "pos", *map(label, BOARD_COLUMNS))


def board_by_position(board: DataFrame, records: tuple[str, ...], label: str = "record") -> DataFrame:
    """Chosen board columns as rows (row_no in the given order) and positions
    1..5 as columns pos_1..pos_5, per league with a board row."""
    return transpose_table(board, "pos", records, POSITIONS, ["league_id"], label, "pos_")


def best_board(board: DataFrame) -> DataFrame:
    """The best-of board: eight chosen records by position."""
    return board_by_position(board, BEST_RECORDS)


def worst_board(board: DataFrame) -> DataFrame:
    """The worst-of board: eight chosen records by position."""
    return board_by_position(board, WORST_RECORDS)


def transpose_record_board(board: DataFrame) -> DataFrame:
    """The whole board transposed: each label column a row, positions as columns."""
    return board_by_position(board, BOARD_COLUMNS, label="column")
