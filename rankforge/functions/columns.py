"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest doubles that still fit a BIGINT after truncation.
_LONG_MAX = 9.2233720368547748e18


def shown(x: Column) -> Column:
    """A value as the reports show it: rounded to 9 decimals, then truncated
    toward zero into a BIGINT.

    Rounding first makes 57.99999999999 read 58 rather than 57. NULL and NaN
    give NULL and an infinite or huge value saturates instead of raising.
    """
    r = F.round(x.cast("double"), 9)
    clamped = F.least(F.greatest(r, F.lit(-_LONG_MAX)), F.lit(_LONG_MAX))
    return F.when(r.isNull() | F.isnan(r), F.lit(None).cast("long")).otherwise(clamped.cast("long"))


def percent_text(share: Column, scale: float) -> Column:
    """shown(share * scale) followed by '%'; NULL stays NULL."""
    return F.concat(shown(share * F.lit(scale)).cast("string"), F.lit("%"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def one_if_zero(x: Column) -> Column:
    """x, with 0 and NULL replaced by 1 (the neutral divisor)."""
    return F.coalesce(F.nullif(x, F.lit(0)), F.lit(1))


def position_weight(pos: Column) -> Column:
    """Role weight 2.25 - pos/4: 2, 1.75, 1.5, 1.25, 1 for roles 1..5."""
    return F.lit(2.25) - pos.cast("double") / F.lit(4.0)


def outcome_flag(is_radiant: Column, radiant_won: Column) -> Column:
    """1 for a win, 0 for a loss, NULL when the outcome is unknown."""
    return (is_radiant == radiant_won).cast("int")


def result_letter(is_winner: Column) -> Column:
    """'W' for a win, 'L' otherwise."""
    return F.when(is_winner == 1, F.lit("W")).otherwise(F.lit("L"))


def year_range(ts: Column, year: int) -> Column:
    """finished_at within [year-01-01, (year+1)-01-01); a plain range so that
    it can reach the file scan as a pushed filter."""
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (ts >= lo) & (ts < hi)
