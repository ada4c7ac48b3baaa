"""Find stretches of a text that repeat one passage over and over.

A run is a stretch of consecutive words with a smallest period that no
neighbouring word extends. The period's Lyndon word - the rotation of the repeated
passage that sorts first - starts in every run, under one of two opposite orders
of the words, and is the longest Lyndon word from there on. So grouping the
suffixes by their longest Lyndon prefixes, the first phase of a suffix sort, gives
all candidates, and extending each to both sides gives the runs.

Each text is worked on as a whole inside one task; nothing is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

LEAST_LENGTH = 6
LEAST_EXPONENT = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each position.

    Suffixes are grouped by the Lyndon prefix known so far, at first one symbol.
    The groups are finished from the greatest prefix down: each finished prefix
    is appended to that of the nearest unfinished suffix before it, once for each
    time that it follows there, and suffixes that grew alike form a new group
    right above their old one.
    """
    n = len(symbols)
    length = [1] * n
    members: list[set[int]] = []
    below: list[int] = []
    group = [0] * n
    at: dict[int, int] = {}
    for symbol in sorted(set(symbols)):
        at[symbol] = len(members)
        below.append(len(members) - 1)
        members.append(set())
    for i, symbol in enumerate(symbols):
        group[i] = at[symbol]
        members[group[i]].add(i)
    above = [g + 1 for g in range(len(members))]
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    top = len(members) - 1
    while top >= 0:
        finished = members[top]
        follows: dict[int, int] = {}
        for i in sorted(finished):
            p, q = before[i], after[i]
            if q < n:
                before[q] = p
            if p >= 0:
                after[p] = q
                if p not in finished:
                    follows[p] = follows.get(p, 0) + 1
        if follows:
            step = length[next(iter(finished))]
            grown: dict[tuple[int, int], list[int]] = {}
            for p, times in follows.items():
                length[p] += times * step
                grown.setdefault((times, group[p]), []).append(p)
            for times, old in sorted(grown, reverse=True):
                new, moved = len(members), grown[times, old]
                members[old].difference_update(moved)
                members.append(set(moved))
                for p in moved:
                    group[p] = new
                upper = above[old]
                below.append(old)
                above.append(upper)
                above[old] = new
                below[upper] = new
        top = below[top]
    return length


def common_extension(words: np.ndarray, i: int, j: int) -> int:
    """How many words from i on equal those from j > i on."""
    found, step, n = 0, 16, len(words)
    while j + found < n:
        a = words[i + found : i + found + step]
        b = words[j + found : j + found + step]
        differ = a[: len(b)] != b
        if differ.any():
            return found + int(differ.argmax())
        found += len(b)
        step *= 2
    return found


def repeated_stretches(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Bounds of the stretches in which each three words in a row occur at
    least ``least`` times in the text."""
    if len(words) < 3:
        return []
    _, pairs = np.unique(words[:-1] * (words.max() + 1) + words[1:], return_inverse=True)
    _, triples, times = np.unique(
        pairs[:-1] * (words.max() + 1) + words[2:], return_inverse=True, return_counts=True
    )
    often = np.concatenate([[False], times[triples] >= least, [False]]).astype(np.int8)
    change = np.diff(often)
    return list(zip((change > 0).nonzero()[0].tolist(), ((change < 0).nonzero()[0] + 2).tolist()))


def find_runs(
    words: np.ndarray, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT
) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least least_length words (3 or
    more) and least_exponent periods (3 or more), in this order. words are
    numbers from 0 on, equal ones for equal words.

    In such a run every three words in a row come back with each period, so
    only stretches of such words are searched.
    """
    reversed_words = words[::-1]
    n, found = len(words), set()
    least = min(least_exponent - 1, least_length - 2)
    for first, end in repeated_stretches(words, least):
        if end - first < least_length:
            continue
        part = words[first:end]
        for order in (part, -part):
            period = np.array(lyndon_lengths(order.tolist()))
            i = np.arange(len(part))
            # The first Lyndon word of a run lies there at least so often.
            ends = i + (least_exponent - 1) * period <= len(part)
            i, period = i[ends], period[ends]
            again = (part[i] == part[i + period]) & (part[i + period - 1] == part[i + 2 * period - 1])
            reach: dict[int, int] = {}
            for start, p in zip((i[again] + first).tolist(), period[again].tolist()):
                if start + p <= reach.get(p, 0):
                    continue
                right = start + p + common_extension(words, start, start + p)
                left = start - common_extension(reversed_words, n - start - p, n - start)
                reach[p] = right
                found.add((left, right - left, p))
    return sorted(
        run for run in found if run[1] >= max(least_length, least_exponent * run[2])
    )


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that lie in no run, or in the first period of each that holds them."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in kept.nonzero()[0]])


def mark_runs(
    docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH,
    least_exponent: int = LEAST_EXPONENT,
) -> DataFrame:
    """docs with column ``runs``, the text's runs by start and then period, and
    ``collapsed``, the text with one period of each run left.

    Words are whatever ASCII blanks part, numbered from 0; collapsed joins them by
    single blanks. A NULL or empty text has no runs and collapses to an empty one.
    Texts of any length are read whole. Repeated rows are treated one by one.
    Columns of docs named runs or collapsed are replaced.
    """
    keep = [c for c in docs.columns if c not in ("runs", "collapsed")]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                runs, collapsed = [], []
                for text in part.column("_text").cast(pa.binary()).to_pylist():
                    words = (text or b"").split()
                    number = {word: n for n, word in enumerate(dict.fromkeys(words))}
                    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                    found = find_runs(ids, least_length, least_exponent)
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                    collapsed.append(collapse(words, found))
                kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
                texts = pa.array(collapsed, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, keep), pa.array(runs, kind), texts],
                    names=[*keep, "runs", "collapsed"],
                )

    source = docs.select(*keep, F.col(text).alias("_text"))
    result = source.select(
        *keep, F.array().cast(RUNS).alias("runs"), F.lit(None).cast("string").alias("collapsed")
    )
    return source.mapInArrow(mark, result.schema)


def summarize_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of docs, in place of its text: how many runs it has, the one with
    most repeats, and digests of the list of runs and of the collapsed text.

    The run with most repeats has the greatest length per period; of equals the
    first by start and then period counts. Without runs its columns are NULL.
    """
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    best = F.aggregate(
        F.slice("runs", F.lit(2), F.size("runs")), F.get("runs", F.lit(0)),
        lambda best, run: F.when(more(run, best) > 0, run).otherwise(best),
    )
    line = lambda run: F.concat(
        F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")),
        F.lit("\n"),
    )
    keep = [c for c in docs.columns if c not in (text, "runs", "collapsed")]
    marked = mark_runs(docs.select(*keep, text), text).withColumn("_best", best)
    return marked.select(
        *keep,
        F.size("runs").cast("long").alias("n_runs"),
        "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
