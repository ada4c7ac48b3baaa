"""Repeated runs against a plain search over all periods, on made-up word lists."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankforge.llm.repeated_runs import find_runs, lyndon_lengths, mark_runs, summarize_runs


def plain_runs(words, least_length, least_exponent):
    found, n = [], len(words)
    for p in range(1, n // least_exponent + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j + p - i
            smaller = any(words[i : j + p - q] == words[i + q : j + p] for q in range(1, p))
            if j > i and length >= max(least_length, least_exponent * p) and not smaller:
                found.append((i, length, p))
            i = j + 1
    return sorted(found)


def plain_lyndon(words):
    ends = lambda i: next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words))
    return [ends(i) - i for i in range(len(words))]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 2), min_size=1, max_size=7),
       st.integers(0, 40), st.lists(st.integers(0, 3), max_size=12))
def test_runs_match_a_plain_search(before, passage, length, after):
    words = before + (passage * length)[:length] + after
    assert lyndon_lengths(words) == plain_lyndon(words)
    for least_length, least_exponent in ((6, 4), (3, 3), (9, 5)):
        found = find_runs(np.array(words, np.int64), least_length, least_exponent)
        assert found == plain_runs(words, least_length, least_exponent)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    long = " ".join(rng.choice("abcdefgh") for _ in range(30_000)) + " x y z" * 5_000
    return [None, "", " \n ", "one", "a a a a a", "a a a a a a", "say it now " * 4, "p q " * 5 + "p r s r s r s r s", long]


def test_marked_texts(spark, texts):
    rows = [(i, text, "kept") for i, text in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    marked = mark_runs(docs).collect()
    assert len(marked) == 2 * len(texts)
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in marked}
    assert [found[i] for i in range(5)] == [([], ""), ([], ""), ([], ""), ([], "one"), ([], "a a a a a")]
    assert found[5] == ([(0, 6, 1)], "a")
    assert found[6] == ([(0, 8, 2)], "say it now")
    assert found[7] == ([(0, 11, 2), (11, 8, 2)], "p q r s")
    assert found[8][0][-1] == (30_000, 15_000, 3)
    assert mark_runs(docs.limit(0)).count() == 0


def test_summary_takes_the_run_with_most_repeats(spark):
    rows = [(1, "a b a b a b a b c c c c c c"), (2, "a b " * 4 + "x " + "c d " * 4), (3, None)]
    found = {r.doc_id: r for r in summarize_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    best = lambda r: (r.n_runs, r.start, r.length, r.period, r.exponent_milli)
    assert best(found[1]) == (2, 8, 6, 1, 6000)
    assert best(found[2]) == (2, 0, 8, 2, 4000)
    assert best(found[3]) == (0, None, None, None, None)
    assert found[3].runs_sha256 == found[3].collapsed_sha256
