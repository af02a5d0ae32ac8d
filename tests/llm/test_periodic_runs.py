"""Periodic runs against a search that tries every period. All texts are made up for the tests."""

import random

import numpy as np

from marquee.llm.periodic_runs import collapse_runs, find_runs
from marquee.llm.queries import run_digests

TEXT = "doc_id long, text string, runs string"


def _runs(words):
    """All maximal runs of at least four of their smallest periods and six words."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[start:stop + period]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = stop + 1
    return sorted(found)


def test_runs_equal_a_search_of_every_period():
    source = random.Random(1)
    for _ in range(1500):
        words = [source.randint(0, source.choice([1, 2, 5])) for _ in range(source.randint(0, 70))]
        if words and source.random() < 0.7:
            start, period = source.randrange(len(words)), source.randint(1, 12)
            words[start:] = [words[start + i % min(period, len(words) - start)] for i in range(len(words) - start)]
        numbers = np.array(words, np.int64)
        numbers = np.unique(numbers, return_inverse=True)[1]
        assert [tuple(map(int, run)) for run in find_runs(numbers)] == _runs(words), words


def test_texts_collapse_to_the_first_period(spark):
    rows = [(1, "x " + "a b c " * 4 + "y", "kept out"), (1, "x " + "a b c " * 4 + "y", None), (2, "A a " * 2, None),
            (3, None, None), (4, "", None), (None, " \n go\tgo go go  go go go stop", None), (5, "one two " * 20_000, None),
            (6, "é é é é é", None)]
    got = collapse_runs(spark.createDataFrame(rows, TEXT).repartition(2)).collect()
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed_text) for r in got) == [
        (0, [(0, 7, 1)], "go stop"), (1, [(1, 12, 3)], "x a b c y"), (1, [(1, 12, 3)], "x a b c y"),
        (2, [], "A a A a"), (3, [], ""), (4, [], ""), (5, [(0, 40_000, 2)], "one two"), (6, [], "é é é é é")]


def test_digest_names_the_longest_run(spark):
    text = "a a a a a a b b b b b b c d c d c d c d"
    row = run_digests(spark.createDataFrame([(1, text, None), (2, None, None)], TEXT)).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 12, 8, 2, 4000)
    assert row[1][:6] == (2, 0, None, None, None, None) and row[1].runs_sha256 is not None
    assert run_digests(spark.createDataFrame([], TEXT)).collect() == []
