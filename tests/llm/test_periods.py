"""Periodic runs of words, against a search that tries every period."""

import random

import numpy as np

from vidpulse.llm.periods import collapse, collapse_runs, find_runs, run_report


def every_period(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(min_length, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_equal_to_trying_every_period():
    dice = random.Random(7)
    for _ in range(1500):
        n, kinds, min_length = dice.randrange(70), dice.choice([1, 2, 3, 6]), dice.choice([2, 5, 12])
        words = [dice.randrange(kinds) for _ in range(n)]
        if n > 5 and dice.random() < 0.5:
            start = dice.randrange(n)
            period = dice.randint(1, max(1, (n - start) // 3))
            words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
        ids = np.unique(words, return_inverse=True)[1].astype(np.int64)
        assert find_runs(ids, min_length) == every_period(words, min_length)


def test_only_repeats_are_dropped():
    chorus = [b"la", b"li", b"lo", b"lu"]
    runs, kept = collapse([b"one", *chorus * 4, b"end"])
    assert runs == [(1, 16, 4)] and kept == [b"one", *chorus, b"end"]


def test_odd_rows(spark):
    long = "again and " * 300_000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "too short too short"), (5, "x " * 12), (5, "x " * 12), (None, "x " * 11), (6, long), (7, "a b " * 12)]
    docs = spark.createDataFrame([(*row, 9, "mine") for row in rows], "doc_id long, text string, start long, runs string")
    found = sorted(((row["doc_id"], [tuple(run) for run in row["runs"]], row["kept"]) for row in collapse_runs(docs).collect()), key=str)
    assert found == sorted([(1, [], ""), (2, [], ""), (3, [], ""), (4, [], "too short too short"), (5, [(0, 12, 1)], "x"), (5, [(0, 12, 1)], "x"),
                            (None, [], " ".join("x" * 11)), (6, [(0, 600_000, 2)], "again and"), (7, [(0, 12, 1)], "a b")], key=str)
    report = {row["doc_id"]: row for row in run_report(docs).collect()}
    assert tuple(report[6])[1:6] == (1, 0, 600_000, 2, 300_000_000) and tuple(report[1])[1:6] == (0, None, None, None, None)
    assert run_report(docs.limit(0)).count() == 0
