"""Runs of repeated words against a plain comparison at every distance.  All texts are made up for the tests."""

import hashlib
import re

import numpy as np

from farebox.llm import periodic_runs

FIRST = "one two three "


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period), period)
            start = max(stop, start + 1)
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def made_up_texts():
    draw = np.random.default_rng(3)
    texts = [None, "", " \n\t ", "a", "a " * 5, "a " * 6, "a b\n" * 4, "a b c " * 4 + "a b", FIRST * 3, "  " * 7, "A a " * 3, "a " * 5000]
    for _ in range(300):
        parts = [draw.choice(list("abc"), draw.integers(0, 30))]
        parts += [np.tile(draw.choice(list("abcd"), draw.integers(1, 9)), draw.integers(3, 9)) for _ in range(2)]
        texts.append(" ".join(np.concatenate(parts)))
    return texts + texts[-5:]


def test_equals_a_plain_comparison(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {row.doc_id: row for row in periodic_runs.periodic_runs(docs).collect()}
    digests = {row.doc_id: row for row in periodic_runs.run_report(docs).collect()}
    assert len(found) == len(digests) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = plain_runs(words) if len(words) < 5000 else [(0, 5000, 1)]
        by_period = sorted(expected, key=lambda run: (run[0], run[2]))
        assert [tuple(run) for run in found[k].runs] == by_period
        assert found[k].collapsed == collapsed(words, expected)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in by_period)
        row = digests[k]
        assert row.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        best = min(expected, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(expected), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if expected else None)


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_wrong_runs_are_noticed(monkeypatch):
    """Should two different stretches ever look equal, the texts are compared word by word instead."""
    words, sizes = np.array([1, 2] * 5 + [3, 4, 5] * 4 + [7, 8, 9]), np.array([10, 15])
    right = [column.tolist() for column in periodic_runs.all_runs(words, sizes)]
    assert right == [[0, 10], [10, 22], [2, 3]]
    monkeypatch.setattr(periodic_runs.Sums, "equal", lambda self, a, b, length: np.ones(len(a), bool))
    assert [column.tolist() for column in periodic_runs.all_runs(words, sizes)] == right
