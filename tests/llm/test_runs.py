"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import hashlib
import random

import pytest

from waybill.llm.runs import find_runs, periodic_runs, run_digest, without_repeats


def _every_period(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(6, 4 * p):
                found.setdefault((start, i - start + p), p)
            i += 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_against_every_period():
    r, seen = random.Random(5), 0
    for _ in range(2000):
        words = [b"%d" % r.randrange(r.randint(1, 4)) for _ in range(r.randint(0, 60))]
        if words and r.random() < 0.6:
            a, p = r.randrange(len(words)), r.randint(1, 12)
            words = [w if i < a + p else words[a + (i - a) % p] for i, w in enumerate(words)]
        expected = _every_period(words)
        assert find_runs(words) == expected
        seen += len(expected)
    assert seen > 500


def test_very_long_texts():
    assert find_runs([b"a"] * 50_000) == [(0, 50_000, 1)]
    assert find_runs([b"%d" % (i % 9_000) for i in range(50_000)]) == [(0, 50_000, 9_000)]
    assert without_repeats([b"a"] * 50_000, [(0, 50_000, 1)]) == [b"a"]


def test_too_few_periods_are_refused():
    with pytest.raises(ValueError):
        find_runs([b"a"], least_periods=2)


def test_documents(spark):
    rows = [(None, "a  b\na b a b a b c", 1), (1, None, 2), (2, "", 3), (3, " \t", 4), (3, "é " * 7, 5), (3, "é " * 7, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = periodic_runs(docs)
    assert sorted((r["doc_id"] or 0, r["collapsed"], [tuple(x) for x in r["runs"]]) for r in found.collect()) == [
        (0, "a b c", [(0, 8, 2)]), (1, "", []), (2, "", []), (3, "", []), (3, "é", [(0, 7, 1)]), (3, "é", [(0, 7, 1)])]
    first = next(r for r in run_digest(found).collect() if r["doc_id"] is None)
    assert tuple(first)[1:6] == (1, 0, 8, 2, 4000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,8,2\n").hexdigest()
    assert run_digest(periodic_runs(docs.where("false"))).count() == 0
