"""Periodic runs of words: a phrase repeated in place, such as a stuck generator or a copied menu.

Words q apart are identical throughout a run of period q, so its text occurs again q words later:
a run is a maximal pair, two occurrences of one stretch that differ in the words before and after
it. Maximal pairs are found bottom-up in the tree of LCP intervals, the groups of suffixes with a
common beginning. Each interval lists its suffixes in order of position, with the word to the left
of each as its class; where two intervals join, neighbours of different classes are maximal pairs.
A pair as far apart as its distance rule allows is a run as it stands, with nothing to extend.

Only neighbours need a look. Occurrences of a stretch that are closer than half its length lie a
period apart, and all but the first have the same word to their left.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill.llm.text import id_and_text, words

# A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUN = "struct<start:long,length:long,period:long>"


def _repeated(ids: np.ndarray, k: int) -> np.ndarray:
    """Which stretches of k words may occur more than once, by start."""
    n = len(ids) - k + 1
    if n < 2:
        return np.zeros(max(n, 0), bool)
    hashes = np.zeros(n, np.uint64)
    for i in range(k):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + ids[i:i + n].astype(np.uint64) + np.uint64(1)
    _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return times[place] > 1


def _suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many words each has in common with the one before.

    Ranks by the first 2^i words come from those by half as many. `ids` end with a unique word.
    """
    n, step = len(ids), 1
    ranks = [np.unique(ids, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() < n - 1:
        key = ranks[-1].astype(np.int64) * (n + 1)
        key[:n - step] += ranks[-1][step:] + 1
        ranks.append(np.unique(key, return_inverse=True)[1].astype(np.int32))
        step *= 2
    order = np.argsort(ranks[-1])
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for i in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) < n)
        same = inside[ranks[i][a[inside]] == ranks[i][b[inside]]]
        for x in (a, b, common):
            x[same] += 1 << i
    return order, common


def maximal_pairs(ids: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[int, int, int]]:
    """Pairs (start, distance, common words) of nearest occurrences that are runs of that period.

    `ids` end with a word that occurs nowhere else.
    """
    order, common = (x.tolist() for x in _suffixes(ids))
    left = [-1, *ids[:-1].tolist()]
    # Shorter common stretches hold no run.
    floor = min(max(least_words - p, (least_periods - 1) * p) for p in range(1, least_words + 1))
    # Open intervals: common words, and positions in order.
    open_: list[tuple[int, list[int]]] = []

    def joined(depth: int, one: list[int], other: list[int]) -> Iterator[tuple[int, int, int]]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for i in few:
            at = bisect_left(many, i)
            for a, b in ([(many[at - 1], i)] if at else []) + ([(i, many[at])] if at < len(many) else []):
                if left[a] != left[b] and depth >= (least_periods - 1) * (b - a) and depth + b - a >= least_words:
                    yield a, b - a, depth
        if len(few) * 16 < len(many):
            for i in few:
                many.insert(bisect_left(many, i), i)
        else:
            many += few
            many.sort()

    for place, position in enumerate(order):
        below = common[place] if place < len(common) else 0
        current = [position]
        # Intervals deeper than what the next suffix has in common are complete.
        while open_ and open_[-1][0] > below:
            depth, before = open_.pop()
            yield from joined(depth, before, current)
            current = before if len(before) > len(current) else current
        if below < floor:
            open_.clear()
        elif open_ and open_[-1][0] == below:
            before = open_[-1][1]
            yield from joined(below, before, current)
            open_[-1] = (below, before if len(before) > len(current) else current)
        else:
            open_.append((below, current))


def find_runs(found: list[bytes], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of a list of words as (start, length, period), ordered.

    A run is as long as its period allows, and its period is the smallest it has. With fewer than
    three periods, the nearest occurrence would not always show the run, so that isn't offered.
    """
    if least_periods < 3:
        raise ValueError("a run has at least three periods")
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in found), np.int64, len(found))
    # Every run repeats a stretch of this many words.
    k = min(max(least_words - p, (least_periods - 1) * p) for p in range(1, least_words + 1))
    if not _repeated(ids, k).any():
        return []
    runs: dict[tuple[int, int], int] = {}
    for start, period, common in maximal_pairs(np.append(ids, -1), least_words, least_periods):
        key = start, common + period
        runs[key] = min(period, runs.get(key, period))
    return sorted((start, length, period) for (start, length), period in runs.items())


def without_repeats(found: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, of each run only its first period."""
    if not runs:
        return found
    change = np.zeros(len(found) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return [w for w, k in zip(found, kept.tolist()) if k]


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """For each document doc_id, its `runs` in order and its text without them, `collapsed`.

    The collapsed text has single blanks between words. A null text, an empty one and one without
    words have no runs and an empty collapsed text. Every row counts for itself, so repeated rows
    and null ids come back as given; other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text").to_pylist():
                found = words(text)
                runs.append(find_runs(found, least_words, least_periods))
                texts.append(b" ".join(without_repeats(found, runs[-1])).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], pa.list_(kind)),
                 pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    return id_and_text(docs).mapInArrow(search, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_digest(found: DataFrame) -> DataFrame:
    """A row for each document of `periodic_runs`: how many runs, the most repetitive one, checksums.

    The most repetitive run has the greatest length divided by period; ties go to the earliest
    start, then the smallest period. Without a run its columns are null.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from fractions import Fraction

        for batch in batches:
            rows = []
            for runs, text in zip(batch.column("runs").to_pylist(), batch.column("collapsed").to_pylist()):
                runs = [(r["start"], r["length"], r["period"]) for r in runs]
                top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
                listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
                rows.append((len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
                             hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"])

    return found.mapInArrow(digest, "doc_id long, n_runs long, start long, length long, period long, "
                                    "exponent_milli long, runs_sha256 string, collapsed_sha256 string")
