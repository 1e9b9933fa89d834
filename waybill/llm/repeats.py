"""Remove every byte that lies in a long string found earlier in the corpus.

Every window of 100 bytes is covered by the smallest hash among its 32-byte substrings, and
equal windows have equal smallest hashes. Neighbouring windows mostly share it, so a text
falls into runs of windows, about one for every 35 bytes, and equal stretches of text into
equal runs. Runs are compared first. Only where runs with one smallest hash differ, at the
ends of repeated stretches, are single windows compared. The result is that of comparing all
windows, that is, of a suffix array over all documents cut at 100 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.text import SubstringHash, id_and_text, read_table, stored

WINDOW, SEED = 100, 32

RUN_SCHEMA = "smallest long, content long, doc_id long, start int, n int, folded boolean, later boolean"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over each stretch of `width` values, by doubling."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - width + done], values[width - done:]) if done < width else values


def runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one smallest hash: that hash, hash of the run's bytes, first window,
    number of windows, and whether windows of the run may equal each other."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, bool))
    hashes = SubstringHash(data)
    seeds = hashes.of_length(SEED)
    inside = WINDOW - SEED + 1
    smallest = _sliding(seeds, inside, np.minimum)
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    n = np.diff(np.append(first, len(smallest)))
    # A smallest hash found twice in one run: its windows could repeat within the run.
    padded = np.concatenate([np.zeros(inside - 1, np.uint64), smallest, np.zeros(inside - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(padded, inside, np.maximum) == seeds)
    twice = np.flatnonzero((seeds[chosen[1:]] == seeds[chosen[:-1]]) & (np.diff(chosen) <= inside))
    folded = np.zeros(len(first), bool)
    for low, high in zip(chosen[twice + 1] - inside, chosen[twice] + 1):
        folded[max(0, np.searchsorted(first, low, "right") - 1): np.searchsorted(first, high, "right")] = True
    return smallest[first], hashes.of(first, first + n - 1 + WINDOW), first, n, folded


def _later(keys: tuple[np.ndarray, ...], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which entries have an earlier one with the same keys in this batch."""
    order = np.lexsort((start, doc, *keys))
    same = np.ones(max(0, len(order) - 1), bool)
    for k in keys:
        same &= k[order][1:] == k[order][:-1]
    begins = np.concatenate([[True], ~same])[:len(order)]
    head = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
    out = np.zeros(len(order), bool)
    out[order] = (doc[head] != doc[order]) | (start[head] != start[order])
    return out


def _joined(parts: list[tuple[np.ndarray, ...]], ids: list[int]) -> list[np.ndarray]:
    columns = [np.concatenate(c) for c in zip(*parts)]
    return [*columns, np.repeat(np.array(ids, np.int64), [len(p[0]) for p in parts])]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _stretches(batches):
        smallest, content, start, n, folded, doc = _joined([runs(t) for t in texts], ids)
        later = _later((content, smallest), doc, start)
        # What is settled here needs no company; it is dealt out by its own document.
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(later, doc, smallest.view(np.int64))), pa.array(content.view(np.int64)), pa.array(doc),
             pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(folded), pa.array(later)],
            names=["smallest", "content", "doc_id", "start", "n", "folded", "later"])


def _stretches(batches: Iterator[pa.RecordBatch], *more: str) -> Iterator[tuple[list, ...]]:
    """Ids, texts as bytes and other columns of some 16 MB of text at a time."""
    for batch in batches:
        columns, size = [[] for _ in range(2 + len(more))], 0
        for doc_id, text, *rest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", *more))):
            data = text.encode("utf-8", "surrogatepass")
            for column, value in zip(columns, (doc_id, data, *rest)):
                column.append(value)
            size += len(data)
            if size > 1 << 24:
                yield tuple(columns)
                columns, size = [[] for _ in columns], 0
        if columns[0]:
            yield tuple(columns)


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, wanted in _stretches(batches, "wanted"):
        parts = []
        for data, own in zip(texts, wanted):
            first, n = np.array([(r["start"], r["n"]) for r in own], np.int64).reshape(-1, 2).T
            start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            start = start[start + WINDOW <= len(data)]
            parts.append((SubstringHash(data).of(start, start + WINDOW), start))
        content, start, doc = _joined(parts, ids)
        later = _later((content,), doc, start)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(later, doc, content.view(np.int64))), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(later)],
            names=["content", "doc_id", "start", "later"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            steps = np.zeros(len(data) + 1, np.int64)
            for span in spans or ():
                steps[min(span["start"], len(data))] += 1
                steps[min(span["end"], len(data))] -= 1
            gone = np.cumsum(steps)[:-1] > 0
            n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            kept = data[~gone].tobytes()
            rows.append((doc_id, len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of its 100-byte strings that also start earlier.

    Earlier is a smaller doc_id, or the same document and a smaller start. Strings are judged on
    the texts given and don't cross documents. Returns doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes), kept_sha256 and kept (the remaining bytes, which may split a character).

    A null or empty text has no bytes. Rows that are equal are one document. A null doc_id comes
    before all others; of rows that share an id, each loses what repeats in any of them. Other
    columns are ignored, and no documents give no rows.
    """
    lowest = -(1 << 63)
    texts = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(lowest)))
    # Few rows of a frequent run are left to compare: tasks settle repeats among their own.
    place = Window.partitionBy("smallest", "content", "later").orderBy("doc_id", "start")
    alike = Window.partitionBy("smallest")
    found = (texts.mapInArrow(_find_runs, RUN_SCHEMA).repartition("smallest")
             .withColumn("rank", F.rank().over(place))
             .withColumn("varied", (F.min("content").over(alike) < F.max("content").over(alike)) | F.max("folded").over(alike)))
    repeated = F.col("later") | (F.col("rank") > 1)
    marks = stored(found.where(repeated | F.col("varied"))
                   .select("doc_id", "start", "n", repeated.alias("repeated")), "runs")

    wanted = (marks.where("not repeated").groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "n")).alias("wanted")))
    same = Window.partitionBy("content", "later").orderBy("doc_id", "start")
    windows = (texts.join(wanted, "doc_id").mapInArrow(_find_windows, "content long, doc_id long, start int, later boolean")
               .repartition("content").withColumn("rank", F.rank().over(same)).where("later or rank > 1")
               .select("doc_id", "start", (F.col("start") + WINDOW).alias("end")))
    spans = (marks.where("repeated").select("doc_id", "start", (F.col("start") + F.col("n") - 1 + WINDOW).alias("end"))
             .union(windows).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (texts.join(spans, "doc_id", "left")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumn("doc_id", F.when(F.col("doc_id") > lowest, F.col("doc_id"))))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without earlier strings of 100 bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
