"""Quality rules and a verdict by importance weights from hashed n-grams.

Single words and word pairs are hashed into buckets. Two multinomials are counted over the
buckets: one from trusted documents, one from the whole corpus. A document's score is the
mean log ratio of the two over its n-grams, so its length doesn't matter, and one threshold,
learned from all labelled documents, decides for every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.text import id_and_text, read_table, sized, stored

BUCKETS = 1 << 16
# Scores are dealt over this many parts a unit to find the threshold.
SCORE_PARTS = 1000
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\v\f\r"

MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _numbered(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Each word's number, and the distinct words in that order."""
    numbers: dict[bytes, int] = {}
    out = [numbers.setdefault(w, len(numbers)) for w in words]
    return np.array(out, np.int64), list(numbers)


def ngram_buckets(numbers: np.ndarray, distinct: list[bytes]) -> np.ndarray:
    """Buckets of all single words and word pairs."""
    single = np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct))[numbers]
    pairs = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]) * np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate([single % np.uint64(BUCKETS), pairs >> np.uint64(48)]).astype(np.int64)


def repeated_words(numbers: np.ndarray, n_distinct: int) -> int:
    """Words inside three-word windows that the text has twice or more."""
    if len(numbers) < 4:
        return 0
    pairs = numbers[:-1] * n_distinct + numbers[1:]
    if n_distinct > 2_000_000:  # else three numbers fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * n_distinct + numbers[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    inside = np.zeros(len(numbers), bool)
    for shift in range(3):
        inside[shift: shift + len(again)] |= again
    return int(inside.sum())


def measure(text: str, log_ratio: np.ndarray | None) -> tuple:
    """The rule measures of a text and its score."""
    data = text.encode("utf-8", "surrogatepass")
    numbers, distinct = _numbered(data.split())
    lines = [line for line in data.split(b"\n") if line.strip()]
    score = float(log_ratio[ngram_buckets(numbers, distinct)].mean()) if len(numbers) else None
    return (len(numbers), len(text) - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(numbers, len(distinct)), score)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of trusted over corpus probability for each bucket.

    Every document counts for the corpus, and all that `trusted` names for the other. Tasks send
    one count for each bucket, so the result's size doesn't depend on the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_trusted in zip(batch.column("text").to_pylist(), batch.column("trusted").to_pylist()):
                found = np.bincount(ngram_buckets(*_numbered(text.encode("utf-8", "surrogatepass").split())), minlength=BUCKETS) \
                    if text else 0
                totals[0] += found
                if is_trusted:
                    totals[1] += found
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)],
                                         names=["bucket", "corpus", "trusted"])

    marked = (id_and_text(docs).join(sized(trusted.select("doc_id", F.lit(True).alias("trusted"))), "doc_id", "left"))
    sums = (marked.mapInArrow(count, "bucket long, corpus long, trusted long").groupBy("bucket")
            .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    counts = np.ones((2, BUCKETS))
    counts[:, sums["bucket"].to_numpy(np.int64)] += sums[["corpus", "trusted"]].to_numpy(float).T
    corpus, good = counts / counts.sum(axis=1, keepdims=True)
    return np.log(good / corpus).astype(np.float32)


def best_threshold(labelled: DataFrame) -> float:
    """The score from which on documents are kept: where good and poor ones part best.

    `labelled` has score and good. Without both kinds there is nothing to part, and everything is
    kept. Running counts are taken within narrow parts of the scores, so no task sorts them all.
    """
    part = F.floor(F.col("score") * SCORE_PARTS)
    counts = labelled.groupBy("score").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor")).withColumn("part", part)
    # Mean log ratios span a few dozen units, so the parts are few at any size of corpus.
    parts = counts.groupBy("part").agg(F.sum("good").alias("part_good"), F.sum("poor").alias("part_poor"))
    all_before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.select("part", *(F.coalesce(F.sum(f"part_{k}").over(all_before), F.lit(0)).alias(f"{k}_before") for k in ("good", "poor")),
                         *(F.sum(f"part_{k}").over(everything).alias(f"all_{k}") for k in ("good", "poor")))
    upto = Window.partitionBy("part").orderBy("score")
    below = {k: (F.sum(k).over(upto) + F.col(f"{k}_before")) / F.col(f"all_{k}") for k in ("good", "poor")}
    cut = (counts.join(F.broadcast(parts), "part").where("all_good > 0 and all_poor > 0")
           .select("score", (below["poor"] - below["good"]).alias("gain")).orderBy(F.desc("gain"), "score").first())
    if cut is None or cut["gain"] <= 0:
        return float("-inf")
    above = labelled.where(F.col("score") > cut["score"]).agg(F.min("score")).first()[0]
    return cut["score"] if above is None else (cut["score"] + above) / 2


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures, score and verdict of every document.

    `labels` has doc_id and quality (1 good, 0 poor), and all of them are used. Returns doc_id,
    the measures, score, base_failed and kept. A null or text without words fails the rules,
    repeated rows are judged alike, and other columns are ignored.
    """
    spark = docs.sparkSession
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality") > 0).alias("good"))
    known = known.dropna().dropDuplicates(["doc_id"])
    shared = spark.sparkContext.broadcast(log_ratios(docs, known.where("good")))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t, shared.value) for t in batch.column("text").to_pylist()]
            kinds = [pa.int64()] * 5 + [pa.float64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             names=[*(c.split()[0] for c in MEASURES.split(", ")), "score"])

    scored = stored(id_and_text(docs).mapInArrow(measured, MEASURES + ", score double"), "quality")
    threshold = best_threshold(scored.join(known, "doc_id").select("score", "good").dropna())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= threshold, F.lit(False))))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
