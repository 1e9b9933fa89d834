"""Severity of toxic language by a cumulative-link ordinal regression.

One weight vector w scores a text, and ordered thresholds t_1 < t_2 < ... cut the score into
grades: P(grade >= k) = sigmoid(w.x - t_k). The expected severity is the sum of these
probabilities. Features x are sparse: which of the chosen words and word beginnings a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.text import id_and_text, read_table

# The most labelled documents the model is fitted on, and the most features it has.
MAX_LABELLED, MAX_FEATURES = 20_000, 4_096
# A document is rejected from this expected severity on.
REJECT_FROM = 0.5
PREFIXES = (4, 5, 6)
TRIM = ".,;:!?\"'()[]{}"


def features(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which stand for its inflected forms."""
    word = word.strip(TRIM)
    return (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)) if word else ()


@dataclass(frozen=True)
class OrdinalModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def score(self, text: str, seen: dict[str, tuple[str, ...]]) -> float:
        """Expected severity; `seen` caches the weighted features of words."""
        found: set[str] = set()
        for word in set(text.lower().split()):
            own = seen.get(word)
            if own is None:
                own = seen[word] = tuple(f for f in features(word) if f in self.weights)
            if own:
                found.update(own)
        x = sum(self.weights[f] for f in sorted(found))
        return float(sum(1 / (1 + np.exp(np.clip(t - x, -50, 50))) for t in self.thresholds))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, n_features: int,
                l2: float = 0.02, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent (Adam) on the likelihood of all cuts.

    `rows` lists each text's features. Thresholds are a first value and positive gaps, so
    they stay in order; texts of both classes of a cut weigh the same in total.
    """
    n_cuts = int(grades.max(initial=0))
    index = np.concatenate([np.asarray(r, int) for r in rows]) if rows else np.zeros(0, int)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    above = grades[:, None] >= np.arange(1, n_cuts + 1)
    share = np.clip(above.mean(axis=0), 1e-9, 1 - 1e-9)
    balance = np.where(above, 0.5 / share, 0.5 / (1 - share)) / max(1, len(rows))
    theta = np.zeros(n_features + n_cuts)
    theta[n_features:] = -1.0
    theta[n_features] = 1.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, gaps = theta[:n_features], np.exp(theta[n_features + 1:])
        cuts = theta[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        x = np.bincount(owner, w[index], len(rows))
        error = (1 / (1 + np.exp(np.clip(cuts - x[:, None], -50, 50))) - above) * balance
        by_cut = -error.sum(axis=0)
        after = by_cut[::-1].cumsum()[::-1]
        slope = np.concatenate([np.bincount(index, error.sum(axis=1)[owner], n_features) + l2 * w / n_features,
                                after[:1], after[1:] * gaps])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-10)
    return theta[:n_features], theta[n_features] + np.concatenate([[0], np.cumsum(np.exp(theta[n_features + 1:]))])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted({f for w in set(t.lower().split()) for f in features(w)})
                 for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("grade"), pa.array(found, pa.list_(pa.string()))],
            names=["doc_id", "grade", "found"])


def train(docs: DataFrame, grades: DataFrame, max_labelled: int = MAX_LABELLED,
          max_features: int = MAX_FEATURES, held_out: int | None = None) -> OrdinalModel:
    """Fit the model on graded documents.

    `grades` has doc_id and grade (0, 1, ...; null ones are ignored). At most `max_labelled`
    of them are used, chosen by a hash of the id; all beyond that bound serve no purpose here.
    Equal texts count once. `held_out` leaves out ids whose hash modulo 5 is that number, for
    tests of accuracy. With no toxic or no clean document, every text gets severity 0.
    """
    order = F.xxhash64("doc_id")
    known = grades.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("grade").cast("int").alias("grade"))
    known = known.dropna()
    if held_out is not None:
        known = known.where(F.pmod(order, F.lit(5)) != held_out)
    chosen = known.dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(max_labelled)
    # At most `max_labelled` ids are broadcast; texts stay where they are read.
    texts = (id_and_text(docs).join(F.broadcast(chosen), "doc_id")
             .withColumn("same", F.xxhash64("text")).dropDuplicates(["same"]).drop("same"))
    sample = texts.mapInArrow(_features, "doc_id long, grade int, found array<string>").cache()
    totals = {r["toxic"]: r["n"] for r in sample.groupBy((F.col("grade") > 0).alias("toxic"))
              .agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        sample.unpersist()
        return OrdinalModel({}, ())
    toxic, clean = totals[True], totals[False]
    ranked = (sample.select("grade", F.explode("found").alias("feature")).groupBy("feature")
              .agg(F.count(F.when(F.col("grade") > 0, 1)).alias("a"), F.count(F.when(F.col("grade") == 0, 1)).alias("b"))
              .where("a + b >= 3")
              .withColumn("apart", F.abs(F.col("a") / toxic - F.col("b") / clean)
                          / F.sqrt((F.col("a") + F.col("b") + 1) / (toxic + clean)))
              .orderBy(F.desc("apart"), "feature").limit(max_features))
    vocabulary = {r["feature"]: i for i, r in enumerate(ranked.collect())}
    rows, grade = [], []
    names = F.broadcast(ranked.select("feature"))
    hits = (sample.select("doc_id", F.explode("found").alias("feature")).join(names, "feature")
            .groupBy("doc_id").agg(F.collect_list("feature").alias("hits")))
    for r in sample.select("doc_id", "grade").join(hits, "doc_id", "left").orderBy("doc_id").collect():
        rows.append([vocabulary[f] for f in r["hits"] or ()])
        grade.append(r["grade"])
    sample.unpersist()
    w, cuts = fit_ordinal(rows, np.array(grade), len(vocabulary))
    return OrdinalModel({f: float(w[i]) for f, i in vocabulary.items()}, tuple(map(float, cuts)))


def severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add `severity`, the expected grade of each text; null and empty texts have 0 or nearly so.

    Every row given comes back, with its own columns (one named severity is replaced).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen: dict[str, tuple[str, ...]] = {}
        for texts in batches:
            if len(seen) > 1_000_000:
                seen.clear()
            yield texts.map(lambda t: shared.value.score(t, seen) if t else 0.0).astype("float64")

    return docs.withColumn("severity", scored(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def grades_of(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 not toxic, 1 toxic, 2 toxic and of low quality too."""
    toxic, low = F.col("toxic") > 0, F.coalesce(F.col("quality") == 0, F.lit(False))
    return labels.select("doc_id", F.when(toxic & low, 2).when(toxic, 1)
                         .when(F.col("toxic") == 0, 0).alias("grade"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document and whether it is rejected."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, grades_of(read_table(spark, folder, "labels")))
    return (severity(id_and_text(docs), model)
            .select("doc_id", F.col("severity").alias("expected_severity"),
                    (F.col("severity") >= REJECT_FROM).alias("rejected")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those whose expected severity is REJECT_FROM or more."""
    model = train(docs, grades_of(read_table(spark, folder, "labels")))
    return severity(docs, model).where(F.col("severity") < REJECT_FROM).select(*docs.columns)
