"""Pack token sequences of documents into fixed-length training sequences by best fit.

Best fit decreasing, for all documents at once: pieces go from longest to shortest, each into
the sequence with the smallest gap that still takes it. Pieces of one length are alike, and so
are sequences with one gap, so a round matches whole ranges of them: the sweep looks for the
successor of a length among the gaps, pieces get their places by rank within their length, and
the gaps are updated before the next round. What the sweep handles is one count for each
length, at most as many as a sequence has tokens, however many documents there are. Ranking
pieces and giving them their places is done by Spark over all rows.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.encoding import tokenizer_file, wordwise_encoder
from waybill.llm.text import id_and_text, read_table, stored

SEQUENCE_TOKENS = 2048
END = 0

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PLAN_SCHEMA = "length long, rank_from long, rank_to long, per_sequence long, first_sequence long, first_offset long"


def cut_and_measure(docs: DataFrame, contents: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode each text, end it with id 0 and cut it into pieces of at most `size` ids.

    `part` and `nth` number the pieces of one length within each task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = wordwise_encoder(contents, blank_joins=False), Counter()
        for batch in batches:
            rows = []
            for doc_id, text, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part"))):
                data = memoryview(encoder.ids(text).tobytes() + END.to_bytes(4, "little"))
                for piece, at in enumerate(range(0, len(data), 4 * size)):
                    own = data[at: at + 4 * size]
                    n = len(own) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(own), part, seen[n]))
                    seen[n] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return id_and_text(docs).withColumn("part", F.spark_partition_id()).mapInArrow(cut, PIECE_SCHEMA)


def best_fit(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length, as rows of PLAN_SCHEMA.

    Pieces ranked from rank_from to before rank_to fill sequences one after another from
    first_sequence on, `per_sequence` in each, the first of them at first_offset.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    alike: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
    gaps: list[int] = []  # those in `alike`, ascending
    opened = 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not alike[gap]:
                bisect.insort(gaps, gap)
            alike[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = alike[gap].pop()
                if not alike[gap]:
                    del gaps[at]
            else:
                gap, first, n = size, opened, -(-left // (size // length))
                opened += n
            each = gap // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, rank + full * each, each, first, size - gap))
                leave(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:  # fewer pieces than one more sequence takes
                plan.append((length, rank, rank + left, left, first + full, size - gap))
                leave(gap - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(gap, first + full, n - full)
    return plan


def pack(docs: DataFrame, contents: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A null or empty
    text is one piece of one id. Repeated rows and null ids are packed like any others, other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(cut_and_measure(docs, contents, size), "pieces")
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit(counts, size), PLAN_SCHEMA)
    ranked = pieces.join(ranks, ["length", "part"]).withColumn("rank", F.col("nth") + F.col("rank_before"))
    nth = F.col("rank") - F.col("rank_from")
    # The plan's size depends on the number of lengths, not of documents.
    return (ranked.join(F.broadcast(plan), "length")
            .where("rank >= rank_from and rank < rank_to")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + F.pmod(nth, F.col("per_sequence")) * F.col("length")).alias("offset")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents packed into sequences of 2048 tokens."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))
