"""Token ids in grammar-compressed shards.

Each shard holds the ids of consecutive documents. Re-Pair compresses it: frequent pairs of
neighbouring symbols are replaced by new symbols, again and again, and the shard keeps the
rules, the remaining sequence and how many ids each symbol stands for. With these lengths a
reader finds any stretch of ids and expands only the symbols that cover it.

Shards are rows of a Parquet table, so Spark writes them to any store, and a lost executor
leaves no half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.encoding import tokenizer_file, wordwise_encoder
from waybill.llm.text import id_and_text, read_table, stored

# Ids in a shard (a longer document makes a longer shard), rounds of replacement, rules a
# round may add, and how often a pair must occur.
SHARD_IDS, ROUNDS, RULES_A_ROUND, LEAST_COUNT = 1 << 21, 5, 1 << 12, 8
FIRST_RULE = 1 << 20  # above every id of the tokenizers
END = 0
_SLOTS = 1 << 17

SHARD_SCHEMA = ("part int, shard int, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
                "rules binary, round_ends binary, lengths binary, sequence binary")


@dataclass
class Grammar:
    """Rule i replaces symbol FIRST_RULE + i by a pair; a round's rules use earlier symbols only."""

    rules: np.ndarray  # (n, 2)
    round_ends: np.ndarray  # number of rules after each round
    lengths: np.ndarray  # ids that each rule's symbol stands for
    sequence: np.ndarray


def _slots(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)


def _pairs(symbols: np.ndarray) -> np.ndarray:
    return (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]


def compress(ids: np.ndarray) -> Grammar:
    """Re-Pair in rounds: each replaces the most frequent pairs at once, from left to right."""
    symbols = ids.astype(np.uint32)
    rules, lengths, ends = np.zeros((0, 2), np.uint32), np.zeros(0, np.int64), []
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        pairs = _pairs(symbols)
        found, counts = np.unique(pairs, return_counts=True)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")][:RULES_A_ROUND]
        # One pair for each slot of the lookup table; the others wait for the next round.
        chosen = found[often]
        chosen = chosen[np.sort(np.unique(_slots(chosen), return_index=True)[1])]
        if not len(chosen):
            break
        table, symbol = np.full(_SLOTS, np.uint64(2**64 - 1)), np.zeros(_SLOTS, np.uint32)
        table[_slots(chosen)] = chosen
        symbol[_slots(chosen)] = FIRST_RULE + len(rules) + np.arange(len(chosen), dtype=np.uint32)
        slots = _slots(pairs)
        at = np.flatnonzero(table[slots] == pairs)
        # Of pairs that overlap, every second one is replaced, counted from the run's start.
        begins = np.concatenate([[True], np.diff(at) > 1]) if len(at) else np.zeros(0, bool)
        rank = np.arange(len(at))
        at = at[(rank - np.maximum.accumulate(np.where(begins, rank, 0))) % 2 == 0]
        new = np.stack([chosen >> np.uint64(32), chosen & np.uint64(2**32 - 1)], 1).astype(np.uint32)
        lengths = np.concatenate([lengths, _lengths(new, lengths).sum(axis=1)])
        rules = np.concatenate([rules, new])
        ends.append(len(rules))
        symbols = symbols.copy()
        symbols[at] = symbol[slots[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
    return Grammar(rules, np.array(ends, np.int64), lengths, symbols)


def _lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many ids each symbol stands for."""
    out = np.ones(symbols.shape, np.int64)
    made = symbols >= FIRST_RULE
    out[made] = lengths[symbols[made] - FIRST_RULE]
    return out


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from `start` to `stop`, expanding only the symbols that cover them."""
    symbols, skipped = grammar.sequence, 0
    if start or stop is not None:
        ends = np.cumsum(_lengths(symbols, grammar.lengths))
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
        skipped = int(ends[first - 1]) if first else 0
        symbols = symbols[first:last + 1]
    for lower in [*grammar.round_ends[:-1][::-1], 0] if len(grammar.round_ends) else []:
        made = symbols >= FIRST_RULE + lower
        at = np.cumsum(made) - made + np.arange(len(symbols))
        out = np.empty(len(symbols) + int(made.sum()), np.uint32)
        out[at[~made]] = symbols[~made]
        pair = grammar.rules[symbols[made] - FIRST_RULE]
        out[at[made]], out[at[made] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols[start - skipped: None if stop is None else stop - skipped]


def write_shards(docs: DataFrame, contents: str, name: str = "token-shards") -> DataFrame:
    """Encode the documents in ascending doc_id order and store their shards; returns that table.

    A null or empty text is the end id alone. Rows with one doc_id stand side by side in the
    order of their texts, a null doc_id first. No documents make no shards.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = wordwise_encoder(contents, blank_joins=True)
        doc_ids, parts, total, shard, part = [], [], 0, 0, None

        def row():
            g = compress(np.concatenate(parts))
            values = [part, shard, total, doc_ids, [len(p) for p in parts], g.rules.astype("<u4").tobytes(),
                      g.round_ends.astype("<i8").tobytes(), g.lengths.astype("<i8").tobytes(),
                      g.sequence.astype("<u4").tobytes()]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              names=[f.split()[0] for f in SHARD_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, text, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part"))):
                doc_ids.append(doc_id)
                parts.append(np.append(encoder.ids(text), np.uint32(END)).astype(np.uint32))
                total += len(parts[-1])
                if total >= SHARD_IDS:
                    yield row()
                    doc_ids, parts, total, shard = [], [], 0, shard + 1
        if parts:
            yield row()

    ordered = (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))
    return stored(ordered.mapInArrow(encode, SHARD_SCHEMA), name)


def read_documents(shards: DataFrame) -> DataFrame:
    """Each document's place and checksum, from its expanded ids: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it.
    """
    before = lambda *keys: (Window.partitionBy(*keys) if keys else Window)
    counts = shards.select("part", "shard", "n_ids")
    # As many rows as the writing job had partitions, so one task can add them up.
    parts = counts.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("part_start"))
    starts = (counts.withColumn("shard_start", F.sum("n_ids").over(before("part").orderBy("shard")) - F.col("n_ids"))
              .join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                grammar = Grammar(np.frombuffer(r["rules"], "<u4").reshape(-1, 2), np.frombuffer(r["round_ends"], "<i8"),
                                  np.frombuffer(r["lengths"], "<i8"), np.frombuffer(r["sequence"], "<u4"))
                data = memoryview(expand(grammar).astype("<u4").tobytes())
                sizes = np.array(r["doc_lengths"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(data[4 * (b - n): 4 * b]) for n, b in zip(sizes.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()), pa.array(r["start"] + ends - sizes, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.join(F.broadcast(starts), ["part", "shard"])
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as compressed shards and describe each document as read back."""
    shards = write_shards(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return read_documents(shards)
