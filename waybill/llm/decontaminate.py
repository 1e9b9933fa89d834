"""Find benchmark items in documents, also where some of their words were changed.

A document holds an item if a passage of it has enough of the item's words in order: their
longest common subsequence decides, so changed, added and missing words don't hide an item.
Where the match is weaker, the item's answer must stand in the passage as well. An item may
miss only so many words, so a passage that holds it has several of the item's rarest words;
only passages with those are compared, and no others could match.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.text import id_and_text, read_table

# Shares of an item's words, in order, that confirm it alone or together with its answer.
MATCH, MATCH_WITH_ANSWER = 0.8, 0.6
# Length of a passage as a multiple of the item's.
REACH = 3
# Words searched at a time.
STRETCH = 1 << 20
TRIM = b".,;:!?\"'()[]{}"


class Numbers(dict):
    """Numbers of the items' words, in lower case without punctuation around them; 0 for all others."""

    def __init__(self, known: dict[bytes, int]):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        out = self[word] = self.known.get(word.strip(TRIM), 0)
        return out

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def lowered(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").split()


def places_of(item: list) -> dict:
    """For each word the bits of its places in an item."""
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_subsequence(places: dict, n: int, passage: list) -> int:
    """Length of the longest common subsequence with an item of n words, a bit for each."""
    row = full = (1 << n) - 1
    for word in passage:
        if word in places and (match := places[word] & row):
            row = (row + match | row - match) & full
    return n - row.bit_count()


@dataclass
class Item:
    item_id: int
    words: list[int]
    answer: list[int]

    def __post_init__(self):
        self.places, self.answer_places, self.counts = places_of(self.words), places_of(self.answer), Counter(self.words)
        self.needed = math.ceil(MATCH_WITH_ANSWER * len(self.words) - 1e-9)

    def share_in(self, passage: list[int]) -> float:
        """The share of the item's words that a passage has in order, 0 if that doesn't confirm it."""
        share = common_subsequence(self.places, len(self.words), passage) / len(self.words)
        confirmed = share >= MATCH or share >= MATCH_WITH_ANSWER and \
            common_subsequence(self.answer_places, len(self.answer), passage) == len(self.answer)
        return share if confirmed else 0.0

    def rare_words(self, frequency: list[int]) -> tuple[list[int], int]:
        """Rare words of the item, and how many of them at least are in a passage that holds it.

        The frequencies decide only how few passages are compared, not which ones match.
        """
        chosen, least = [], self.needed - len(self.words)
        for word in sorted(self.counts, key=frequency.__getitem__):
            chosen.append(word)
            least += self.counts[word]
            if 2 * least >= self.needed:
                break
        return chosen, least


def items_of(benchmark: DataFrame) -> tuple[list[Item], dict[bytes, int]]:
    """The benchmark items, a set of queries small enough for every task, and the numbers of their words.

    An item's answer is its last line, or without one its last sentence. Items without words
    can't be found.
    """
    out, known = [], {}
    numbers = lambda text: [known.setdefault(w.strip(TRIM), len(known) + 1) for w in lowered(text)]
    for r in benchmark.select("item_id", "text").dropna().distinct().orderBy("item_id", "text").collect():
        last = r["text"].strip().rstrip(".!?").replace("\n", ". ").split(". ")[-1]
        if words := numbers(r["text"]):
            out.append(Item(r["item_id"], words, numbers(last)))
    return out, known


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id and the best share of its words.

    Every passage of every document is searched, at REACH times the length of each item. A null
    or empty text, an empty table or an empty benchmark gives no rows; a document given twice is
    reported once; other columns are ignored.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, matched double"
    items, known = items_of(benchmark)
    if not items:
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast((items, known))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, known = shared.value
        numbers = Numbers(known)
        for batch in batches:
            rows, ids, texts, size = [], [], [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                texts.append(numbers.of(lowered(text.as_py())))
                size += len(texts[-1])
                if size >= STRETCH:
                    rows += [(ids[k], item, share) for k, item, share in matches(texts, items, len(known))]
                    ids, texts, size = [], [], 0
            rows += [(ids[k], item, share) for k, item, share in matches(texts, items, len(known))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.float64()))],
                names=["doc_id", "item_id", "matched"])

    found = id_and_text(docs).mapInArrow(search, schema)
    return found.groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"))


def candidates(words: np.ndarray, items: list[Item], n_known: int) -> tuple[np.ndarray, np.ndarray]:
    """Items and places, in order, where the first of enough rare words of an item stands within its reach."""
    frequency = np.bincount(words, minlength=n_known + 1).tolist()
    rare = [item.rare_words(frequency) for item in items]
    least, reach = np.array([n for _, n in rare]), np.array([REACH * len(item.words) for item in items])
    # For each word the items that it is a rare word of.
    word = np.array([w for chosen, _ in rare for w in chosen])
    owner = np.repeat(np.arange(len(items)), [len(chosen) for chosen, _ in rare])[np.argsort(word, kind="stable")]
    sizes = np.bincount(word, minlength=n_known + 1)
    starts = np.cumsum(sizes) - sizes
    places = np.flatnonzero(sizes[words] > 0)
    each = sizes[words[places]]
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    item = owner[np.repeat(starts[words[places]], each) + nth]
    # One sorted row of places for all items, too far apart to be within reach of each other.
    apart = len(words) + int(reach.max())
    row = np.sort(item * apart + np.repeat(places, each))
    item = row // apart
    last = np.arange(len(row)) + least[item] - 1
    near = last < len(row)
    near[near] = row[last[near]] - row[near] < reach[item[near]]
    return item[near], row[near] % apart


def matches(texts: list[np.ndarray], items: list[Item], n_known: int) -> Iterator[tuple[int, int, float]]:
    """The text's number, the item's id and the best share for each item that a text holds."""
    words = np.concatenate([*texts, np.zeros(0, np.int32)])
    ends = np.cumsum([len(t) for t in texts])
    found: dict[tuple[int, int], float] = {}
    searched = {}
    for k, place in zip(*(a.tolist() for a in candidates(words, items, n_known))):
        item, text = items[k], int(np.searchsorted(ends, place, "right"))
        reach, end = REACH * len(item.words), int(ends[text])
        start = max(end - len(texts[text]), place - reach + 1, searched.get(k, 0))
        searched[k] = place + 1
        around = words[start: min(end, place + reach)].tolist()
        if common_subsequence(item.places, len(item.words), around) < item.needed:
            continue
        for i in range(place + 1 - start):
            if around[i] in item.places and (share := item.share_in(around[i: i + reach])):
                found[text, item.item_id] = max(share, found.get((text, item.item_id), 0.0))
    for (text, item_id), share in found.items():
        yield text, item_id, share


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with that item."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that hold a benchmark item."""
    leaks = find_items(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
