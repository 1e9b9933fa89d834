"""Groups of documents whose sets of word shingles overlap almost wholly.

The join is exact, and treats sets by their size. Small sets enumerate subsets of a fixed size:
two of them that link are equal but for one shingle, so one's whole set is the other's without
a shingle. Large sets go through inverted lists: a hash deals the shingles out to one part more
than two linked sets may differ in, so at least one part is the same in both, and its list holds
both. One left-out shingle costs a row for each shingle, fewer than lists would have to hold;
from the size on where two may be left out, rows would grow with the square, and lists are
cheaper. That sets the boundary.

Equal sets are one node from the start. Then each list links its sets to one of them, in a few
rounds, which joins large groups of near copies without their pairs; only sets that are still
apart are compared with each other. Links are confirmed on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.components import connected_components
from waybill.llm.text import Scratch, SubstringHash, id_and_text, read_table, sized, stored

SHINGLE_WORDS = 4
# Sets link when 100 * |A & B| >= PERCENT * |A | B|.
PERCENT = 85
SKETCH_LONGS = 8
# How often each list links its sets to one of them before all that are apart are compared.
STAR_ROUNDS = 4
LEVEL_RATIO = 1.4


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct shingles of a text, ascending.

    Words are in lower case (A to Z only). A shorter text is one shingle, one without words none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    k = min(words, len(found))
    return np.unique(SubstringHash(b" ".join(found)).of(starts[:len(starts) - k + 1], ends[k - 1:]))


def most_apart(total: int, percent: int) -> int:
    """In how many shingles two linked sets differ at most, `total` being their summed size."""
    return total * (100 - percent) // (100 + percent)


def small_size(percent: int) -> int:
    """The largest size at which linked sets differ in one shingle at most."""
    n = 1
    while most_apart(2 * (n + 1), percent) <= 1:
        n += 1
    return n


def signatures(found: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Values of which two linked, unequal sets have at least one in common."""
    n, small = len(found), small_size(percent)
    out = [np.zeros(0, np.uint64)]
    if 1 < n <= small:
        whole = found.sum(dtype=np.uint64)
        out.append(np.append(whole - found, whole))
    # Sets are compared at the level of the larger one's size.
    low = small + 1
    while low * percent <= n * 100:
        high = int(low * LEVEL_RATIO) + 1
        if n < high:
            apart = most_apart(2 * (high - 1), percent)
            spare = 2 + apart // 20
            parts = apart + 1 + spare
            part = ((found >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
            # Sums modulo 2^64, from halves that stay exact as floating-point numbers.
            halves = [np.bincount(part, (found >> np.uint64(s) & np.uint64(0xFFFFFFFF)).astype(float), parts).astype(np.uint64)
                      for s in (0, 32)]
            sums = halves[0] + (halves[1] << np.uint64(32))
            used = np.bincount(part, minlength=parts) > 0
            named = sums ^ ((np.arange(parts, dtype=np.uint64) + np.uint64(low << 24)) * np.uint64(0x9E3779B97F4A7C15))
            # Equal parts may all be empty only if both sets have more empty ones than are spare.
            out.append(named if parts - used.sum() > spare else named[used])
        low = high
    return np.concatenate(out)


def sketch(found: np.ndarray) -> np.ndarray:
    """Parities of the shingles in each of 512 classes; sets differ in at least as many shingles as bits."""
    bits = np.bincount((found & np.uint64(64 * SKETCH_LONGS - 1)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def fine_sketch(found: np.ndarray) -> np.ndarray | None:
    """As `sketch`, for sets that are too large for it: about as many classes as shingles, a power of two."""
    if len(found) <= 64 * SKETCH_LONGS:
        return None
    classes = 1 << (len(found) - 1).bit_length()
    bits = np.bincount((found & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


_SKETCH = [f"s{i}" for i in range(SKETCH_LONGS)]


def _node(found: np.ndarray) -> int | None:
    """A hash of the whole set; none for an empty one."""
    return int((found * (found | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)) if len(found) else None


def _sets(percent: int, words: int):
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            sketches = np.stack([sketch(s) for s in sets]) if sets else np.zeros((0, SKETCH_LONGS), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) for s in sets], pa.int64()), *(pa.array(sketches[:, i]) for i in range(SKETCH_LONGS)),
                 pa.array(list(map(fine_sketch, sets)), pa.list_(pa.int64())),
                 pa.array([signatures(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "row", "n", "node", *_SKETCH, "fine", "signatures"])
    return made


def _contents(words: int):
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([shingles(t, words).view(np.int64) for t in batch.column("text").to_pylist()],
                                                pa.list_(pa.int64()))], names=["node", "found"])
    return made


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of a and b leave room for a link."""
    total = F.col("a.n") + F.col("b.n")
    apart = sum((F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in _SKETCH), F.lit(0))
    return ((F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
            & (apart * (100 + percent) <= total * (100 - percent)))


def _may_link_finely(percent: int) -> Column:
    """Whether the finer sketches x and y of sets of n and m shingles leave room for a link."""
    def halved(a: str, b: str) -> Column:
        # Halves of a sketch add up to that with half as many classes. Linked sets are of like size.
        half = F.floor(F.size(a) / 2).cast("int")
        return F.when(F.size(a) > F.size(b), F.zip_with(F.slice(a, F.lit(1), half), F.slice(a, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(a))

    apart = F.aggregate(F.zip_with(halved("x", "y"), halved("y", "x"), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, b: s + b)
    return F.coalesce(apart * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent), F.lit(True))


def _row() -> Column:
    """A hash of id and text: ids may be missing or stand for several texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's group: doc_id, n_shingles and component_id, the group's smallest doc_id.

    A null or empty text links with nothing, nor does one without words. Rows that repeat a
    doc_id come back as often as given. A null doc_id is never a group's name unless all are
    null. Other columns are ignored; no documents give no rows.
    """
    return _grouped(docs, percent, words).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def _grouped(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """For each document doc_id, row, n, component_id and root, which no two groups have in common."""
    scratch = Scratch(docs.sparkSession)
    texts = id_and_text(docs).withColumn("row", _row())
    kinds = ", ".join(f"{s} long" for s in _SKETCH)
    first = Scratch(docs.sparkSession)
    signed = first.stored(texts.mapInArrow(
        _sets(percent, words), f"doc_id long, row long, n long, node long, {kinds}, fine array<long>, signatures array<long>"))
    sets = stored(signed.drop("signatures", "fine"), "sets")
    nodes = stored(sets.where("n > 0").groupBy("node").agg(*(F.min(c).alias(c) for c in ["doc_id", "row", "n", *_SKETCH])), "nodes")

    listed = signed.select("node", F.explode("signatures").alias("signature")).repartition("signature").distinct()
    several = listed.groupBy("signature").agg(F.count("*").alias("size")).where("size > 1").select("signature")
    shared = scratch.stored(listed.join(several, "signature"))

    fine = scratch.stored(signed.where("n > 0").groupBy("node").agg(F.min("n").alias("n"), F.min("fine").alias("fine")))
    first.clear()

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs of nodes (a, b) whose sets link."""
        step = Scratch(docs.sparkSession)
        # Long texts share common passages with many others, and their sets are large, so most are told apart first.
        pairs = step.stored(pairs.join(fine.toDF("a", "n", "x"), "a").join(fine.toDF("b", "m", "y"), "b")
                            .where(_may_link_finely(percent)).select("a", "b"))
        # Shingles take more room than their texts, so they are made anew for the few sets that need them.
        named = step.stored(nodes.select("row", "node").join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node"))
        own = step.stored(texts.join(sized(named), "row").select("node", "text").dropDuplicates(["node"])
                          .mapInArrow(_contents(words), "node long, found array<long>"))
        one, other = own.toDF("a", "x"), own.toDF("b", "y")
        both = F.size(F.array_intersect("x", "y"))
        found = scratch.stored(pairs.join(one, "a").join(other, "b")
                               .where(both * (100 + percent) >= (F.size("x") + F.size("y")) * percent).select("a", "b"))
        step.clear()
        return found

    def mixed(groups: DataFrame | None) -> DataFrame:
        """Lists that hold more than one group, with their sets and the sets' groups."""
        placed = shared.withColumn("root", F.col("node")) if groups is None else \
            shared.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        several = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        return placed.join(several.select("signature"), "signature", "left_semi")

    links, groups = None, None
    for turn in range(STAR_ROUNDS):
        lists = scratch.stored(mixed(groups))
        heads = lists.groupBy("signature").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("order"), F.col("node").alias("head"),
                                                             F.col("root").alias("head_root"))).alias("h")).select("signature", "h.*")
        a, b = nodes.alias("a"), nodes.alias("b")
        to_head = (lists.join(heads, "signature").where("root <> head_root").select(F.col("node").alias("other"), "head").distinct()
                   .join(a, F.col("other") == F.col("a.node")).join(b, F.col("head") == F.col("b.node"))
                   .where(_may_link(percent)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
        found = confirmed(to_head)
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        groups = connected_components(links)

    # Sets that share a list and are still apart are all compared.
    apart = scratch.stored(mixed(groups).join(nodes.drop("doc_id", "row"), "node"))
    a, b = apart.alias("a"), apart.alias("b")
    across = (a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.root") < F.col("b.root")) & _may_link(percent))
              .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())
    more = confirmed(across)
    if groups is None or not more.isEmpty():
        groups = connected_components(more if links is None else links.union(more))
    scratch.clear()

    rooted = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = rooted.join(named, "root").select("node", "root", "component_id")
    return (sets.select("doc_id", "row", "n", "node").join(components, "node", "left")
            .select("doc_id", "row", "n", "root", F.coalesce("component_id", "doc_id").alias("component_id")))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the documents by their four-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def first_of_groups(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """One document of each group, that with the smallest doc_id, and all without words."""
    rows = stored(_grouped(docs, percent, words).where("n > 0").drop("n"), "grouped")
    first = rows.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min("row").alias("row")).select("row")
    later = rows.join(first, "row", "left_anti").select("row")
    repeated = rows.groupBy("row").agg(F.count("*").alias("times")).where("times > 1").select("row")
    named = docs.withColumn("_row", _row())
    match = lambda keys: F.col("_row") == keys["row"]
    gone, chosen = later.union(repeated).distinct(), repeated.join(first, "row", "left_semi")
    once = named.join(gone, match(gone), "left_anti")
    # Equal rows can't be told apart, so one of them is picked.
    picked = named.join(chosen, match(chosen), "left_semi").dropDuplicates(["_row"])
    return once.union(picked).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group, that with the smallest doc_id, by five-word shingles at 0.8."""
    return first_of_groups(docs, percent=80, words=5)
