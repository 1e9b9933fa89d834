"""Approximate nearest neighbours by inner product, from a neighbour graph.

NN-descent builds the graph: neighbours of neighbours are likely neighbours. It starts from
vectors that fall on the same side of random planes, and in each round every vector introduces
its neighbours, and those whose neighbour it is, to each other. Only pairs with a link that is
new since the last round are compared. Searches walk the graph from the query on: in each round a
query looks at the neighbours of the nearest vectors it knows.

Vectors are numbered so that near ones tend to have near numbers. A block of numbers is handled
at once, and each vector that it needs is sent to it once, not once for each list that names it.
Lists have bounded lengths, also those of vectors that very many others are close to: these take
part through a random share of their links. Equal vectors are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.numbering import consecutive_ids
from waybill.llm.text import mixed, read_table, stored

# Neighbours kept for each vector, and how many new and how many old ones it introduces in a round.
NEIGHBOURS, INTRODUCED = 48, 16
BLOCK = 1024
# Random orders that the first neighbours come from, and the planes behind each.
ORDERS, PLANES = 4, 16
# The graph is done when fewer than this share of its links changed in a round.
CHANGED, MOST_ROUNDS = 0.02, 12
# Nodes whose neighbours a query looks at in a round, nodes it remembers, and rounds.
EXPANDED, REMEMBERED, SEARCH_ROUNDS = 12, 64, 2
# Long vectors have large products whatever their direction, so that many of the longest are looked at by all queries.
LONGEST = 64

GRAPH = "block long, node long, unit binary, ids array<long>, scores array<float>, fresh array<boolean>"


def _rows(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The lists of a column, all of one length, as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(matrix).ravel(), kind))


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Stored directions as 32-bit numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _best(a: np.ndarray, b: np.ndarray, score: np.ndarray, fresh: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k highest links of each a, once each, and their rank; a link that isn't fresh stays so."""
    order = np.lexsort((fresh, b, a))
    a, b, score, fresh = (x[order] for x in (a, b, score, fresh))
    first = np.ones(len(a), bool)
    first[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b, score, fresh = (x[first] for x in (a, b, score, fresh))
    order = np.lexsort((b, -score, a))
    a, b, score, fresh = (x[order] for x in (a, b, score, fresh))
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    return tuple(x[rank < k] for x in (a, b, score, fresh, rank))


def _links(a: np.ndarray, b: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"block": a // BLOCK, "a": a, "b": b, "score": score.astype(np.float32)})


_LINK = "block long, a long, b long, score float"


def _sorted_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each stretch of BLOCK rows among themselves."""
    def compared(ids: np.ndarray, units: np.ndarray) -> list[pa.RecordBatch]:
        scores = units @ units.T
        # A node meets itself here, and is in two orders' rows at their border.
        scores[ids[:, None] == ids] = -np.inf
        k = min(NEIGHBOURS, len(ids))
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        a, b, score = np.repeat(ids, k), ids[top].ravel(), np.take_along_axis(scores, top, 1).ravel()
        return _links(*(x[score > -np.inf] for x in (a, b, score))).to_batches()

    ids, units = np.zeros(0, np.int64), None
    for batch in batches:
        if len(batch):
            ids = np.concatenate([ids, batch.column("node").to_numpy()])
            own = _units(batch.column("unit"))
            units = own if units is None else np.concatenate([units, own])
            while len(ids) >= 2 * BLOCK:
                yield from compared(ids[:BLOCK], units[:BLOCK])
                ids, units = ids[BLOCK:], units[BLOCK:]
    if len(ids):
        yield from compared(ids, units)


def _merged(nodes: pa.Table, links: pa.Table) -> pa.Table:
    """A block's graph rows with the best of their own and the given links."""
    ids = nodes.column("node").to_numpy()
    order = np.argsort(ids)
    ids, nodes = ids[order], nodes.take(order)
    old, scores, fresh = _rows(nodes.column("ids"), np.int64), _rows(nodes.column("scores"), np.float32), _rows(nodes.column("fresh"), bool)
    there = old >= 0
    a = np.concatenate([np.repeat(ids, old.shape[1])[there.ravel()], links.column("a").to_numpy()])
    b = np.concatenate([old[there], links.column("b").to_numpy()])
    score = np.concatenate([scores[there], links.column("score").to_numpy()])
    flags = np.concatenate([fresh[there], np.ones(len(links), bool)])
    a, b, score, flags, rank = _best(a, b, score, flags, NEIGHBOURS)
    at = np.searchsorted(ids, a)
    out = [np.full((len(ids), NEIGHBOURS), fill) for fill in (np.int64(-1), np.float32(-np.inf), False)]
    for matrix, values in zip(out, (b, score, flags)):
        matrix[at, rank] = values
    return pa.table({"block": nodes.column("block"), "node": pa.array(ids), "unit": nodes.column("unit"), "ids": _lists(out[0], pa.int64()),
                     "scores": _lists(out[1], pa.float32()), "fresh": _lists(out[2], pa.bool_())})


def _introduce(lists: pa.Table, members: pa.Table) -> pa.Table:
    """Links that the members of each owner's list gain by meeting each other."""
    known = members.column("member").to_numpy()
    if not len(known) or not len(lists):
        return _links(*[np.zeros(0, np.int64)] * 3)
    order = np.argsort(known)
    known, units, worst = known[order], _units(members.column("unit"))[order], members.column("worst").to_numpy()[order]
    owner, member, fresh = (lists.column(c).to_numpy() for c in ("owner", "member", "fresh"))
    order = np.lexsort((~fresh, member, owner))
    owner, member, fresh = owner[order], member[order], fresh[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (member[1:] != member[:-1])
    owner, member, fresh = owner[first], np.searchsorted(known, member[first]), fresh[first]
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    row = np.unique(owner, return_inverse=True)[1]
    table, flags = np.full((row[-1] + 1, place.max() + 1), -1), np.zeros((row[-1] + 1, place.max() + 1), bool)
    table[row, place], flags[row, place] = member, fresh
    found = []
    for at in range(0, len(table), 64):
        own, new = table[at:at + 64], flags[at:at + 64]
        met = units[own]
        scores = met @ met.transpose(0, 2, 1)
        gain = (scores > worst[own][:, :, None]) & (new[:, :, None] | new[:, None, :]) & (own >= 0)[:, :, None] & (own >= 0)[:, None, :]
        gain &= ~np.eye(own.shape[1], dtype=bool)
        n, i, j = np.nonzero(gain)
        found.append((own[n, i], own[n, j], scores[n, i, j]))
    a, b, score = (np.concatenate(x) for x in zip(*found))
    a, b, score, _, _ = _best(a, b, score, np.ones(len(a), bool), NEIGHBOURS // 2)
    return _links(known[a], known[b], score)


def _introduced(turn: int):
    """The links a node uses in a round: a random choice of its fresh and of its older ones."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = np.repeat(batch.column("node").to_numpy(), NEIGHBOURS)
            ids, fresh = _rows(batch.column("ids"), np.int64).ravel(), _rows(batch.column("fresh"), bool).ravel()
            luck = mixed((node * NEIGHBOURS * 31 + ids * 17 + turn).astype(np.uint64))
            order = np.lexsort((luck, fresh, node))
            order = order[ids[order] >= 0]
            key = node[order] * 2 + fresh[order]
            chosen = order[np.arange(len(order)) - np.searchsorted(key, key) < INTRODUCED]
            yield pa.RecordBatch.from_arrays([pa.array(x[chosen]) for x in (node, ids, fresh, luck.view(np.int64))], names=["a", "b", "fresh", "luck"])
    return made


def _aged(graph: DataFrame, used: DataFrame) -> DataFrame:
    """The graph with links that were used no longer fresh."""
    done = used.where("fresh").groupBy("a").agg(F.collect_list("b").alias("done")).withColumnRenamed("a", "node")
    old = F.transform("ids", lambda b: F.coalesce(F.array_contains("done", b), F.lit(False)))
    return (graph.join(done, "node", "left").withColumn("fresh", F.zip_with("fresh", old, lambda f, o: f & ~o))
            .select(*[c.split()[0] for c in GRAPH.split(", ")]))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Each node's neighbours by angle, nearest first: the columns of GRAPH.

    `nodes` has node, consecutive from 0, its direction `unit` (16-bit numbers) and ORDERS `codes`.
    """
    spread = (nodes.select("node", "unit", F.posexplode("codes").alias("order", "code"))
              .repartitionByRange("order", "code", "node").sortWithinPartitions("order", "code", "node"))
    links = spread.select("node", "unit").mapInArrow(_sorted_neighbours, _LINK)
    none = lambda value, kind: F.array_repeat(F.lit(value).cast(kind), NEIGHBOURS)
    graph = nodes.select(F.floor(F.col("node") / BLOCK).alias("block"), "node", "unit", none(-1, "long").alias("ids"),
                         none("-Infinity", "float").alias("scores"), none(False, "boolean").alias("fresh"))
    merge = lambda graph, links: stored(graph.groupBy("block").cogroup(links.groupBy("block")).applyInArrow(_merged, GRAPH), "neighbours")
    graph = merge(graph, links)
    for turn in range(MOST_ROUNDS):
        changed, total = graph.select(F.sum(F.size(F.filter("fresh", lambda f: f))), F.sum(F.size(F.filter("ids", lambda i: i >= 0)))).first()
        if (changed or 0) <= CHANGED * (total or 0):
            break
        chosen = graph.select("node", "ids", "fresh").mapInArrow(_introduced(turn), "a long, b long, fresh boolean, luck long")
        # A node that many name meets them through a random few: the luckiest of each share.
        used = (chosen.groupBy("b", "fresh", F.pmod("luck", F.lit(INTRODUCED)).alias("share")).agg(F.min(F.struct("luck", "a")).alias("m"))
                .select(F.col("m.a").alias("a"), "b", "fresh"))
        used = stored(used, "introduced")
        lists = used.select(F.col("a").alias("owner"), F.col("b").alias("member"), "fresh").union(used.select("b", "a", "fresh"))
        lists = lists.withColumn("block", F.floor(F.col("owner") / BLOCK))
        about = graph.select(F.col("node").alias("member"), "unit", F.element_at("scores", -1).alias("worst"))
        members = lists.select("block", "member").distinct().join(about, "member").toDF("member", "block", "unit", "worst")
        links = lists.groupBy("block").cogroup(members.groupBy("block")).applyInArrow(_introduce, _LINK)
        graph = merge(_aged(graph, used), links)
    return graph


_POOL = "block long, node long, vector array<double>, ids array<long>, scores array<double>, done array<boolean>"


def _looked_at(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """A block's queries with the best of what they knew and the given candidates."""
    own, ids, scores, done = (_rows(queries.column(c), k) for c, k in (("vector", float), ("ids", np.int64), ("scores", float), ("done", bool)))
    # The nearest that were not yet done have been expanded for this round.
    waiting = ~done & (ids >= 0)
    done |= waiting & (np.cumsum(waiting, axis=1) <= EXPANDED)
    new = candidates.column("node").to_numpy()
    with np.errstate(over="ignore", invalid="ignore"):
        found = own @ _rows(candidates.column("vector"), float).T if len(new) else np.zeros((len(own), 0))
    k = min(REMEMBERED, len(new))
    top = np.argpartition(-found, k - 1, axis=1)[:, :k] if k else np.zeros((len(own), 0), int)
    row = np.arange(len(own))
    there = ids >= 0
    a = np.concatenate([np.repeat(row, ids.shape[1])[there.ravel()], np.repeat(row, k)])
    b = np.concatenate([ids[there], new[top].ravel()])
    score = np.concatenate([scores[there], np.take_along_axis(found, top, 1).ravel()])
    flags = np.concatenate([~done[there], np.ones(len(own) * k, bool)])
    a, b, score, flags, rank = _best(a, b, score, flags, REMEMBERED)
    out = [np.full((len(own), REMEMBERED), fill) for fill in (np.int64(-1), -np.inf, False)]
    for matrix, values in zip(out, (b, score, ~flags)):
        matrix[a, rank] = values
    return pa.table({"block": queries.column("block"), "node": queries.column("node"), "vector": queries.column("vector").cast(pa.list_(pa.float64())),
                     "ids": _lists(out[0], pa.int64()), "scores": _lists(out[1], pa.float64()), "done": _lists(out[2], pa.bool_())})


def search(graph: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The nearest nodes found for each node in `wanted`: node, other and score.

    A node is its own first candidate.
    """
    vectors = nodes.select("node", "vector")
    longest = [r["node"] for r in nodes.orderBy(F.desc("length"), "node").limit(LONGEST).select("node").collect()]
    none = lambda value, kind: F.array_repeat(F.lit(value).cast(kind), REMEMBERED)
    own = wanted.join(graph.select("block", "node", "ids"), "node").join(vectors, "node")
    pools = own.select("block", "node", "vector", none(-1, "long").alias("ids"), none("-Infinity", "double").alias("scores"), none(False, "boolean").alias("done"))
    to_see = own.select("block", F.explode(F.concat("ids", F.array("node"), F.array(*map(F.lit, longest)).cast("array<long>"))).alias("node"))
    for turn in range(SEARCH_ROUNDS + 1):
        if turn:
            waiting = F.filter(F.arrays_zip("ids", "done"), lambda x: ~x["done"] & (x["ids"] >= 0))
            expanded = pools.select("block", F.explode(F.slice(waiting, 1, EXPANDED)["ids"]).alias("node")).distinct()
            to_see = expanded.join(graph.select("node", "ids"), "node").select("block", F.explode("ids").alias("node"))
        candidates = to_see.where("node >= 0").distinct().join(vectors, "node").toDF("node", "block", "vector")
        pools = stored(pools.groupBy("block").cogroup(candidates.groupBy("block")).applyInArrow(_looked_at, _POOL), "pools")
    return (pools.select("node", F.explode(F.arrays_zip("ids", "scores")).alias("x"))
            .select("node", F.col("x.ids").alias("other"), F.col("x.scores").alias("score")).where("other >= 0"))


def _described(dimensions: int):
    """Directions, lengths and sides of random planes for batches of vectors."""
    planes = np.random.default_rng(11).standard_normal((dimensions, ORDERS * PLANES))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _rows(batch.column("vector"), float)
                largest = np.abs(vectors).max(axis=1, keepdims=True)
                scaled = vectors / largest
                norm = np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))
                unit = scaled / norm
                sides = (unit @ planes > 0).reshape(len(unit), ORDERS, PLANES)
                codes = (sides * (1 << np.arange(PLANES)[::-1])).sum(axis=2)
                with np.errstate(over="ignore"):
                    length = (norm * largest).ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("first"), batch.column("vector"), pa.array([u.tobytes() for u in unit.astype(np.float16)], pa.binary()),
                     pa.array(length), _lists(codes, pa.int64()), pa.array(codes[:, 0])],
                    names=["first", "vector", "unit", "length", "codes", "code"])
    return made


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The k other rows with the largest inner product found for each query: query_id, rank, vec_id, score.

    Ranks begin at 1, ties go to the smaller vec_id, and with fewer rows each query gets them all.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do rows
    without a vec_id; shorter vectors count as ending in zeros. Equal vectors are found together.
    Repeated vec_ids are rows of their own, but never each other's neighbours. Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    plain = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), plain.alias("vector"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
        & F.exists("vector", lambda x: x != 0))
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0]
    if dimensions is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dimensions) - F.size("vector")))
    rows = rows.withColumn("vector", F.transform(padded, lambda x: x + 0.0))
    distinct = rows.groupBy("vector").agg(F.min("vec_id").alias("first"))
    described = distinct.select("first", "vector").mapInArrow(
        _described(dimensions), "first long, vector array<double>, unit binary, length double, codes array<long>, code long")
    nodes = stored(consecutive_ids(described, ["code", "first", "vector"], "node", 0).drop("code", "first"), "vector-nodes")

    placed = stored(rows.join(nodes.select("vector", "node"), "vector").select("vec_id", "is_query", "node"), "vector-places")
    wanted = placed.where("is_query").select("node").distinct()
    found = search(neighbour_graph(nodes.drop("length", "vector")), nodes, wanted)
    # Of equal vectors, the k + 1 smallest ids are enough for any query.
    copies = (placed.withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("nth") <= k + 1)
              .select(F.col("node").alias("other"), "vec_id"))
    near = found.withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "other"))).where(F.col("nth") <= k + 1)
    best = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    # A node's list is the same for all queries with that vector, each of which leaves itself out.
    listed = (near.join(copies, "other").withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
              .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("all")))
    others = F.slice(F.filter("all", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (placed.where("is_query").select(F.col("vec_id").alias("query_id"), "node").join(listed, "node")
            .select("query_id", F.posexplode(others).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", "x.score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
