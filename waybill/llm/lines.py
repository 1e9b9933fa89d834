"""Remove lines that nearly repeat an earlier line of the corpus.

Two lines match when their sets of words have a Jaccard similarity of 0.8 or more. The join
that finds them is exact: each line's words are put in one global order, rarest first, and
lines that match share two neighbouring words among the first of that order. Neighbours are
used because lists of single words grow with the corpus, and pairs of lines with their square.
Word positions and set sizes rule out most other pairs before the sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.text import Scratch, read_table, sized, stored

# Matching lines have |A & B| * 5 >= |A | B| * 4.
PART, WHOLE = 4, 5
# Word counts are kept for this many slots of word hashes, however many words there are.
SLOTS = 1 << 15
# A set of words on more than this share of all lines counts as hot; fewer than its inverse can.
HOT_SHARE = 1e-4
# Lists name a set by this many bits of its hash and a pair by the upper 40 of its own, which halves
# what Spark shuffles. No row can hold a line whose word positions need more than the other 26 bits.
SET_BITS, PAIR_MASK = 38, -(1 << 24)


def _words(line: Column) -> Column:
    """Hashes of a line's distinct words in lower case; white space is ASCII's."""
    found = F.split(F.lower(line), "[ \\t\\r\\x0b\\x0c]+")
    return F.array_remove(F.array_distinct(F.transform(found, lambda w: F.hash(w))), F.hash(F.lit("")))


def _parities(words: Column) -> Column:
    """Whether each of 64 classes holds an odd number of the words.

    Two sets differ in at least as many words as parities.
    """
    one = F.lit(1).cast("long")
    return F.aggregate(words, F.lit(0).cast("long"), lambda found, w: found.bitwiseXOR(
        F.call_function("shiftleft", one, w.bitwiseAND(63))))


def _commonness(lines: DataFrame) -> Column:
    """For each slot of word hashes, the magnitude of its count over all lines.

    The table has SLOTS entries at any size of corpus, so the driver may hold it.
    """
    counts = (lines.select(F.explode("words").alias("word"))
              .groupBy(F.col("word").bitwiseAND(SLOTS - 1).alias("slot")).count().collect())
    magnitudes = [0] * SLOTS
    for r in counts:
        magnitudes[r["slot"]] = r["count"].bit_length()
    return F.split(F.lit(",".join(map(str, magnitudes))), ",").cast("array<bigint>")


def _by_rarity(words: Column, commonness: Column) -> Column:
    """Words as numbers in the global order: by magnitude of their count, then by hash."""
    return F.sort_array(F.transform(words, lambda w: F.shiftleft(F.get(commonness, w.bitwiseAND(SLOTS - 1)), 32)
                                    .bitwiseOR(w.cast("long").bitwiseAND((1 << 32) - 1))))


def _neighbours(tokens: Column) -> Column:
    """Hashes of the first neighbouring tokens, of which matching sets share at least one.

    A token that only this set of n has breaks two of its neighbourhoods, one that only the
    other has breaks one. For sets that match this makes 0.4 n at most.
    """
    first = F.floor(F.size(tokens) * 2 * (WHOLE - PART) / WHOLE).cast("int") + 1
    first = F.least(first, F.size(tokens) - 1)
    return F.zip_with(F.slice(tokens, 1, first), F.slice(tokens, 2, first), lambda x, y: F.xxhash64(x, y))


def _near_repeats(lines: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of words that match another set whose first line is earlier: column set."""
    scratch = Scratch(lines.sparkSession)
    total = sets.agg(F.sum("n")).first()[0] or 0
    # There are fewer than 1 / HOT_SHARE hot sets, so they fit a broadcast. One line stands for each.
    hot = sets.where(F.col("n") > max(1.0, total * HOT_SHARE)).select("set", "first")
    single = lines.where(F.col("size") >= PART).join(F.broadcast(hot), "set", "left").where("first is null or first = place")
    brief = lambda c: F.col(c).bitwiseAND((1 << SET_BITS) - 1)
    listed = (single.select(brief("set").alias("brief"), _by_rarity(F.col("words"), _commonness(lines)).alias("tokens"))
              .select("brief", F.posexplode(_neighbours(F.col("tokens"))).alias("at", "pair"))
              .select(F.col("pair").bitwiseAND(PAIR_MASK).alias("pair"),
                      F.coalesce(F.shiftleft(F.col("at").cast("long"), SET_BITS).bitwiseOR(F.col("brief")), F.lit(0)).alias("entry"))
              .repartition("pair"))
    # Both sides of this join use the same columns, never null and so without a filter of their own:
    # Spark shuffles the rows once for the two.
    several = (listed.groupBy("pair").agg(F.min(brief("entry")).alias("low"), F.max(brief("entry")).alias("high"))
               .where("low < high").select("pair"))
    # Lines with equal sets have equal entries, of which one is enough.
    shared = (listed.join(several.hint("merge"), "pair").distinct()
              .select("pair", brief("entry").alias("brief"), F.shiftrightunsigned("entry", SET_BITS).cast("int").alias("at")))
    first = Scratch(lines.sparkSession)
    lists = first.stored(shared.join(sets.drop("n").withColumn("brief", brief("set")), "brief").drop("brief"))

    def may_match(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
        """Whether word positions, sizes and parities leave room for a match of two lines of a list, b the earlier."""
        # At most the words before the shared ones in either line, and those from them on, are common.
        common = F.least(a("at"), b("at")) + F.least(a("size") - a("at"), b("size") - b("at"))
        total_size = a("size") + b("size")
        apart = F.bit_count(a("parities").bitwiseXOR(b("parities")))
        return ((a("first") > b("first"))
                & (a("size") * WHOLE >= b("size") * PART) & (b("size") * WHOLE >= a("size") * PART)
                & (common * (PART + WHOLE) >= total_size * PART)
                & (apart * (PART + WHOLE) <= total_size * (WHOLE - PART)))

    def matches(pairs: DataFrame) -> DataFrame:
        """The later sets of those pairs whose sets match."""
        pairs = scratch.stored(pairs.distinct())
        named = pairs.select(F.explode(F.array("later", "earlier")).alias("set")).distinct()
        contents = scratch.stored(single.select("set", "words").join(named, "set", "left_semi").dropDuplicates(["set"]))
        both = F.size(F.array_intersect("x", "y"))
        return stored(pairs.join(contents.toDF("later", "x"), "later").join(contents.toDF("earlier", "y"), "earlier")
                      .where(both * (PART + WHOLE) >= (F.size("x") + F.size("y")) * PART)
                      .select(F.col("later").alias("set")).distinct(), "line-matches")

    # Each list's lines are compared with its earliest first: that settles large groups of near
    # copies without their pairs. Lines still open are compared with all earlier ones.
    head = F.first(F.struct("set", "first", "at", "size", "parities")).over(Window.partitionBy("pair").orderBy("first"))
    followers = scratch.stored(lists.repartition("pair").withColumn("head", head).where(F.col("first") > F.col("head.first"))
                               .withColumn("earlier", F.when(may_match(F.col, lambda c: F.col(f"head.{c}")), F.col("head.set")))
                               .drop("head"))
    first.clear()
    found = matches(followers.where("earlier is not null").select(F.col("set").alias("later"), "earlier"))
    followers = followers.drop("earlier")
    rest = followers.join(sized(found), "set", "left_anti")
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    found = found.union(matches(rest.alias("a").join(followers.alias("b"), (a("pair") == b("pair")) & may_match(a, b))
                                .select(a("set").alias("later"), b("set").alias("earlier"))))
    scratch.clear()
    return found


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without lines that match an earlier line, in the order of doc_id and line.

    Adds n_removed, the number of lines taken out of each text (a column of that name is
    replaced). Lines without words stay, and so does a null text. A null doc_id comes first in
    the order. Rows equal in doc_id and text are one document: neither loses lines to the other.
    """
    keyed = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))),
                              "_text": F.xxhash64("text")})
    split = keyed.select("_id", "_text", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    # One number gives the order of all lines.
    place = F.col("_id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col("line")
    lines = stored(split.select("_id", "_text", "line", _words(F.col("content")).alias("words"))
                   .select("*", F.size("words").alias("size"), F.xxhash64(F.sort_array("words")).alias("set"),
                           _parities(F.col("words")).alias("parities")), "lines").where("size > 0 and set is not null").withColumn("place", place)
    sets = stored(lines.groupBy("set").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.min("size").alias("size"),
                                           F.min("parities").alias("parities")), "line-firsts")
    near = _near_repeats(lines, sets).withColumn("near", F.lit(True))
    # All lines of a set go if it matches an earlier one, and all but the first if it does not.
    repeated = sets.join(near, "set", "left").where("near or n > 1").select("set", "first", "near")
    removed = (lines.join(repeated, "set").where("near or place > first")
               .groupBy("_id", "_text").agg(F.collect_set("line").alias("_removed")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    cut = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return (keyed.join(removed, ["_id", "_text"], "left")
            # A column of its own, so that a text is split once and not for each of its lines.
            .withColumn("_lines", F.when(F.col("_removed").isNotNull(), F.split("text", "\n")))
            .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(cut))
            .withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0)))
            .drop("_id", "_text", "_removed", "_lines"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that nearly repeat earlier ones."""
    return remove_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "n_removed")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without repeated lines; one that has no words left, but had some, goes."""
    left = remove_repeated_lines(docs)
    return left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \t-\r]")).select(*docs.columns)
