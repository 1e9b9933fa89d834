"""Replace personal data by surrogates that keep its type, format, script and gender.

A surrogate is a keyed function of what is replaced, so one person, address or number has one
surrogate in all documents, and nobody without the key can tell which. Letters become letters
of the same kind and script, digits stay digits, and payment cards keep their check sum. A
name keeps its title and its last letter, which carry its gender in many languages. A name is
known by its title, and then replaced wherever the same document mentions it. Where two
originals would get one surrogate, or a surrogate is itself an original, the key is varied for
the later one until all are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.text import read_table, stored

# Titles that a name follows, in the languages they are used in; those in full can't end a sentence before the name.
TITLES = ("(?:Mr|Mrs|Ms|Mx|Miss|Mister|Dr|Prof|Rev|Hon|Herr|Herrn|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|Señor|Señora|Señorita"
          "|Sr|Sra|Srta|Signor|Signora|Sig|Dott|MR|MRS|MS|DR|PROF|Господин|Госпожа|Г-н|Г-жа|Κύριος|Κυρία)\\.?"
          "|(?:Doctor|Professor|Reverend|Sir|Dame|Lord|Lady|Madam|Doktor|Fräulein|Docteur|Professeur|Doctora|Profesor|Profesora"
          "|Dottore|Dottoressa|Professore|Professoressa|Senhor|Senhora|Доктор|Профессор)")
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
# With a country code or an area code in brackets; in groups of 3, 3 and 4 digits; with a leading zero and 9 digits or more, but no date.
PHONE = (r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
         r"|\+\d{1,3}[ .-]?\(0\)[ .-]?\d{2,4}(?:[ .-]?\d{2,8}){1,3}(?!\d)"
         r"|(?<![\w.,+/-])(?:1[ .-])?\d{3}(?:-\d{3}-| \d{3} |\.\d{3}\.)\d{4}(?![\w-])"
         r"|(?<![\w.,+/-])(?!\d\d[./-]\d\d[./-]\d{4}(?!\d))(?=0(?:[ /.-]?\d){8,12}(?!\d))0\d{1,4}(?:[ /-]\d{2,8}|\.\d\d(?!\d)){1,4}(?![\w-])")
CARD = r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"
NATIONAL_ID = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
LETTER = r"[\p{L}\p{M}]"
# A word of a name, without the s of a genitive; initials and words like "von" may stand before it.
NAME_WORD = rf"\p{{Lu}}(?:{LETTER}|['’-](?!s(?!{LETTER})){LETTER})++"
BEFORE = r"(?:(?:\p{Lu}\.|von|van|der|den|de|la|del|di|da|dos|du|le|al|bin|ibn) ?\b)*"
TITLED_NAME = rf"(?<!\p{{L}})(?:(?:{TITLES}) )+({BEFORE}{NAME_WORD}(?: {BEFORE}{NAME_WORD}){{0,2}})"
NUMBERS = "|".join((EMAIL, IP_ADDRESS, CARD.replace(r"\1", r"[ -]?").replace("([ -]?)", "[ -]?"), PHONE, NATIONAL_ID))

# A character is replaced by one of its own row.
ALIKE = ("123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ", "áéíóúàèìòùâêîôûäöü",
         "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄÖÜ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
         "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
# A letter in none of the rows gets one of its script and case.
OTHER_LETTERS = ((r"^[\p{IsCyrillic}&&\p{Lu}]$", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"), (r"^[\p{IsCyrillic}&&\p{L}]$", "абвгдежзиклмнопрстуф"),
                 (r"^[\p{IsGreek}&&\p{Lu}]$", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ"), (r"^[\p{IsGreek}&&\p{L}]$", "αβγδεζηθικλμνοπρστυφχψω"),
                 (r"^[\p{IsLatin}&&\p{Lu}]$", "BCDFGHJKLMNPQRSTVWXZ"), (r"^[\p{IsLatin}&&\p{L}]$", "abcdefghijklmnoprstuvwyz"))


def _chars(word: Column) -> Column:
    return F.filter(F.split(word, ""), lambda c: c != "")


def _disguised(word: Column, seed: Column, keep_last: int = 0) -> Column:
    """Each letter and digit exchanged for a like one, by the seed and its position."""
    length = F.length(word)

    def one(c: Column, i: Column) -> Column:
        draw, out = F.xxhash64(seed, i), F.when(i >= length - keep_last, c)
        drawn = lambda row: F.substring(F.lit(row), F.pmod(draw, F.lit(len(row))).cast("int") + 1, F.lit(1))
        for row in ALIKE:
            out = out.when(F.instr(F.lit(row), c) > 0, drawn(row))
        for pattern, row in OTHER_LETTERS:
            out = out.when(c.rlike(pattern), drawn(row))
        return out.otherwise(c)

    return F.array_join(F.transform(_chars(word), one), "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a number's digits modulo 10, for an even number of digits."""
    doubled = lambda d: F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)
    values = F.transform(_chars(digits), lambda d, i: F.when(i % 2 == 0, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, d: a + d) % 10


def _is_address(found: Column) -> Column:
    return found.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$")


def _canonical(found: Column) -> Column:
    """What all spellings of one original have in common."""
    digits = F.regexp_replace(found, r"\D", "")
    return (F.when(F.contains(found, F.lit("@")), F.lower(found))
            .when(_is_address(found), found)
            .when(found.rlike(r"^[+(\d]"), digits).otherwise(found))


def _surrogate(original: Column, key: str, turn: Column) -> Column:
    """The surrogate of an email, address, number or a name's single word."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), _canonical(original)), 256)
    email = F.concat(_disguised(F.substring_index(original, "@", 1), seed), F.when(turn > 0, turn.cast("string")).otherwise(""),
                     F.lit("@mail"), F.pmod(F.xxhash64(seed), F.lit(10_000)).cast("string"), F.lit(".example.com"))
    octets = F.array_join(F.transform(F.split(original, r"\."), lambda _, i:
                                      (F.pmod(F.xxhash64(seed, i), F.lit(223)) + 1).cast("string")), ".")
    digits = F.regexp_replace(original, r"\D", "")
    # Digits are drawn by their place among the digits, so other separators don't matter.
    new = F.concat(F.substring(digits, 1, 1), _disguised(F.substring(digits, 2, 99), seed))
    head = F.substring(new, F.lit(1), F.length(new) - 1)
    last = F.pmod(_check_sum(digits) - _check_sum(F.concat(head, F.lit("0"))), F.lit(10)).cast("string")
    new = F.when(F.length(digits) == 16, F.concat(head, last)).otherwise(new)
    number = F.array_join(F.transform(_chars(original), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(new, F.length(F.regexp_replace(F.substring(original, F.lit(1), i + 1), r"\D", "")), F.lit(1)))
        .otherwise(c)), "")
    # Short names have few surrogates of their own length, so later turns add letters.
    longer = F.concat(F.substring(original, F.lit(1), F.length(original) - 1),
                      F.repeat(F.lower(F.substring(original, -2, 1)), F.floor(turn / 4).cast("int")), F.substring(original, -1, 1))
    return (F.when(F.contains(original, F.lit("@")), email)
            .when(_is_address(original), octets)
            .when(original.rlike(r"^[+(\d]"), number)
            .otherwise(_disguised(longer, seed, keep_last=1)))


def _parts(found: Column) -> Column:
    """The originals in a match: a name's words, or the match itself."""
    is_name = found.rlike(r"^\p{L}") & ~F.contains(found, F.lit("@"))
    return F.when(is_name, F.split(found, " ")).otherwise(F.array(found))


def _personal(text: Column) -> Column:
    """The pattern of a text's personal data: with its titled names, also where they stand alone."""
    titled = F.array_join(F.regexp_extract_all(text, F.lit(TITLED_NAME), F.lit(1)), " ")
    # In falling order a name comes before its own beginnings.
    names = F.array_join(F.sort_array(F.array_distinct(F.regexp_extract_all(titled, F.lit(NAME_WORD), F.lit(0))), asc=False), "|")
    name = F.concat(F.lit("(?:"), names, F.lit(f")(?!{LETTER})"))
    return F.when(names != "", F.concat(F.lit(rf"{NUMBERS}|(?<!{LETTER})"), name, F.lit("(?: "), name, F.lit(")*"))).otherwise(F.lit(NUMBERS))


def distinct_turns(originals: DataFrame, key: str) -> DataFrame:
    """The turn of each original that can't have its first surrogate: columns original, turn.

    Surrogates are compared in canonical form. In each round the originals that clash with an
    earlier one, or with any original, take their next turn; few are left after the first.
    """
    known = stored(originals.select(_canonical(F.col("original")).alias("original")).distinct()
                   .withColumn("turn", F.lit(0)), "originals")
    while True:
        named = stored(known.withColumn("surrogate", _canonical(_surrogate(F.col("original"), key, F.col("turn")))), "surrogates")
        order = Window.partitionBy("surrogate").orderBy("turn", "original")
        clashing = (named.withColumn("nth", F.row_number().over(order)).where("nth > 1").select("original")
                    .union(named.join(known.select(F.col("original").alias("surrogate")), "surrogate", "left_semi").select("original"))
                    .distinct().withColumn("again", F.lit(1)))
        clashing = stored(clashing, "clashes")
        if clashing.isEmpty():
            return named.where("turn > 0").select("original", "turn")
        known = stored(known.join(clashing, "original", "left")
                       .select("original", (F.col("turn") + F.coalesce("again", F.lit(0))).alias("turn")), "originals")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in their texts, and n_replaced, the number of places.

    Every row and column is kept (one named n_replaced is replaced); a null text stays null.
    """
    found = F.regexp_extract_all("text", F.col("_personal"), F.lit(0))
    docs = docs.withColumn("_personal", _personal(F.col("text")))
    originals = docs.select(F.explode(found).alias("match")).select(F.explode(_parts(F.col("match"))).alias("original"))
    turns = distinct_turns(originals, key)
    out = docs.withColumn("_found", found)
    if turns.isEmpty():
        out = out.withColumn("_turns", F.lit(None).cast("map<string,int>"))
    else:
        # Texts are named by a hash, so rows without or with equal ids are served as well.
        held = (docs.select(F.xxhash64("text").alias("_text"), F.explode(found).alias("match"))
                .select("_text", F.explode(_parts(F.col("match"))).alias("original"))
                .select("_text", _canonical(F.col("original")).alias("original")).distinct()
                .join(turns, "original").groupBy("_text")
                .agg(F.map_from_entries(F.collect_list(F.struct("original", "turn"))).alias("_turns")))
        out = out.withColumn("_text", F.xxhash64("text")).join(held, "_text", "left").drop("_text")

    def replaced(match: Column) -> Column:
        turn = lambda part: F.coalesce(F.element_at("_turns", _canonical(part)), F.lit(0))
        return F.array_join(F.transform(_parts(match), lambda p: _surrogate(p, key, turn(p))), " ")

    between = F.split("text", F.col("_personal"), -1)
    pieces = F.zip_with(between, F.transform("_found", replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return (out.withColumn("text", F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(F.col("text")))
            .withColumn("n_replaced", F.coalesce(F.size("_found"), F.lit(0))).drop("_found", "_turns", "_personal"))


def private_documents(spark: SparkSession, folder: str, key: str = "waybill") -> DataFrame:
    """Every document with surrogates for personal data. Give a secret key for texts that leave the house."""
    return replace_personal_data(read_table(spark, folder, "documents"), key).select("doc_id", "text", "n_replaced")
