"""Line, string and document repeats against versions that compare everything."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from waybill.llm import lines, near_duplicates, repeats
from waybill.llm.text import stored

SCHEMA = "doc_id long, text string"


def test_lines_against_all_pairs(spark):
    r = random.Random(1)
    common = [" ".join(r.choice("abcdefghijklmnop") * r.randint(1, 3) for _ in range(r.randint(1, 14))) for _ in range(20)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "A b\n\nC")]
    for i in range(4, 60):
        text = []
        for _ in range(r.randint(1, 6)):
            words = r.choice(common).split()
            if r.random() < 0.5:
                words[r.randrange(len(words))] = r.choice("xyz")
            text.append(" ".join(words))
        rows.append((i, "\n".join(text)))
    seen, expected = [], {}
    for doc_id, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split())
            if not (words and any(5 * len(words & s) >= 4 * len(words | s) for s in seen)):
                kept.append(line)
            if words:
                seen.append(words)
        expected[doc_id] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tokens", F.lit("another column"))
    found = lines.remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "tokens", "n_removed"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_stored_steps_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+", disk.getAllFiles().mkString(",")))
    numbers = spark.range(1000).repartition("id")
    before = shuffled()
    numbers.write.format("noop").mode("overwrite").save()
    kept = shuffled()
    assert kept - before
    stored(numbers, "numbers")
    # Spark removes them in the background.
    until = time.monotonic() + 10
    while shuffled() - kept and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - kept


def test_lines_of_no_documents_and_of_repeated_rows(spark):
    assert lines.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "one two three four five six"
    rows = [(None, text), (1, text + "\nother"), (2, "a b c d e"), (2, "a b c d e"), (3, "a b c d")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["n_removed"]) for r in found) == [
        (0, text, 0), (1, "other", 1), (2, "a b c d e", 0), (2, "a b c d e", 0), (3, "", 1)]


def test_a_text_of_many_lines_is_split_once(spark):
    text = "\n".join(f"line{i} a{i}" for i in range(30_000))
    docs = spark.createDataFrame([(1, text + "\nline1 a1")], SCHEMA)
    start = time.monotonic()
    assert [tuple(r) for r in lines.remove_repeated_lines(docs).collect()] == [(1, text, 1)]
    # A split for each line takes minutes.
    assert time.monotonic() - start < 30


def _without_repeats(rows):
    seen, out = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k:k + 100]
            if window in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_strings_against_all_windows(spark):
    r = random.Random(3)
    base = ["".join(r.choice("abcdefgh ") for _ in range(400)) for _ in range(4)]
    rows = [(0, "a" * 300), (1, "ab" * 200 + "x" + "ab" * 100), (2, None), (3, ""), (4, base[1][:99]),
            (5, base[1][:100] * 2 + base[1]), (6, ("0123456789" * 3 + "x") * 12)]
    for i in range(7, 90):
        text = ""
        for _ in range(r.randint(1, 5)):
            source, at = r.choice(base), r.randint(0, 300)
            text += source[at:at + r.randint(20, 300)] + r.choice(["", "q", "é" * r.randint(1, 60), "-" * r.randint(1, 140)])
        rows.append((i, text))
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).drop("kept").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _without_repeats(rows)


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_groups_against_all_pairs(spark, words, percent):
    r = random.Random(5)
    texts: list[list[str]] = []
    for _ in range(120):
        texts.append([f"w{r.randrange(3000)}" for _ in range(r.choice([1, 3, 4, 9, 11, 13, 14, 16, 17, 19, 25, 60, 150]))])
        for _ in range(r.randint(0, 4)):
            copy = list(r.choice(texts[-3:]))
            for _ in range(r.randint(0, 2)):
                copy = r.choice([copy + ["new"], copy[1:] or copy, ["First", *copy], copy])
            texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(9000, None), (9001, ""), (9002, " \n")]
    sets = {i: {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
            for i, w in ((i, (t or "").lower().split()) for i, t in rows)}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if x == high else x for i, x in root.items()}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), percent, words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_shingles_are_stored_only_for_sets_that_may_link(spark, monkeypatch):
    made, rows = near_duplicates.Scratch.stored, []

    def noted(self, df):
        out = made(self, df)
        if "found" in df.columns:
            rows.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates.Scratch, "stored", noted)
    # Texts with a long passage in common share lists, but are too different to link.
    passage = " ".join(f"common{i}" for i in range(70))
    texts = [passage + "".join(f" own{n}x{i}" for i in range(30)) for n in range(20)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), SCHEMA))
    assert all(r["component_id"] == r["doc_id"] for r in found.collect())
    assert rows and not any(rows)


def test_groups_with_repeated_and_missing_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, b), (2, a + " more"), (3, b + " more"), (None, c), (None, c + " more"), (None, c), (7, d), (7, d), (8, None), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [
        (0, 0), (0, 0), (0, 0), (1, 1), (1, 1), (2, 1), (3, 1), (7, 7), (7, 7), (8, 8), (8, 8), (9, 9)]
    kept = [(r["doc_id"], r["text"]) for r in near_duplicates.first_of_groups(docs, 80, 5).collect()]
    of_c = [row for row in kept if row[0] is None]
    assert len(of_c) == 1 and of_c[0] in rows
    assert sorted((i, t or "") for i, t in kept if i) == sorted([(1, a), (1, b), (7, d), (8, ""), (8, ""), (9, "")])


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert lines.remove_repeated_lines(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
