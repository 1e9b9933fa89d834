"""Find secrets in every version of every document, scanning each distinct text once.

Texts are content-addressed: a blob is a distinct text, named by its SHA-256. A ledger
table keeps what each version of the rules found in each blob. A run hashes all texts,
scans only the blobs that the ledger lacks for the current rules, appends them, and joins
the findings back to every document that holds the blob.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.text import id_and_text, read_table
from waybill.plans.store import shared_folder

# Kind, pattern, group whose length counts, and its least length. re.ASCII keeps
# case-insensitive matching to A-Z.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
RULE_VERSION = hashlib.sha256(repr([(k, p.pattern, p.flags, g, n) for k, p, g, n in RULES]).encode()).hexdigest()[:16]

LEDGER_SCHEMA = ("blob string, rule_version string, n_assign long, n_access long, n_hex long, spans string")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start, then kind as listed; code points, end exclusive."""
    found = [(m.start(), order, kind, m.end())
             for order, (kind, pattern, group, least) in enumerate(RULES)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(t) for t in batch.column("text").to_pylist()]
        counts = [[sum(kind == k for k, _, _ in spans) for spans in found] for kind, *_ in RULES]
        yield pa.RecordBatch.from_arrays(
            [batch.column("blob").cast(pa.string()), pa.array([RULE_VERSION] * len(found), pa.string()),
             *(pa.array(c, pa.int64()) for c in counts),
             pa.array([",".join(f"{k}:{a}:{b}" for k, a, b in spans) for spans in found], pa.string())],
            names=["blob", "rule_version", "n_assign", "n_access", "n_hex", "spans"])


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        known = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException:  # nothing has been scanned yet
        return spark.createDataFrame([], LEDGER_SCHEMA)
    # Two runs at once may both scan a blob; their rows are equal.
    return known.where(F.col("rule_version") == RULE_VERSION).distinct()


def scan_versions(versions: DataFrame, ledger_path: str) -> DataFrame:
    """Secrets of every document version; `ledger_path` is a folder all executors share.

    `versions` has doc_id and text, one row for each version; versions that are equal in
    text are scanned once, ever. Returns a row for each row given: doc_id, blob, n_assign,
    n_access, n_hex and spans (`kind:start:end`, comma-joined). A null or empty text has
    no secrets; a null doc_id is kept; an empty table gives an empty result; other columns
    are ignored. The ledger may be kept for as long as wanted: a changed rule has another
    rule version, so its texts are scanned anew.
    """
    spark = versions.sparkSession
    texts = id_and_text(versions).withColumn("blob", F.sha2("text", 256))
    # Each task drops its copies first, so a text with very many copies travels a few times.
    unseen = (texts.select("blob", "text").dropDuplicates(["blob"])
              .join(_ledger(spark, ledger_path).select("blob"), "blob", "left_anti"))
    unseen.mapInArrow(_scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    # Only ids and names of blobs travel here; a blob with very many copies is split by the
    # adaptive skew join, since its side of findings has one row.
    return (texts.select("doc_id", "blob")
            .join(_ledger(spark, ledger_path).drop("rule_version"), "blob"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the documents, with a digest of the spans; one lasting ledger for each input folder."""
    tag = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    ledger = os.path.join(shared_folder(spark), "waybill", "secret-ledger", tag)
    found = scan_versions(read_table(spark, folder, "documents"), ledger)
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("spans", 256).alias("base_sha256"), "spans", "blob")
