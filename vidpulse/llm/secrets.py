"""Scan documents for secrets through a ledger of what was scanned before.

Every version of a text is addressed by its SHA-256 (its blob). The ledger, a
Parquet table, holds the findings of each pair of blob and rule version. Only
pairs that it lacks are scanned, once however many paths hold the blob, and
findings are joined back to all paths. After a change of the rules, raise
RULES_VERSION: all blobs are then due again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import small
from vidpulse.llm.words import slices
from vidpulse.session import scratch_dir
from vidpulse.sources.tables import read_table

RULES_VERSION = 1
# Kind, pattern, the group whose length counts and its least length.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"), 0, 64),
    ("web_token", re.compile(r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 32),
]
# Hexadecimal runs are frequent but mostly short: look for long ones only, which start at the same places.
_LONG_HEX = re.compile(r"[0-9a-f]{32,}")
BASE_KINDS = ("assign", "access", "hex")
FINDINGS = "array<struct<start:long,rule:int,end:long>>"
_FINDING = pa.struct([("start", pa.int64()), ("rule", pa.int32()), ("end", pa.int64())])


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of each secret, in code points, sorted."""
    found = []
    for number, (kind, pattern, group, least) in enumerate(RULES):
        for match in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), number, match.end()))
    return sorted(found)


def _known(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger's rows, or None before its first run."""
    try:
        return spark.read.parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """Per document: doc_id, blob and its findings; the ledger gains what was scanned.

    A null text counts as empty. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    due, known = versions.groupBy("blob").agg(F.min("doc_id").alias("path")), _known(spark, ledger)
    if known is not None:
        due = due.join(known.where(F.col("version") == RULES_VERSION), "blob", "left_anti")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[dict(zip(("start", "rule", "end"), x, strict=True)) for x in find_secrets(text.as_py())] for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(_FINDING))], names=["blob", "findings"])

    paths = small(due.select(F.col("path").alias("_path")))
    texts = versions.join(paths, F.col("doc_id").eqNullSafe(F.col("_path")), "left_semi")
    (texts.select("blob", "text").mapInArrow(scan, f"blob binary, findings {FINDINGS}")
     .groupBy("blob").agg(F.first("findings").alias("findings")).withColumn("version", F.lit(RULES_VERSION))
     .write.mode("append").parquet(ledger))
    findings = spark.read.parquet(ledger).where(F.col("version") == RULES_VERSION).select("blob", "findings")
    return versions.select("doc_id", "blob").join(findings, "blob", "left")


def _listed(spans) -> Column:
    """kind:start:end of each span, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind, *_ in RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"].cast("string"),
                                                                s["end"].cast("string"))), ",")


def _count(rule: int) -> Column:
    return F.size(F.filter("findings", lambda s: s["rule"] == rule)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, a digest of their places and all places found."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"), scratch_dir(spark, "secrets"))
    base = F.filter("findings", lambda s: s["rule"] < len(BASE_KINDS))
    counts = [_count(rule).alias(f"n_{kind}") for rule, kind in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))
