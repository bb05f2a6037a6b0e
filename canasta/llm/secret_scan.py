"""Secrets in every version of every document, through an incremental ledger of scanned blobs.

A text's address is its SHA-256. The ledger, a folder of Parquet files on shared
storage, holds one row per scanned pair of address and rule version. A run scans
only texts whose pair is not there yet, each once however many documents hold it,
appends them, and joins the findings back to all documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import map_batches

# Kind, pattern, group that must be long enough, and its least length; in the order in which findings at one place are listed.
RULES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0),
]
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
_COMPILED = [(kind, re.compile(pattern, re.ASCII), group, least) for kind, pattern, group, least in RULES]

FINDING = "array<struct<start: long, rule: int, kind: string, end: long>>"


def find_secrets(text: str) -> list[dict]:
    """All findings in a text, by start and then by rule; offsets are code points."""
    found = [
        {"start": m.start(), "rule": i, "kind": kind, "end": m.end()}
        for i, (kind, pattern, group, least) in enumerate(_COMPILED)
        if kind != "assign" or ":" in text or "=" in text
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return sorted(found, key=lambda f: (f["start"], f["rule"]))


def scan(documents: DataFrame, ledger: str, version: str = RULES_VERSION, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, blob, findings) for every row of ``documents``; new blobs are added to ``ledger``.

    ``findings`` is an array ordered by start. NULL counts as an empty text, in
    which nothing is found. Repeated rows and rows without id are reported like
    any other; other columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    versions = documents.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    unseen = versions.groupBy("blob").agg(F.first("text").alias("text"))
    known = _ledger(documents, ledger)
    if known is not None:
        unseen = unseen.join(known.where(F.col("version") == version).select("blob").hint("merge"), "blob", "left_anti")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), pa.array([version] * len(found)), pa.array(found, _ARROW_FINDING)],
                names=["blob", "version", "findings"],
            )

    map_batches(unseen, run, f"blob string, version string, findings {FINDING}").write.mode("append").parquet(ledger)
    # Two runs at once may both have added a text.
    found = (
        spark.read.parquet(ledger).where((F.col("version") == version) & (F.size("findings") > 0))
        .groupBy("blob").agg(F.first("findings").alias("findings"))
    )
    return versions.select("doc_id", "blob").join(found.hint("merge"), "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", F.array().cast(FINDING)).alias("findings")
    )


_ARROW_FINDING = pa.list_(pa.struct([("start", pa.int64()), ("rule", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))


def _ledger(documents: DataFrame, path: str) -> DataFrame | None:
    """The ledger so far, or None before its first run."""
    try:
        return documents.sparkSession.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
