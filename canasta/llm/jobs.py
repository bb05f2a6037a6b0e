"""Corpus jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canasta.llm import byte_bpe, decontaminate, exact_dedup, licences, lm_scoring, ngram_join, secret_scan, token_counts, toxicity, warc
from canasta.llm.batches import crc_remainder
from canasta.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90 % shared three-word shingles."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, min_percent=90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a benchmark item inside a document, with its place and edits; the shortest items too."""
    return decontaminate.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), shortest=1)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents encoded and decoded with the multilingual byte-level vocabulary."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), ranks)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw the labels of the held-out fifth."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.train(documents, _table(spark, data_dir, "labels").where(crc_remainder("doc_id", 5) != 0))
    return toxicity.toxicity(documents, model).select(
        "doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind and every span, from a fresh ledger."""
    found = secret_scan.scan(_table(spark, data_dir, "documents"), f"{new_work_dir(spark, 'secrets')}/ledger")
    base = ("assign", "access", "hex")
    spans = lambda kinds: F.concat_ws(
        ",", F.transform(F.filter("findings", kinds), lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"]))
    )
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(spans(lambda f: f["kind"].isin(*base)), 256).alias("base_sha256"),
        spans(lambda f: F.lit(True)).alias("spans"),
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives and read back, with equal payloads stored once."""
    archives = warc.write_archives(
        _table(spark, data_dir, "pages"), new_work_dir(spark, "web-archives"), date="2026-01-01T00:00:00Z"
    )
    return warc.read_archives(archives).drop("record_id", "refers_to_id", "url", "html")


def piece_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents under the 32k piece vocabulary, and which exceed 4096."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        return token_counts.token_counts(_table(spark, data_dir, "documents"), model.read())


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of all documents, by models that learn from all but the held-out seventh."""
    documents = _table(spark, data_dir, "documents")
    scores = lm_scoring.score_texts(documents, documents.where(crc_remainder("doc_id", 7) != 2))
    return scores.select("doc_id", (crc_remainder("doc_id", 7) == 2).alias("held_out"), *scores.columns[1:])


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in all documents, with its family."""
    documents = _table(spark, data_dir, "documents")
    return licences.licence_notices(documents, licences.train(documents))
