"""Clean a document corpus and encode it: each stage reads what the one before it kept.

``run(spark, data_dir)`` reads ``documents``, ``labels`` and ``benchmark`` below
``data_dir`` and returns the encoded documents that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canasta.llm import byte_bpe, decontaminate, exact_dedup, ngram_join, toxicity
from canasta.llm.batches import crc_remainder, without_ids
from canasta.llm.jobs import tokenizer_file
from canasta.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(crc_remainder("doc_id", 5) != 0)
    return toxicity.without_toxic(docs, toxicity.train(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id. Rows without id stay."""
    dropped = exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group linked by four fifths shared five-word shingles, the document with the smallest id. Rows without id stay."""
    groups = ngram_join.near_duplicates(docs, shingle_words=5, min_percent=80)
    groups.where("component_id <> doc_id").select("doc_id").write.parquet(dropped := new_work_dir(spark, "near-copies"))
    return without_ids(docs, spark.read.parquet(dropped))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontaminate.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): token ids of each document in the multilingual byte-level vocabulary."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_documents(docs, ranks).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to shared storage and read again."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
