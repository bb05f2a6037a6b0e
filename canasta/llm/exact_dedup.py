"""Exact duplicates by an extendible-hash index on shared storage.

Every text gets a 64-bit key. The index starts as one bucket of the whole key
space; while a bucket holds too many keys it is halved, doubling the directory
where needed, until every bucket fits. The directory then sends each text to the
task that owns its bucket, a range of keys, and that task settles the range: texts
whose keys collide are told apart by comparing them whole, byte for byte.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canasta.functions.joins import dimension
from canasta.session import new_work_dir

# A bucket is split while it holds more keys than this.
BUCKET_KEYS = 4096
# A directory of 2^63 cells tells any two keys apart but for their last bit.
DEEPEST = 63
# Copies that may go to their owner one by one: this many, or this share of all rows if that is more.
# Texts with more copies are merged on the way, and there are at most 1 / LOOSE_SHARE of them.
LOOSE_COPIES = 1000
LOOSE_SHARE = 1e-5


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def directory(entries: DataFrame, bucket_keys: int = BUCKET_KEYS, bits: int = 0) -> DataFrame:
    """(cell, depth, bucket) for every non-empty cell of the key space; ``depth`` is the same in all rows.

    A cell is the top ``depth`` bits of a key. The directory starts with ``bits``
    and deepens until no cell holds more than ``bucket_keys`` of the distinct
    keys in ``entries``. A bucket is the largest halving of the key space around
    a cell that still fits, named by the first key it can hold.
    """
    cells = lambda depth: entries.groupBy(_cell("key", depth).alias("cell")).agg(F.count("*").alias("n"))
    while bits < DEEPEST and (cells(bits).agg(F.max("n")).first()[0] or 0) > bucket_keys:
        bits = min(bits + 2, DEEPEST)
    halvings = cells(bits).select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("halved")).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(cell, {bits} - halved), {bits} - halved)")
    )
    fits = halvings.groupBy("halved", "bucket").agg(F.sum("n").alias("keys")).where(
        (F.col("keys") <= bucket_keys) | (F.col("halved") == bits)
    )
    return (
        halvings.join(fits, ["halved", "bucket"])
        .groupBy("cell")
        .agg(F.min(F.struct("halved", "bucket")).alias("found"))
        .select("cell", F.lit(bits).alias("depth"), F.shiftleft("found.bucket", 64 - bits if bits else 0).alias("bucket"))
    )


def _cell(key: str, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    key_of: Callable[[Column], Column] = F.xxhash64, bucket_keys: int = BUCKET_KEYS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z only; NULL counts as an
    empty text. Of equal texts the row with the largest id is kept, and all its
    repeated rows if the id itself is repeated. A row without id is kept only if
    no row of its group has one. Other columns are ignored. ``key_of`` gives a
    text's 64-bit key; keys that collide cost time, never a wrong group.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "exact-dedup")
    texts = documents.select(F.col(id_col).alias("doc_id"), folded(F.col(text_col)).alias("text"))
    texts.select("doc_id", key_of(F.col("text")).alias("key"), F.sha2("text", 256).alias("text_sha256")).write.parquet(f"{work}/keys")
    keys = spark.read.parquet(f"{work}/keys")
    keys.groupBy("key").agg(F.count("*").alias("copies")).write.parquet(f"{work}/entries")
    entries = spark.read.parquet(f"{work}/entries")

    # Keys spread evenly, so this first depth nearly always fits.
    first_bits = min((4 * entries.count() // bucket_keys).bit_length(), DEEPEST)
    directory(entries, bucket_keys, first_bits).write.parquet(f"{work}/directory")
    cells = spark.read.parquet(f"{work}/directory")
    depth = (cells.select("depth").first() or [0])[0]
    loose = max(LOOSE_COPIES, int(LOOSE_SHARE * keys.count()))
    hot = F.broadcast(entries.where(F.col("copies") > loose).select("key"))  # at most 1 / LOOSE_SHARE keys

    placed = (
        texts.withColumn("key", key_of(F.col("text"))).withColumn("cell", _cell("key", depth))
        .join(dimension(cells.select("cell", "bucket")), "cell")
        .select("bucket", "key", "text", "doc_id")
    )
    # Partial aggregation meets the copies of a hot text in each task first, so they move as one row per task.
    merged = (
        placed.join(hot, "key", "left_semi").groupBy("bucket", "key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    single = placed.join(hot, "key", "left_anti").select("bucket", "key", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n"))
    chains = (
        single.unionByName(merged)
        .repartition("bucket")  # to the owners; the comparison below needs no further shuffle
        .groupBy("bucket", "key", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .where("group_size > 1")
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return keys.join(chains, ["key", "text_sha256"], "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
