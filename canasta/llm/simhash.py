"""Document fingerprints by SimHash, and groups of documents whose fingerprints differ in few bits.

Each distinct word of a text votes on every bit of the fingerprint with the sign that
its hash gives there; a word that stands n times has 1 + ln(n) votes. Texts that share
most of their words so get fingerprints that differ in few bits.

Two fingerprints within ``radius`` bits of each other agree on at least one of
``radius + 1`` blocks of bits. There is one table for each block, in which that block
leads: fingerprints with the same leading block stand together and are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import map_batches, mix64, text_slices, word_hashes
from canasta.llm.components import connected_components
from canasta.session import new_work_dir

WORDS = 4
BITS = 64 * WORDS
RADIUS = 7
# Fingerprints compared by one task at once (32 bytes each). A larger part of a table is cut up, and every two pieces of it meet.
PIECE_ROWS = 1 << 20
# Documents with the same fingerprint from which on it is looked up by broadcast.
HOT_COPIES = 10_000

_SIGNS = ((np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1) * 2.0 - 1


def fingerprint_bits(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of each text as a row of ``BITS`` / 8 bytes; all zero for a text without words."""
    texts = len(offsets) - 1
    words, first = word_hashes(raw, offsets)
    text = np.repeat(np.arange(texts), np.diff(first))
    order = np.lexsort((words, text))
    text, words = text[order], words[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    weights = 1 + np.log(np.diff(np.append(at, len(words))))
    text, words = text[at] << 8, words[at]
    columns = []
    for part in range(WORDS):
        bytes_ = mix64(words + np.uint64(part)).view(np.uint8).reshape(-1, 8)
        for i in range(8):
            # Votes add up by the value of each hash byte first, so that a word costs one addition for eight bits.
            total = np.bincount(text | bytes_[:, i], weights=weights, minlength=texts << 8).reshape(texts, 256)
            columns.append(np.packbits(total @ _SIGNS > 0, axis=1))
    return np.concatenate(columns, axis=1)


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``rows`` with each text column named in ``columns`` replaced by its fingerprint, under the name given there.

    A fingerprint is a string of hexadecimal digits. Words are compared in lower case (A-Z).
    NULL counts as an empty text, and all texts without words have the same fingerprint. Other
    columns and repeated rows stay as they are.
    """
    kept = [name for name in rows.columns if name not in columns]
    result = rows.select(*kept, *[F.lit("").alias(new) for new in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(name) for name in kept]
            for name in columns:
                parts = [fingerprint_bits(raw, offsets) for _, raw, offsets in text_slices(iter([batch]), name)]
                digits = [bits.tobytes().hex() for bits in parts]
                size = BITS // 4
                arrays.append(pa.array([d[i : i + size] for d in digits for i in range(0, len(d), size)], pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *columns.values()])

    return map_batches(rows.select(*kept, *columns), run, result.schema)


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprint columns: 1 for equal texts, about a half for unrelated ones."""
    part = lambda name, i: F.conv(F.substring(name, 16 * i + 1, 16), 16, -10).cast("long")
    apart = sum((F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(WORDS)), F.lit(0))
    return 1 - apart / F.lit(float(BITS))


def _linked(prints: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (a, b) between ids that join everything which pairs within ``radius`` would join.

    A fingerprint once reached isn't compared again with those reached before, so a group
    of near copies costs few comparisons and one link for each member.
    """
    left = np.arange(len(ids))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]).sum(axis=1) <= radius
            if near.any():
                found = left[near]
                yield np.full(len(found), ids[at]), ids[found]
                reached.extend(found)
                left = left[~near]


def near_links(prints: DataFrame, radius: int = RADIUS, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """(a, b): links that connect all ids of ``prints`` (id, fingerprint; distinct) at most ``radius`` bits apart, directly or by others."""
    digits = [BITS // 4 * i // (radius + 1) for i in range(radius + 2)]
    blocks = [F.struct(F.lit(i).alias("i"), F.substring("fingerprint", a + 1, b - a).alias("block")) for i, (a, b) in enumerate(zip(digits, digits[1:]))]
    table = prints.select("id", "fingerprint", F.explode(F.array(*blocks)).alias("key"))
    sizes = table.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / piece_rows).cast("int")
    own, other = F.pmod(F.xxhash64("fingerprint"), pieces).cast("int"), F.explode(F.sequence(F.lit(0), pieces - 1))
    grouped = (
        table.join(sizes.hint("merge"), "key").select("id", "fingerprint", "key", own.alias("own"), other.alias("other"))
        .select("id", "fingerprint", F.struct("key.i", "key.block", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")).alias("key"))
        .withColumn("part", F.xxhash64("key"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            prints = np.frombuffer(bytes.fromhex("".join(group.column("fingerprint").to_pylist())), dtype=np.uint64).reshape(-1, WORDS)
            found = list(_linked(prints, group.column("id").to_numpy(), radius))
            if found:
                a, b = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    # Rows of one key stand together. Should two keys share a hash, their fingerprints are compared for nothing.
    ordered = grouped.select("part", "id", "fingerprint").repartition("part").sortWithinPartitions("part")
    return map_batches(ordered, link, "a long, b long").distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with the same ``part``, which stand together but can lie in several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column("part").to_numpy()
        cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
        if held and held[0].column("part")[0].as_py() != part[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip([0, *cuts], [*cuts, len(part)]):
            held.append(batch.slice(a, b - a))
            if b < len(part):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def near_groups(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprints`` (doc_id, fingerprint, any others) with ``group_id``, the smallest doc_id in reach by steps of at most ``radius`` bits.

    Equal fingerprints are compared once. Repeated rows stay repeated; rows without id
    belong to the group of their fingerprint, if any row there has an id.
    """
    spark, work = fingerprints.sparkSession, new_work_dir(fingerprints.sparkSession, "fingerprints")
    fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    near_links(distinct.where("id is not null"), radius).write.parquet(f"{work}/links")
    groups = connected_components(spark.read.parquet(f"{work}/links")).withColumnRenamed("node", "id")
    groups = distinct.join(groups, "id", "left").select("fingerprint", "copies", F.coalesce("component", "id").alias("group_id"))
    # A fingerprint with very many copies would fill one task of a plain join. There are at most rows / HOT_COPIES of them.
    hot = F.broadcast(groups.where(F.col("copies") > HOT_COPIES).drop("copies"))
    rest = fingerprints.join(hot.drop("group_id"), "fingerprint", "left_anti").join(groups.drop("copies"), "fingerprint")
    return fingerprints.join(hot, "fingerprint").unionByName(rest)
