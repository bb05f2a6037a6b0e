"""Arrow text columns as NumPy arrays: bounded slices, word boundaries, word and shingle hashes.

Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z. Hashes
are 64-bit and the same in every process, so tasks can compare them.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import canasta

SLICE_BYTES = 1 << 20
# Text whose spans are hashed at once. The work tables take about 40 bytes for each byte of it.
HASH_BITS = 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache
def _ship_package(application: str) -> None:
    """Give every executor of this application the package, whose functions its Python workers import."""
    home = os.path.dirname(os.path.abspath(canasta.__file__))
    folder = tempfile.mkdtemp(prefix="canasta-package-")  # Spark serves the file from here as long as the application runs
    packed = shutil.make_archive(f"{folder}/canasta-package", "zip", os.path.dirname(home), os.path.basename(home))
    SparkContext.getOrCreate().addPyFile(packed)


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``rows.mapInArrow`` for functions of this package, wherever its executors run."""
    _ship_package(rows.sparkSession.sparkContext.applicationId)
    return rows.mapInArrow(function, schema)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their text as one byte array and the offsets where each text starts and the last ends.

    A slice holds about ``max_bytes`` of text, or one longer text. NULL counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at), raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            at = to


def mix64(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE = mix64(LOWER.astype(np.uint64) + np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, b, dtype=np.uint64)) for b in (_BASE, inverse))


def word_bounds(raw: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (with the total at the end)."""
    blank = gap[raw]
    before, after = np.ones(len(raw) + 1, dtype=bool), np.ones(len(raw) + 1, dtype=bool)
    before[1:] = blank
    after[:-1] = blank
    before[offsets] = True
    after[offsets] = True
    starts = np.flatnonzero(before[:-1] & ~blank)
    ends = np.flatnonzero(after[1:] & ~blank) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``raw[start:end]``, the same wherever the span stands. Starts and ends must be in order."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        reach = max((1 << HASH_BITS) - 1, 2 * int(ends[at] - base))
        to = int(np.searchsorted(ends, base + reach, side="right"))
        block, begin, end = raw[base : ends[to - 1]], starts[at:to] - base, ends[at:to] - base
        power, inverse = _powers(max(HASH_BITS, int(len(block) + 1).bit_length()))
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[block] * power[: len(block)], out=total[1:])
        hashes[at:to] = mix64((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
        at = to
    return hashes


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word in order, and for each text the index of its first word."""
    starts, ends, first = word_bounds(raw, offsets)
    return span_hashes(raw, starts, ends), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of word n-grams: the array, and where each text's part of it begins and ends.

    A text of fewer than ``size`` words has one shingle, its whole word sequence; one without words has none.
    """
    joined = words.copy()
    for k in range(1, size):
        if len(words) > k:
            joined[:-k] = mix64(joined[:-k] * np.uint64(_BASE) + words[k:])
    counts = np.diff(first)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        whole = words[first[i]]
        for w in words[first[i] + 1 : first[i + 1]]:
            whole = mix64(np.array([whole]) * np.uint64(_BASE) + w)[0]
        joined[first[i]] = mix64(np.array([whole + np.uint64(counts[i])]))[0]
    return joined, first[:-1], first[:-1] + np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))


def table_rows(table: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
    """One task's counting table (32-bit) as rows (block, counts), to be added up by ``summed_table``.

    Each block is a stretch of the last axis; of several tables of one shape it holds the same stretch of each.
    Most counts are small, so they are packed by byte place, where they leave long runs of zeros.
    """
    for i, part in enumerate(np.split(table, blocks, axis=-1)):
        if part.any():
            packed = pa.compress(part.reshape(-1).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)
            yield pa.RecordBatch.from_pydict({"block": pa.array([i], pa.int32()), "counts": [packed]})


def summed_table(
    rows: DataFrame, size: int, blocks: int, finish: Callable[[int, np.ndarray], np.ndarray], width: int = 1, dtype: type = np.uint8
) -> np.ndarray:
    """What ``finish`` (block, counts) makes of the sum of all tasks' counting tables: ``width`` small numbers for each count.

    Each reducing task streams over its rows and holds one sum per block, and finishes its blocks
    itself, so that no full table of counts exists anywhere. Blocks without counts stay zero.
    """
    cells = size // blocks

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                places = pa.decompress(counts.as_buffer(), decompressed_size=4 * cells, codec="zstd")
                part = np.ascontiguousarray(np.frombuffer(places, dtype=np.uint8).reshape(4, -1).T).view(np.uint32)[:, 0]
                sums[block] = sums[block] + part if block in sums else part.astype(np.int64)
        for block, part in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [finish(block, part).astype(dtype).tobytes()]})

    table = np.zeros((blocks, cells * width), dtype=dtype)
    for row in map_batches(rows.repartition("block"), add, "block int, counts binary").toLocalIterator():
        table[row.block] = np.frombuffer(row.counts, dtype=dtype)
    return table.reshape(-1)


def bit_table(values: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of 2^``bits`` bits: for every long in the one column of ``values``, the bit its low bits name is set."""
    slot = F.col(values.columns[0]).bitwiseAND((1 << bits) - 1)
    words = (
        values.select(F.shiftright(slot, 6).cast("int").alias("at"), F.expr("1L").alias("one"), slot.bitwiseAND(63).cast("int").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("word"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), dtype=np.uint64)
    table[words.column("at").to_numpy()] = words.column("word").to_numpy().view(np.uint64)
    return table


def in_table(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value's bit is set: true for all values the table was made from, and for few others."""
    slot = values.astype(np.uint64) & np.uint64(64 * len(table) - 1)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def without_ids(documents: DataFrame, dropped: DataFrame, bits: int = 24) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is not in ``dropped`` (doc_id); rows without id stay.

    A bitmap of the dropped ids clears most rows at once, so only the few others
    take their texts through a shuffle to be compared exactly.
    """
    table = documents.sparkSession.sparkContext.broadcast(bit_table(dropped.select(F.col("doc_id").cast("long")), bits))

    def part(suspect: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = pc.fill_null(batch.column("doc_id"), -1).to_numpy()
                yield batch.filter(pa.array(in_table(table.value, ids) == suspect))

        return map_batches(documents, run, documents.schema)

    return part(False).unionByName(part(True).join(dropped.hint("merge"), "doc_id", "left_anti").select(documents.columns))


def remove_folder(rows: DataFrame, path: str) -> None:
    """Delete an intermediate result that this run wrote and no longer reads."""
    spark = rows.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def crc_remainder(column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of a column's decimal text: a split of rows that never changes."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor

