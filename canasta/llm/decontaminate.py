"""Benchmark passages inside documents, found by the q-gram lemma and banded alignment.

An edit destroys at most q of a passage's q-grams. So a region within the edit
budget of a passage of m characters shares at least m - q + 1 - q × edits q-grams
with it, all near one diagonal (place in the document minus place in the
passage). Shared q-grams are counted in overlapping diagonal bands; a band that
reaches the bound is verified by aligning the passage with it.

Only letters and digits count, A-Z as a-z, so punctuation and spacing do not hide
a passage. Characters are UTF-8 bytes.

An item too short for that bound is searched as it is, between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import LOWER, map_batches, text_slices

Q = 8
# Longer passages are searched in windows of this many characters, a half overlapping the next.
WINDOW = 160
# Items with fewer characters are found only as exact whole words: a few edits would make them match by chance.
EXACT_BELOW = 24
# Items with fewer characters occur by chance even so; callers decide whether to search them.
SHORTEST = 12
EDIT_SHARE = 0.1
# Benchmark text sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20

_KEEP = np.zeros(256, dtype=bool)
_KEEP[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_KEEP[128:] = True

FOUND = "doc_id long, item_id long, start long, end long, edits long"


def _grams(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as one number."""
    x = text.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step)) if len(x) > step else x[:0]
    return x


@dataclass
class Passages:
    """Benchmark windows with an index from each q-gram to its places."""

    items: list[int]
    texts: list[np.ndarray]
    grams: np.ndarray  # sorted q-grams, with the window and place of each
    window: np.ndarray
    place: np.ndarray
    filter: np.ndarray  # bitmap that most absent q-grams fail
    short: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length: sorted hashes, texts and item numbers

    @staticmethod
    def build(rows: list[tuple[int, str]], shortest: int = SHORTEST) -> Passages:
        items, texts, short = [], [], {}
        for item, text in rows:
            raw = np.frombuffer(text.encode(), dtype=np.uint8)
            whole = LOWER[raw[_KEEP[raw]]]
            if len(whole) < EXACT_BELOW:
                if len(whole) >= max(shortest, 1):
                    short.setdefault(len(whole), []).append((item, whole))
                continue
            for at in sorted({*range(0, max(1, len(whole) - WINDOW + 1), WINDOW // 2), max(0, len(whole) - WINDOW)}):
                items.append(item)
                texts.append(whole[at : at + WINDOW])
        grams = [_grams(t) for t in texts]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        window = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])
        bits = max(16, (16 * len(every)).bit_length())
        bitmap = np.zeros(1 << bits, dtype=bool)
        bitmap[_slot(every, bits)] = True
        return Passages(items, texts, every[order], window[order], place[order], bitmap, {n: _short_index(rows) for n, rows in short.items()})


def _short_index(rows: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = np.stack([text for _, text in rows])
    hashes = _short_hashes(texts)
    order = np.argsort(hashes, kind="stable")
    return hashes[order], texts[order], np.array([item for item, _ in rows], dtype=np.int64)[order]


def _short_hashes(texts: np.ndarray) -> np.ndarray:
    """A hash of each row of characters."""
    total = np.zeros(len(texts), dtype=np.uint64)
    for column in texts.T:
        total = (total + column + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return total


def _short_matches(passages: Passages, text: np.ndarray, kept: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Short items that stand in the text as whole words: document, item, first and last place."""
    if not passages.short or not len(text):
        return
    starts = np.concatenate([[True], np.diff(kept) > 1])
    starts[begins[begins < len(text)]] = True
    first, ends = np.flatnonzero(starts), np.append(starts[1:], True)
    doc = np.searchsorted(begins, first, side="right") - 1
    for length, (hashes, texts, items) in passages.short.items():
        fits = np.flatnonzero(first + length <= begins[doc + 1])
        fits = fits[ends[first[fits] + length - 1]]
        found = text[first[fits][:, None] + np.arange(length)]
        keys = _short_hashes(found)
        left, right = np.searchsorted(hashes, keys, side="left"), np.searchsorted(hashes, keys, side="right")
        for i in np.flatnonzero(right > left).tolist():
            for j in range(left[i], right[i]):
                if (texts[j] == found[i]).all():
                    at = int(first[fits[i]])
                    yield int(doc[fits[i]]), int(items[j]), at, at + length - 1


def _slot(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def edit_budget(length: int) -> int:
    """Edits allowed in a passage: a tenth of its characters, as far as the q-gram bound stays above 1."""
    return max(0, min(int(length * EDIT_SHARE), (length - Q - 1) // Q))


def align(passage: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits between the passage and any part of the region, with that part's start and end."""
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0:
        return 0, exact, exact + len(passage)

    def last_row(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = np.arange(len(b) + 1)
        row = np.zeros(len(b) + 1, dtype=np.int64)
        for i, c in enumerate(a):
            new = np.minimum(row[:-1] + (b != c), row[1:] + 1)
            row = np.minimum.accumulate(np.concatenate([[i + 1], new]) - steps) + steps
        return row

    forward = last_row(passage, region)
    end = int(forward.argmin())
    backward = last_row(passage[::-1], region[:end][::-1])
    return int(forward[end]), end - int(backward.argmin()), end


def _search(
    batches: Iterator[pa.RecordBatch], passages: Passages
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, int, int, int]]]]:
    """Each slice of rows with what was found in it: row, item, start, end, edits."""
    bits = len(passages.filter).bit_length() - 1
    lengths = np.array([len(t) for t in passages.texts], dtype=np.int64)
    budgets = np.array([edit_budget(n) for n in lengths], dtype=np.int64)
    least = lengths - Q + 1 - Q * budgets
    for rows, raw, offsets in text_slices(batches):
        kept = np.flatnonzero(_KEEP[raw])
        text = LOWER[raw[kept]]
        begins = np.searchsorted(kept, offsets)
        whole = [
            (d, item, int(kept[a] - offsets[d]), int(kept[z] - offsets[d]) + 1, 0) for d, item, a, z in _short_matches(passages, text, kept, begins)
        ]
        grams = _grams(text)
        at = np.flatnonzero(passages.filter[_slot(grams, bits)])
        left = np.searchsorted(passages.grams, grams[at], side="left")
        many = np.searchsorted(passages.grams, grams[at], side="right") - left
        at, left, many = at[many > 0], left[many > 0], many[many > 0]
        if not len(at):
            yield rows, whole
            continue
        posting = np.repeat(left - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        window, spot = passages.window[posting], np.repeat(at, many)
        doc = np.searchsorted(begins, spot, side="right") - 1
        diagonal = spot - passages.place[posting] + WINDOW
        width = budgets[window] + 1
        found = {}
        # A band is two widths wide and overlaps the next by one, so a region within the budget lies in one of them.
        band = diagonal // width
        key = np.stack([np.tile(doc, 2), np.tile(window, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(key)
        key = key[:, order]
        new = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
        counts = np.diff(np.append(new, key.shape[1]))
        for d, w, b in key[:, new[counts >= least[key[1, new]]]].T.tolist():
            low = b * int(budgets[w] + 1) - WINDOW
            start = max(int(begins[d]), low - int(budgets[w]))
            end = min(int(begins[d + 1]), low + 2 * int(budgets[w] + 1) + int(lengths[w] + budgets[w]))
            edits, a, z = align(passages.texts[w], text[start:end])
            if edits <= budgets[w]:
                a, z = int(kept[start + a] - offsets[d]), int(kept[start + z - 1] - offsets[d]) + 1
                found.setdefault((d, passages.items[w]), []).append((a, z, edits))
        yield rows, whole + [(d, item, a, z, e) for (d, item), spans in found.items() for a, z, e in _merged(spans)]


def _merged(spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Overlapping spans as one, with the most edits of any of its windows."""
    spans.sort()
    start, end, edits = spans[0]
    for a, z, e in spans[1:]:
        if a <= end:
            end, edits = max(end, z), max(edits, e)
        else:
            yield start, end, edits
            start, end, edits = a, z, e
    yield start, end, edits


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       block_bytes: int = BLOCK_BYTES, shortest: int = SHORTEST) -> DataFrame:
    """One row per benchmark passage found: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    ``start`` and ``end`` are UTF-8 byte offsets in the text. A passage is a whole
    item of ``benchmark`` (item_id, text) or ``WINDOW`` characters of a longer one.
    Items under ``EXACT_BELOW`` characters are found where they stand word for word;
    those under ``shortest`` are not searched. Documents and items without text
    match nothing, and repeated documents report alike. Other columns are ignored. The benchmark is read in blocks of ``block_bytes``, each
    searched in all documents, so its size is not limited.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def report(passages: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, found in _search(batches, passages.value):
                if found:
                    row, *rest = zip(*found)
                    columns = [rows.column("doc_id").take(pa.array(row)), *(pa.array(c, pa.int64()) for c in rest)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "start", "end", "edits"])

        return run

    parts = [map_batches(docs, report(passages), FOUND) for passages in _blocks(benchmark, block_bytes, shortest)]
    return reduce(DataFrame.unionByName, parts) if parts else documents.sparkSession.createDataFrame([], FOUND)


def without_passages(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES, shortest: int = SHORTEST) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, that hold no benchmark passage.

    Items under ``shortest`` characters cost no document its place.
    """

    def clean(passages: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, found in _search(batches, passages.value):
                keep = np.ones(rows.num_rows, dtype=bool)
                keep[[row for row, *_ in found]] = False
                yield rows.filter(pa.array(keep))

        return run

    for passages in _blocks(benchmark, block_bytes, shortest):
        documents = map_batches(documents, clean(passages), documents.schema)
    return documents


def _blocks(benchmark: DataFrame, block_bytes: int, shortest: int) -> Iterator[Broadcast]:
    """The benchmark's passages, block by block, as broadcasts of bounded size."""
    share = benchmark.sparkSession.sparkContext.broadcast
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= block_bytes:
            yield share(Passages.build(block, shortest))
            block, size = [], 0
    if block:
        yield share(Passages.build(block, shortest))
