"""Likelihood of texts under a byte-level model that mixes hashed-context bit predictors.

Every byte is predicted bit by bit. Each predictor looks up how often the bit was
1 after its context (the last bytes, or the word so far) in the training texts;
contexts share a fixed number of hashed rows. The predictions are added up in the
logistic domain with weights that a gate picks by the bit's place in the byte.
The weights are learned on all training texts and refined after every few bytes of
the text being scored. The logarithms add up to the text's total.

Next to it stands a word model, by counts of whole words over all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import LOWER, SPACE, map_batches, span_hashes, summed_table, table_rows, text_slices, word_hashes
from canasta.session import new_work_dir

# Bytes of context of each predictor (1, 2, 4, 5 or 6); 0 is the word so far.
CONTEXTS = (2, 4, 6, 0)
# Rows of each predictor's table. A row has 16 cells: one half of a byte after a context.
ROW_BITS = 18
_CELLS = len(CONTEXTS) << (ROW_BITS + 4)
_BLOCKS = 256
# Words whose counts are sent to all tasks; the rest are joined.
FREQUENT_WORDS = 1 << 18

# Added to the count of either bit value.
PRIOR_COUNT = 0.1
# Every predictor's weight before any text is seen.
FIRST_WEIGHT = 0.35
LEARNING_RATE = 0.02
# Weights change after so many bytes, and go back to those learned in training after so many.
STEP_BYTES = 16
SEGMENT_BYTES = 2048
# Predictions are rounded to these logarithms of odds, and their negatives, where weights are learned.
LEVELS = np.array([0, 0.25, 0.8, 1.6, 2.4, 3.2, 4.5, 6.5])
# Text worked on at once: small enough for the processor's cache.
SLICE_BYTES = 1 << 18

_GAP = 4  # zero bytes between texts; the first one ends the text and is predicted too
_SPACES = SPACE.copy()
_SPACES[0] = True
_END_WORD = -1
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCALE = 10.0
_TOP = 2 * (len(LEVELS) - 1)  # the highest level's number; that of the negative of level n is _TOP - n
# Four levels of four bits each, moved to places 16 bits apart.
_SPREAD = sum(((np.arange(1 << 16, dtype=np.uint64) >> np.uint64(4 * d)) & np.uint64(15)) << np.uint64(16 * d) for d in range(4))


def lay_out(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in lower case with zero bytes around each, and where each begins and ends (its end mark included)."""
    gaps = offsets + _GAP * np.arange(len(offsets))
    inside = np.ones(len(raw) + _GAP * len(offsets), dtype=bool)
    inside[gaps[:, None] + np.arange(_GAP)] = False
    text = np.zeros(len(inside), dtype=np.uint8)
    text[inside] = LOWER[raw]
    return text, gaps[:-1] + _GAP, gaps[1:] + 1


def context_cells(text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each predictor, the cells in its table of the high and the low half of every byte after its context."""
    high, low = text >> 4, text & 15
    # The eight bytes before each place as one number, the last one lowest.
    padded = np.concatenate([np.zeros(8, dtype=np.uint8), text])
    recent = np.ndarray(len(text), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    for size in CONTEXTS:
        if size:
            context = recent & np.uint64((1 << (8 * size)) - 1)
            context += np.uint64(size)
            context *= _MULTIPLIER
        else:
            place = np.arange(len(text))
            start = np.concatenate([[0], np.maximum.accumulate(np.where(_SPACES[text], place + 1, 0))[:-1]])
            context = span_hashes(text, start, place)
        after_high = context >> np.uint64(32)
        after_high ^= context
        after_high += high
        after_high *= _MULTIPLIER
        yield _cells(context, high), _cells(after_high, low)


def _cells(hashes: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Places in a predictor's table: the row for each hash, and in it the half byte's value. Writes over the hashes."""
    hashes >>= np.uint64(64 - ROW_BITS)
    hashes <<= np.uint64(4)
    hashes |= half
    return hashes.view(np.int64)


def predictions(counts: np.ndarray) -> np.ndarray:
    """For each row of 16 counts, the predictions of the four bits of its half byte, after each path to them."""
    rows = counts.reshape(-1, 16)
    nodes = np.zeros(rows.shape, dtype=np.int8)
    for depth in range(4):
        zeros, ones = np.moveaxis(rows.reshape(len(rows), 1 << depth, 2, -1).sum(axis=3), 2, 0)
        odds = np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))
        nodes[:, 1 << depth : 2 << depth] = np.clip(odds * _SCALE, -127, 127).astype(np.int8)
    return nodes


class Predictors:
    """The bit predictions of every context row, and their weights by bit."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.weights = np.full((len(CONTEXTS), 8), FIRST_WEIGHT, dtype=np.float32)
        self.nodes = nodes.reshape(-1, 16)

    @cached_property
    def against(self) -> np.ndarray:
        """For each row and value of a half byte, how far its four bits were predicted to be the other way."""
        value, depth = np.arange(16)[:, None], np.arange(4)
        signs = (1 - 2 * ((value >> (3 - depth)) & 1)).astype(np.int8)
        votes = np.ascontiguousarray(self.nodes[:, (1 << depth) | (value >> (4 - depth))])
        votes *= signs
        return votes.view(np.uint32).reshape(-1)

    def _votes(self, text: np.ndarray) -> np.ndarray:
        """For each predictor and byte, the votes against its eight bits, packed in one number; at the end a place without votes."""
        votes = np.zeros((len(CONTEXTS), len(text) + 1, 2), dtype=np.uint32)
        for vote, table, halves in zip(votes, np.split(self.against, len(CONTEXTS)), context_cells(text)):
            for half, cells in enumerate(halves):
                vote[:-1, half] = np.take(table, cells)
        return votes.view(np.uint64)[:, :, 0]

    def bits(self, text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits needed for each text."""
        packed = self._votes(text)
        segments = [np.arange(a, z, SEGMENT_BYTES) for a, z in zip(begins, ends)]
        owner = np.repeat(np.arange(len(begins)), [len(s) for s in segments])
        start = np.concatenate(segments)
        size = np.minimum(ends[owner] - start, SEGMENT_BYTES)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        # Votes lie as predictor, place, then segment and bit, so that each operation runs along many segments.
        weights = np.tile(self.weights[:, None] / np.float32(_SCALE), len(start))
        rate = np.float32(LEARNING_RATE / _SCALE**2)
        total = np.zeros(8 * len(start))
        for step in range(0, int(size[0]), STEP_BYTES):
            live = int(np.searchsorted(-size, -step, side="left"))
            place = step + np.arange(STEP_BYTES)[:, None]
            at = np.where(place < size[:live], start[:live] + place, len(text))
            votes = np.take(packed, at, axis=1).view(np.int8).astype(np.float32)
            weight = weights[:, :, : 8 * live]
            miss = (votes * weight).sum(axis=0)
            np.exp(np.minimum(miss, np.float32(30), out=miss), out=miss)
            more = miss + np.float32(1)
            # One logarithm for the product of all places: 16 factors of at most e^30 fit a double.
            total[: 8 * live] += np.log2(np.multiply.reduce(more, axis=0, dtype=np.float64))
            miss /= more
            miss *= rate
            votes *= miss
            weight -= votes.sum(axis=1, keepdims=True)
        # Every place after a segment's end came out as eight even bits.
        needed = total.reshape(-1, 8).sum(axis=1) - 8 * (-size % STEP_BYTES)
        return np.bincount(owner, weights=needed, minlength=len(begins))

    def learn_weights(self, tally: np.ndarray, steps: int = 20) -> None:
        """Fit the weights to what ``tally_levels`` counted: logistic regression by Newton's method."""
        values = np.concatenate([-LEVELS[:0:-1], LEVELS])
        weights, ridge = np.full((8, len(CONTEXTS)), FIRST_WEIGHT), np.eye(len(CONTEXTS))
        for bit, counts in enumerate(tally.reshape(8, -1)):
            place = np.flatnonzero(counts)
            times, votes = counts[place], np.stack([values[(place >> (4 * i)) & 15] for i in range(len(CONTEXTS))])
            loss = lambda w: times @ np.logaddexp(0, -(w @ votes)) + ((w - FIRST_WEIGHT) ** 2).sum() / 2
            for _ in range(steps):
                miss = 1 / (1 + np.exp(np.clip(weights[bit] @ votes, -30, 30)))
                slope = votes @ (times * miss) - (weights[bit] - FIRST_WEIGHT)
                step, before = np.linalg.solve((votes * (times * miss * (1 - miss))) @ votes.T + ridge, slope), loss(weights[bit])
                # A full step can overshoot where most bits are certain.
                while np.abs(step).max() > 1e-4 and loss(weights[bit] + step) > before:
                    step /= 2
                if np.abs(step).max() <= 1e-4:
                    break
                weights[bit] += step
        self.weights = weights.T.astype(np.float32)


def _predicted(text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a text or ends it."""
    real = np.zeros(len(text) + 1, dtype=np.int8)
    real[begins] += 1
    real[ends] -= 1
    return np.cumsum(real[:-1]).astype(bool)


def _add_counts(table: np.ndarray, text: np.ndarray, begins: np.ndarray, ends: np.ndarray, one: np.generic) -> None:
    """Add ``one`` to the table for every half byte of the texts after each of its contexts."""
    between = np.flatnonzero(~_predicted(text, begins, ends))
    for part, halves in zip(np.split(table, len(CONTEXTS)), context_cells(text)):
        for cells in halves:
            np.add.at(part, cells, one)
            np.subtract.at(part, cells[between], one)


def levels(nodes: np.ndarray) -> np.ndarray:
    """Predictions as numbers of the nearest levels."""
    near = np.searchsorted((LEVELS[1:] + LEVELS[:-1]) / 2 * _SCALE, np.arange(128)).astype(np.int8)
    return (len(LEVELS) - 1 + np.sign(nodes) * near[np.abs(nodes)]).astype(np.uint8)


def levels_for_values(numbers: np.ndarray) -> np.ndarray:
    """For each row and value of a half byte, how far its four bits were foreseen: four levels in one number."""
    rows, value = numbers.reshape(-1, 16), np.arange(16)
    packed = np.zeros(rows.shape, dtype=np.uint16)
    for d in range(4):
        level = rows[:, (1 << d) | (value >> (4 - d))]
        packed |= np.where((value >> (3 - d)) & 1, level, _TOP - level).astype(np.uint16) << np.uint16(4 * d)
    return packed.reshape(-1)


def tally_levels(tally: np.ndarray, foreseen: np.ndarray, text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
    """Count, for each of the eight bits, how often each combination of the predictors' levels came up in the texts."""
    real = _predicted(text, begins, ends)
    places = np.zeros((2, len(text)), dtype=np.uint64)
    for i, (table, halves) in enumerate(zip(np.split(foreseen, len(CONTEXTS)), context_cells(text))):
        for place, cells in zip(places, halves):
            place |= np.take(_SPREAD, np.take(table, cells)) << np.uint64(4 * i)
    for half, place in enumerate(places):
        for d, level in enumerate(place[real].view(np.uint16).reshape(-1, 4).T):
            tally[4 * half + d] += np.bincount(level, minlength=1 << 16).astype(np.uint32)


def learn_contexts(training: DataFrame) -> Predictors:
    """Predictors and their weights from every byte of ``training`` (text).

    Texts that were counted would favour long contexts. So the texts are dealt into two
    parts by their hash, equal ones into the same, and the weights are learned on how well
    the counts of each part foresee the texts of the other.
    """
    dealt = training.select("text", F.pmod(F.xxhash64("text"), F.lit(2)).alias("part"))

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        for batch in batches:
            for part in (0, 1):
                rows = batch.filter(pc.equal(batch.column("part"), part))
                for _, raw, offsets in text_slices(iter([rows]), max_bytes=SLICE_BYTES):
                    yield part, lay_out(raw, offsets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, one = np.zeros((2, _CELLS), dtype=np.uint32), np.uint32(1)
        for part, laid in slices(batches):
            _add_counts(tables[part], *laid, one)
        yield from table_rows(tables, _BLOCKS)

    def finish(block: int, counts: np.ndarray) -> np.ndarray:
        first, second = np.split(counts, 2)
        by_other = levels(predictions(second)) | levels(predictions(first)) << 4
        return np.stack([predictions(first + second), by_other.view(np.int8)])

    both = summed_table(map_batches(dealt, count, "block int, counts binary"), 2 * _CELLS, _BLOCKS, finish, dtype=np.int8)
    both = both.reshape(_BLOCKS, 2, -1)
    predictors = Predictors(np.ascontiguousarray(both[:, 0]))
    by_other = training.sparkSession.sparkContext.broadcast(both[:, 1].reshape(-1).view(np.uint8))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        foreseen = [levels_for_values(by_other.value >> shift & 15) for shift in (0, 4)]
        counts = np.zeros((8, 1 << 16), dtype=np.uint32)
        for part, laid in slices(batches):
            tally_levels(counts, foreseen[part], *laid)
        yield from table_rows(counts.reshape(-1), 8)

    rows = map_batches(dealt, tally, "block int, counts binary")
    predictors.learn_weights(summed_table(rows, 8 << 16, 8, lambda bit, counts: counts, dtype=np.int64))
    return predictors


def count_words(training: DataFrame) -> DataFrame:
    """(word, times) over all texts of ``training``; a word is given by its hash. Every text also has one end word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, offsets in text_slices(batches):
            words, times = np.unique(word_hashes(raw, offsets)[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": np.append(words, _END_WORD), "times": np.append(times, rows.num_rows)})

    return map_batches(training.select("text"), count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def score_texts(documents: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its likelihood under models learned from all of ``training`` (text).

    ``score`` is the context model's log10 probability of the text in lower case,
    and ``bits_per_byte`` the same per byte. ``base_score`` is that of its words
    under add-one smoothed counts, ``n_tokens`` its words and one end mark,
    ``n_known`` those seen in training, ``train_tokens`` all training words.
    NULL counts as an empty text, of which only the end is scored. Repeated rows
    and rows without id are scored like any other; without training texts every
    bit counts as even. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "lm-scoring")
    count_words(training).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    seen, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    frequent = spark.sparkContext.broadcast((top["word"].to_numpy(), np.log10(top["times"].to_numpy() + 1.0)))
    predictors = spark.sparkContext.broadcast(learn_contexts(training))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value = frequent.value
        for rows, raw, offsets in text_slices(batches, max_bytes=SLICE_BYTES):
            bits = predictors.value.bits(*lay_out(raw, offsets))
            hashes, first = word_hashes(raw, offsets)
            hashes = np.insert(hashes.view(np.int64), first[1:], _END_WORD)
            first = first + np.arange(len(first))
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
            doc = np.repeat(np.arange(rows.num_rows), np.diff(first))
            total = lambda x: np.bincount(doc[hit], weights=x, minlength=rows.num_rows)
            rare = np.concatenate([[0], np.cumsum(np.bincount(doc[~hit], minlength=rows.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(offsets)), pa.array(bits),
                    pa.array(total(None).astype(np.int64)), pa.array(total(value[at[hit]]).astype(float)),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~hit])),
                ],
                names=["doc_id", "n_tokens", "n_bytes", "bits", "known", "logs", "rare"],
            )

    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    map_batches(
        docs, score, "doc_id long, n_tokens long, n_bytes long, bits double, known long, logs double, rare array<long>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    rest = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words.hint("merge"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("times") + 1)).alias("more_logs"))
    )
    return scored.join(rest.hint("merge"), "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(seen).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(seen + distinct + 1))).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"),
        (F.col("bits") / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
