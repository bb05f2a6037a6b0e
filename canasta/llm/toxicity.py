"""Toxicity scores from a learned lexicon, matched with misspellings and judged in context.

1. Terms that mark toxic documents are learned from labelled rows (``learn_lexicon``).
2. The lexicon becomes a trie, and the trie intersected with Levenshtein automata
   becomes one transition table (``compile_lexicon``) that reads all words of a
   batch side by side.
3. Each match is judged by its context window: inside quotation marks or not, and
   how many other matches stand near.
4. A logistic regression on these counts gives the score (``train``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import LOWER, SPACE, map_batches, text_slices, word_bounds

# Labelled rows used for training, at most: an even sample by hash of the id.
TRAINING_ROWS = 20_000
# Words of this length are rare enough to tell documents apart.
LONG_WORD = 8
# Terms from this length on match with any one edit; shorter ones only with a letter replaced by a digit or sign.
FUZZY_LENGTH = 6
# Words on either side that count as a match's context.
CONTEXT_WORDS = 25

_GAP = SPACE.copy()
_GAP[list(b".,;:?!\"()[]{}<>|/\\")] = True
_LETTER = np.zeros(128, dtype=bool)
_LETTER[97:123] = True
_PLAIN = _LETTER.copy()  # what a word ends with unless signs follow it
_PLAIN[48:58] = True
_DEAD, _START = 0, 1


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """All terms that clearly mark toxic documents in ``labelled`` (text, toxic).

    Documents that share their long word with the smallest hash count once, so a
    group of copies does not make its own words look toxic. A term must pass a
    likelihood-ratio test corrected for the number of terms tried. The clearest term comes first.
    """
    words = labelled.select("toxic", "text", F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")).alias("words"))
    long_words = F.filter("words", lambda w: F.length(w) >= LONG_WORD)
    words = words.select(
        "toxic", "words", F.coalesce(F.array_min(F.transform(long_words, lambda w: F.xxhash64(w))), F.xxhash64("text")).alias("copies")
    )
    words = words.dropDuplicates(["toxic", "copies"]).cache()
    toxic, total = words.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < total:
        words.unpersist()
        return []
    share = toxic / total
    counts = (
        words.select("toxic", F.explode("words").alias("term"))
        .where(F.length("term") >= 3)
        .groupBy("term")
        .agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    )
    ratio = F.expr(
        f"2 * (t * ln(greatest(t, 0.5) / (n * {share!r})) + (n - t) * ln(greatest(n - t, 0.5) / (n * {1 - share!r})))"
    )
    found = (
        counts.where(F.col("t") > 2 * F.col("n") * share)
        .where(F.col("t") >= 3)
        .select("term", ratio.alias("g"))
        .crossJoin(F.broadcast(counts.agg(F.count("*").alias("tried"))))
        .where(F.col("g") > 2 * F.log("tried"))
        .orderBy(F.desc("g"), "term")
        .collect()
    )
    words.unpersist()
    return [row.term for row in found]


@dataclass
class Automaton:
    """``step[state, symbol]`` is the next state; ``accept[state]`` is 0 (no), 1 (misspelled term) or 2 (exact term).

    A symbol is one character: ASCII characters stand for themselves, the other
    characters of the terms follow from 128 on, and the last symbol is any other letter.
    """

    step: np.ndarray
    accept: np.ndarray
    longest: int
    letters: dict[int, int]  # symbols of the code points beyond ASCII, in either case

    def read(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of a UTF-8 text, and for each byte (and the end) the number of characters before it."""
        leads = (text & 0xC0) != 0x80
        before = np.concatenate([[0], np.cumsum(leads)])
        symbols = text[leads].astype(np.int32)
        wide = np.flatnonzero(text >= 0xC0)
        if len(wide):
            first, padded = text[wide].astype(np.int32), np.concatenate([text, np.zeros(3, np.uint8)]).astype(np.int32) & 0x3F
            size = 2 + (first >= 0xE0) + (first >= 0xF0)
            point = first & (0x7F >> size)
            for k in (1, 2, 3):
                point = np.where(k < size, (point << 6) | padded[wide + k], point)
            known = np.array(sorted(self.letters), dtype=np.int32)
            found = np.full(len(point), self.step.shape[1] - 1, dtype=np.int32)
            if len(known):
                at = np.minimum(np.searchsorted(known, point), len(known) - 1)
                found = np.where(known[at] == point, np.array([self.letters[k] for k in known.tolist()], dtype=np.int32)[at], found)
            symbols[before[wide]] = found
        return symbols, before


def compile_lexicon(terms: list[str]) -> Automaton:
    """The lexicon trie intersected with Levenshtein automata of one edit, as a table.

    A place in the automaton is a set of (trie node, edits used). The terms long
    enough for any edit and the others have tries of their own.
    """
    beyond = {c: 128 + i for i, c in enumerate(sorted({c for term in terms for c in term if not c.isascii()}))}
    other = 128 + len(beyond)
    is_letter = np.concatenate([_LETTER, np.ones(len(beyond) + 1, dtype=bool)])
    children: list[dict[int, int]] = [{}, {}]
    final: set[int] = set()
    loose = {1}
    for term in terms:
        node = int(len(term) >= FUZZY_LENGTH)
        for symbol in (beyond.get(c, ord(c)) for c in term):
            if symbol not in children[node]:
                children.append({})
                children[node][symbol] = len(children) - 1
                if node in loose:
                    loose.add(len(children) - 1)
            node = children[node][symbol]
        final.add(node)

    def move(places: frozenset, symbol: int) -> frozenset:
        out = set()
        for node, edits in places:
            if symbol in children[node]:
                out.add((children[node][symbol], edits))
            if edits:
                continue
            if node in loose:
                out.add((node, 1))  # an extra character
                out.update((children[n][symbol], 1) for n in children[node].values() if symbol in children[n])  # a missing one
            if node in loose or not is_letter[symbol]:
                out.update((n, 1) for n in children[node].values())  # another character
        return frozenset(p for p in out if (p[0], 0) not in out or not p[1])

    def accepts(places: frozenset) -> int:
        if any(node in final and not edits for node, edits in places):
            return 2
        last_missing = any(not e and n in loose and final & set(children[n].values()) for n, e in places)
        return int(last_missing or any(node in final for node, _ in places))

    symbols = np.array(sorted({s for c in children for s in c}), dtype=int)
    rest = np.ones(other + 1, dtype=bool)
    rest[symbols] = False
    start = frozenset({(0, 0), (1, 0)})
    states = {frozenset(): _DEAD, start: _START}
    queue, rows = [start], {_DEAD: np.zeros(other + 1, dtype=np.int32)}
    while queue:
        places = queue.pop()
        row = np.zeros(other + 1, dtype=np.int32)
        for symbol in [*symbols.tolist(), other, ord(" ")]:
            to = move(places, symbol)
            if to not in states:
                states[to] = len(states)
                queue.append(to)
            if symbol == other:
                row[rest & is_letter] = states[to]
            elif symbol == ord(" "):  # no term has one: it stands for every sign
                row[rest & ~is_letter] = states[to]
            else:
                row[symbol] = states[to]
        rows[states[places]] = row
    table = np.stack([rows[i] for i in range(len(states))])
    accept = np.array([accepts(p) for p in states], dtype=np.int8)
    accept[_START] = 0
    letters = {ord(form): symbol for c, symbol in beyond.items() for form in (c.upper(), c) if len(form) == 1}
    return Automaton(table, accept, max(map(len, terms), default=0) + 1, letters)


def match_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the words that match the lexicon, with or without the signs behind them, and whether each match is exact."""
    symbols, before = automaton.read(text)
    starts, ends = before[starts], before[ends]
    kind = _kinds(symbols, starts, ends, automaton)
    plain = np.concatenate([_PLAIN, np.ones(automaton.step.shape[1] - 128, dtype=bool)])[symbols]
    last = np.maximum.accumulate(np.where(plain, np.arange(1, len(symbols) + 1), 0))
    signs = np.flatnonzero(~plain[ends - 1])
    bare = last[ends[signs] - 1]
    signs, bare = signs[bare > starts[signs]], bare[bare > starts[signs]]
    kind[signs] = np.maximum(kind[signs], _kinds(symbols, starts[signs], bare, automaton))
    found = np.flatnonzero(kind)
    return found, kind[found] == 2


def _kinds(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, automaton: Automaton) -> np.ndarray:
    """For each word 0 (no match), 1 (misspelled term) or 2 (exact term)."""
    kind = np.zeros(len(starts), dtype=np.int8)
    alive = np.flatnonzero(ends - starts <= automaton.longest)
    state = np.full(len(alive), _START, dtype=np.int32)
    step = 0
    while len(alive):
        over = ends[alive] - starts[alive] == step
        kind[alive[over]] = automaton.accept[state[over]]
        alive, state = alive[~over], state[~over]
        state = automaton.step[state, symbols[starts[alive] + step]]
        alive, state = alive[state != _DEAD], state[state != _DEAD]
        step += 1
    return kind


# Weights before any evidence, in the order of ``features``: a misspelled match counts less than an exact one, a quoted one nothing.
PRIOR = np.array([2.0, 1.5, 0.0, 1.5, 0.0, -2.0])


def features(raw: np.ndarray, offsets: np.ndarray, automaton: Automaton) -> np.ndarray:
    """For each text: plain exact, plain misspelled and quoted matches, densest context, length, and 1."""
    text = LOWER[raw]
    starts, ends, first = word_bounds(text, offsets, _GAP)
    hit, exact = match_words(text, starts, ends, automaton)
    out = np.zeros((len(offsets) - 1, len(PRIOR)))
    doc = np.searchsorted(first, hit, side="right") - 1
    quotes, lines = np.flatnonzero(raw == 34), np.flatnonzero(raw == 10)
    # A match is quoted when an odd number of quotation marks stands before it in its line.
    begin = offsets[doc]
    if len(lines):
        before = np.searchsorted(lines, starts[hit]) - 1
        begin = np.maximum(begin, np.where(before >= 0, lines[before], 0))
    quoted = (np.searchsorted(quotes, starts[hit]) - np.searchsorted(quotes, begin)) % 2 == 1
    np.add.at(out, (doc, np.where(quoted, 2, np.where(exact, 0, 1))), 1)
    plain = np.where(quoted, 0, 1)
    total = np.concatenate([[0], np.cumsum(plain)])
    near = total[np.searchsorted(hit, np.minimum(hit + CONTEXT_WORDS, first[doc + 1] - 1), side="right")] - total[
        np.searchsorted(hit, np.maximum(hit - CONTEXT_WORDS, first[doc]))
    ]
    np.maximum.at(out, (doc, np.full(len(doc), 3)), near * plain)
    out[:, :4] = np.log1p(out[:, :4])
    out[:, 4] = np.log1p(np.diff(first)) / 10
    out[:, 5] = 1
    return out


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards ``PRIOR`` where the rows say little."""
    w = PRIOR.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * (w - PRIOR)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


@dataclass
class Model:
    terms: list[str]
    automaton: Automaton
    weights: np.ndarray


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Model:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``max_rows`` labelled rows are used. Without labelled rows of both
    kinds the lexicon is empty and every document gets the same score.
    """
    sample = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .select("doc_id", "toxic").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id").select("text", "toxic")
    terms = learn_lexicon(labelled)
    automaton = compile_lexicon(terms)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, offsets in text_slices(batches):
            x = features(raw, offsets, automaton)
            yield pa.RecordBatch.from_pydict({"x": pa.array(list(x), pa.list_(pa.float64())), "toxic": rows.column("toxic").cast(pa.int32())})

    rows = map_batches(labelled, measure, "x array<double>, toxic int").toPandas()
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(PRIOR)))
    return Model(terms, automaton, fit_weights(x, rows["toxic"].to_numpy(dtype=float)))


def _scores(raw: np.ndarray, offsets: np.ndarray, model: Model) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features(raw, offsets, model.automaton) @ model.weights, -30, 30)))


def toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row: the likelihood, 0 to 1, that the text is toxic.

    Empty and NULL texts get the score of a text without matches. Repeated rows
    and rows without id are scored like any other; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, offsets in text_slices(batches):
            p = pa.array(_scores(raw, offsets, shared.value))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), p], names=["doc_id", "score"])

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, that score below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, raw, offsets in text_slices(batches):
            yield rows.filter(pa.array(_scores(raw, offsets, shared.value) < threshold))

    return map_batches(documents, keep, documents.schema)
