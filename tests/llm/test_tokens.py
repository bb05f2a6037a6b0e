"""Token counts and byte-level BPE against the libraries' own results; language-model base scores against a direct count."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random

import pytest
import sentencepiece
import tiktoken
from canasta.llm import byte_bpe, lm_scoring, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def pieces(tokenizers):
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def test_slices_match_the_split_pattern(ranks):
    import numpy as np
    import regex

    random.seed(3)
    signs = ["'", "s", "ll", "re", "r", " ", "  ", "\n", "a", "é", "1", "½", "!", "漢", "😀", " ", "'t", "_"]
    texts = ["".join(random.choices(signs, k=random.randint(0, 12))) for _ in range(5000)]
    data = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, data)])
    starts = byte_bpe.slice_starts(np.frombuffer(b"".join(data), dtype=np.uint8), offsets, block=64)
    expected = [
        int(offset) + len(text[: m.start()].encode()) for text, offset in zip(texts, offsets) for m in regex.finditer(PATTERN, text)
    ]
    assert starts.tolist() == expected


def test_byte_bpe_round_trip(odd_documents, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.round_trip(odd_documents, ranks).collect()}
    ids = {r.doc_id: r.ids for r in byte_bpe.encode_documents(odd_documents, ranks).collect()}
    for row in odd_documents.collect():
        expected = library.encode_ordinary(row.text or "")
        assert ids[row.doc_id] == expected
        assert found[row.doc_id].n_tokens == len(expected)
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert found[row.doc_id].decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_token_counts(odd_documents, no_documents, pieces):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(odd_documents, pieces).collect()}
    for row in odd_documents.collect():
        n = len(library.encode(row.text or ""))
        assert found[row.doc_id] == (len((row.text or "").encode()), n, n > 4096)
    assert token_counts.token_counts(no_documents, pieces).count() == 0


def test_chunks_are_spliced_exactly(pieces):
    """Tiny chunks and overlaps, with stretches that have no place to splice."""
    counter = token_counts.PieceCounter(pieces, chunk=60, overlap=3)
    random.seed(1)
    parts = ["a", "b", "the", " ", "  ", "\n", "é", "漢", "▁", "1", "ing", "😀", "token"]
    for _ in range(500):
        text = "".join(random.choices(parts[: random.choice([3, 13])], k=random.randint(0, 200)))
        assert counter.count([text]) == [len(counter.model.encode(text))]


def test_language_model_scores(odd_documents, no_documents):
    training = odd_documents.where("doc_id % 3 > 0")
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in odd_documents.collect()}
    counts = collections.Counter(w for i, ws in words.items() if i % 3 > 0 for w in ws)
    n = sum(counts.values())
    rows = {r.doc_id: r for r in lm_scoring.score_texts(odd_documents, training).collect()}
    assert set(rows) == set(words)
    for i, ws in words.items():
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in ws)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert rows[i].score < 0
    assert rows[9].bits_per_byte < 8
    assert lm_scoring.score_texts(no_documents, no_documents).count() == 0


def test_mixing_starts_from_weights_of_the_training_texts(spark):
    """On unseen texts of the same invented words, the learned weights need fewer bits than the first ones."""
    import numpy as np

    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=80)) for _ in range(300)]
    model = lm_scoring.learn_contexts(spark.createDataFrame([(t,) for t in texts[:250]], "text string"))
    unseen = [t.encode() for t in texts[250:]]
    laid = lm_scoring.lay_out(np.frombuffer(b"".join(unseen), dtype=np.uint8), np.cumsum([0, *map(len, unseen)]))
    learned = model.bits(*laid).sum()
    model.weights = np.full_like(model.weights, lm_scoring.FIRST_WEIGHT)
    assert learned < 0.99 * model.bits(*laid).sum()


def test_weights_are_learned_on_every_byte_of_all_texts(spark, monkeypatch):
    """Made-up texts: many, some longer than a slice, some equal, one missing. Each byte and each end counts for all eight bits."""
    texts = [f"text {i % 900} " * (1 + i % 7) for i in range(1200)] + ["long text " * 40_000, "", None]
    learned = []
    monkeypatch.setattr(lm_scoring.Predictors, "learn_weights", lambda self, tally: learned.append(tally))
    lm_scoring.learn_contexts(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert learned[0].reshape(8, -1).sum(axis=1).tolist() == [sum(len(t or "") + 1 for t in texts)] * 8


def test_bit_predictions_add_up_to_one():
    """The likelihoods of all texts of one byte, each with its end, stay below 1 in sum; with the empty text too."""
    import numpy as np

    model = lm_scoring.Predictors(lm_scoring.predictions(np.random.default_rng(5).integers(0, 5, lm_scoring._CELLS)))
    raw = np.array([b for b in range(256) if not 65 <= b <= 90], dtype=np.uint8)
    one = model.bits(*lm_scoring.lay_out(raw, np.arange(len(raw) + 1)))
    none = model.bits(*lm_scoring.lay_out(raw[:0], np.array([0, 0])))
    assert 0 < (2.0**-one).sum() + (2.0**-none).sum() <= 1 + 1e-6


def test_scoring_needs_few_logarithms(monkeypatch):
    """Made-up texts, one longer than a segment, get the bits of a plain walk bit by bit, for at most one logarithm a byte."""
    import numpy as np

    pick = np.random.default_rng(6)
    model = lm_scoring.Predictors(lm_scoring.predictions(pick.integers(0, 5, lm_scoring._CELLS)))
    raw, offsets = pick.choice(np.frombuffer(b"abc de", dtype=np.uint8), 2900), np.array([0, 2500, 2500, 2517, 2900])
    text, begins, ends = lm_scoring.lay_out(raw, offsets)
    nodes = model.nodes.reshape(len(lm_scoring.CONTEXTS), -1, 16).astype(float) / lm_scoring._SCALE
    rows = [[cells >> 4 for cells in halves] for halves in lm_scoring.context_cells(text)]
    expected = np.zeros(len(begins))
    for i, (begin, end) in enumerate(zip(begins, ends)):
        for at in range(begin, end):
            if (at - begin) % lm_scoring.SEGMENT_BYTES == 0:
                weights, change = model.weights.astype(float), 0
            if (at - begin) % lm_scoring.STEP_BYTES == 0:
                weights, change = weights + change, np.zeros_like(weights)
            for bit in range(8):
                node = 1 << (bit % 4) | (text[at] >> (4 if bit < 4 else 0) & 15) >> (4 - bit % 4)
                votes = np.array([part[row[bit // 4][at], node] for part, row in zip(nodes, rows)])
                votes *= 1 if text[at] >> (7 - bit) & 1 else -1
                wrong = 1 / (1 + math.exp(votes @ weights[:, bit]))
                expected[i] -= math.log2(1 - wrong)
                change[:, bit] += lm_scoring.LEARNING_RATE * wrong * votes
    taken = []
    for name in ("log", "log2", "log10", "log1p"):
        monkeypatch.setattr(np, name, lambda x, *rest, plain=getattr(np, name), **more: taken.append(np.size(x)) or plain(x, *rest, **more))
    assert model.bits(text, begins, ends) == pytest.approx(expected, rel=1e-5)
    assert sum(taken) <= len(text)
