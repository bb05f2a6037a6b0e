"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

The split pattern of byte-level BPE vocabularies (contractions, an optional space
with letters, digits or other signs, and white space) needs no regular
expression here: every code point gets a class, and a small automaton over the
classes tells where slices start. One code point's step is a function from state
to state; such functions compose associatively, so blocks of text are scanned side
by side and joined afterwards. Each distinct slice is merged once and cached.
"""

from __future__ import annotations

import base64
import hashlib
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import map_batches, text_slices

# Slices whose merges a task remembers.
CACHE_SLICES = 500_000

# Classes of code points. GLUE is a space that belongs to the slice after it.
# A text starts with RESET, which is no code point.
LETTER, DIGIT, SIGN, WHITE, GLUE, SHORT1, SHORT2, RESET = range(8)
# States: what the slice that holds the last code point consists of. ONE and TWO: so many letters of a contraction follow.
IN_LETTERS, IN_DIGITS, IN_SIGNS, IN_WHITE, AFTER_GLUE, ONE, TWO, DONE = range(8)


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """``to[class, state]``: the next state; ``new[class, state]``: whether a slice starts here."""
    to, new = np.zeros((8, 8), dtype=np.uint8), np.ones((8, 8), dtype=bool)
    for kind, state in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (SIGN, IN_SIGNS), (WHITE, IN_WHITE), (GLUE, AFTER_GLUE)):
        to[kind] = state
        new[kind, state] = kind == GLUE
        new[kind, AFTER_GLUE] = kind in (WHITE, GLUE)
    to[RESET] = DONE
    # An apostrophe that could open a contraction is an ordinary sign inside a run of signs or after a space.
    for kind, state in ((SHORT1, ONE), (SHORT2, TWO)):
        to[kind] = state
        for before in (IN_SIGNS, AFTER_GLUE):
            to[kind, before] = IN_SIGNS
            new[kind, before] = False
    for before, after in ((TWO, ONE), (ONE, DONE)):
        to[LETTER, before] = after
        new[LETTER, before] = False
    return to, new


_TO, _NEW = _transitions()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    # Code points with the Unicode property White_Space.
    table[[*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]] = WHITE
    return table


def code_points(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 text and the byte where each starts."""
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    if len(at) == len(raw):
        return raw.astype(np.uint32), at
    lead = raw[at].astype(np.uint32)
    size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
    code = np.where(size == 1, lead, lead & (0x7F >> size).astype(np.uint32))
    for k in range(1, 4):
        more = np.flatnonzero(size > k)
        code[more] = (code[more] << np.uint32(6)) | (raw[at[more] + k] & np.uint32(0x3F))
    return code, at


def slice_starts(raw: np.ndarray, offsets: np.ndarray, block: int = 1024) -> np.ndarray:
    """Byte offsets where slices start, in texts that begin and end at ``offsets``."""
    if not len(raw):
        return np.zeros(0, dtype=np.int64)
    code, at = code_points(raw)
    kind = _classes()[code]
    begins = np.searchsorted(at, offsets)
    last = np.zeros(len(code) + 1, dtype=bool)  # last code point of its text
    last[begins[1:][begins[1:] > 0] - 1] = True
    last = last[:-1]
    # White space before something else gives its last space to what follows; any other last white space stands alone.
    white = kind == WHITE
    ends_run = np.flatnonzero(white & ~last & ~np.append(white[1:], True))
    kind[ends_run[code[ends_run] == 32]] = GLUE
    alone = ends_run[code[ends_run] != 32]
    # Contractions: an apostrophe with s, t, m or d, or with re, ve or ll.
    quote = np.flatnonzero((code == 39) & ~last)
    next1 = code[quote + 1]
    kind[quote[np.isin(next1, [ord(c) for c in "stmd"])]] = SHORT1
    longer = quote[~last[quote + 1]]
    pair = code[longer + 1] * 256 + code[longer + 2]
    kind[longer[np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]] = SHORT2

    # Every block's transition function, from all states at once; then the state before each block; then all starts.
    kind = np.insert(kind, begins[:-1], RESET)
    n = len(kind)
    rows = -(-n // block)
    grid = np.full(rows * block, WHITE, dtype=np.uint8)
    grid[:n] = kind
    grid = np.ascontiguousarray(grid.reshape(rows, block).T)
    function = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in grid:
        function = _TO[column[:, None], function]
    state = np.full(rows, DONE, dtype=np.uint8)
    for i in range(1, rows):
        state[i] = function[i - 1, state[i - 1]]
    new = np.empty((block, rows), dtype=bool)
    for i, column in enumerate(grid):
        new[i] = _NEW[column, state]
        state = _TO[column, state]
    new = np.delete(new.T.reshape(-1)[:n], begins[:-1] + np.arange(len(begins) - 1))
    new[alone] = True
    return at[new]


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one line per token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec(dict):
    """Token ids by slice; a missing slice is merged by the ranks and remembered."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.pair_merger = tiktoken.Encoding("slices", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __missing__(self, piece: bytes) -> tuple[int, ...]:
        if len(self) >= CACHE_SLICES:
            self.clear()
        ids = self[piece] = tuple(self.pair_merger.encode_ordinary(piece.decode()))
        return ids

    def encode(self, text: bytes, starts: list[int]) -> list[int]:
        """Ids of a text cut at ``starts``."""
        pieces = [text[a:z] for a, z in zip(starts, [*starts[1:], len(text)])]
        return list(chain.from_iterable(map(self.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def spans(self, ids: list[int]) -> np.ndarray:
        """Byte offsets of the tokens, with the end of the text last."""
        return np.cumsum([0, *(len(self.tokens[i]) for i in ids)])


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids): the token ids of each whole text.

    NULL and empty texts have no ids. Repeated rows and rows without id are
    encoded like any other; other columns are ignored.
    """
    return _coded(documents, ranks, id_col, text_col, digests=False)


def round_trip(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text encoded, then decoded from its ids.

    The digests are of the decimal ids joined by commas and of the decoded bytes.
    Rows are treated as in ``encode_documents``.
    """
    return _coded(documents, ranks, id_col, text_col, digests=True)


def _coded(documents: DataFrame, ranks: dict[bytes, int], id_col: str, text_col: str, digests: bool) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        names = [str(i) for i in range(len(codec.tokens))]
        for rows, raw, offsets in text_slices(batches, max_bytes=1 << 20):
            starts, data = slice_starts(raw, offsets), raw.tobytes()
            cut = np.searchsorted(starts, offsets)
            out = []
            for i, (a, z) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                ids = codec.encode(data[a:z], (starts[cut[i] : cut[i + 1]] - a).tolist())
                if digests:
                    written = ",".join(map(names.__getitem__, ids)).encode()
                    out.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
                else:
                    out.append((ids,))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", *columns_of])

    columns_of = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["ids"]
    types = [pa.int64(), pa.string(), pa.string()] if digests else [pa.list_(pa.int32())]
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "doc_id long, ids array<int>"
    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(docs, run, schema)
