"""Token counts under a SentencePiece model, with huge documents encoded in overlapping chunks.

A huge text is cut into chunks that overlap. Each is encoded with the offsets of
its tokens, and two neighbours are joined where both have a token boundary between
characters that no piece of the vocabulary holds side by side. No merge can ever
cross such a boundary, so the text on either side is tokenised as in the whole.
If an overlap has no such place, it is widened until it has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.llm.batches import map_batches, text_slices

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256


class PieceCounter:
    """Counts tokens of whole texts, as the library gives them."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        spelled = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        self.joined = {pieces[i][k : k + 2] for i in spelled for k in range(len(pieces[i]) - 1)}
        # Characters of each token; of a character spelled in bytes, the first byte counts for all.
        self.chars = np.array([len(p) for p in pieces])
        for i in ids:
            if self.model.is_byte(i):
                self.chars[i] = not 0x80 <= int(pieces[i][1:-1], 16) < 0xC0

    def count(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk else "" for t in texts]
        counts = [len(ids) for ids in self.model.encode(short, num_threads=1)]
        return [self.count_long(t) if len(t) > self.chunk else n for t, n in zip(texts, counts)]

    def count_long(self, text: str) -> int:
        total = 0
        taken = -1  # tokens that end up to here are counted
        origin, start, end = 0, 0, min(self.chunk, len(text))
        left = self._boundaries(text, origin, end)
        while end < len(text):
            overlap = self.overlap
            next_end = min(len(text), end + self.chunk)
            while True:
                begin = max(start, end - overlap)
                right = self._boundaries(text, begin, next_end)
                common = np.intersect1d(left, right)
                stable = [p for p in common.tolist() if begin < p < end and self._apart(text[p - 1 : p + 1])]
                if stable:
                    splice = stable[len(stable) // 2]
                    total += int(((left > taken) & (left <= splice)).sum())
                    taken, origin, start = splice, begin, splice
                    break
                if begin == start:  # nowhere to splice: one longer chunk takes the place of both
                    right = self._boundaries(text, origin, next_end)
                    break
                overlap *= 2
            end, left = next_end, right
        return total + int((left > taken).sum())

    def _apart(self, pair: str) -> bool:
        """Whether no piece holds these two characters side by side."""
        return pair.replace(" ", "▁") not in self.joined

    def _boundaries(self, text: str, start: int, end: int) -> np.ndarray:
        """Where each token of ``text[start:end]`` ends; the space that the model puts first is no character."""
        ids = self.model.encode(text[start:end])
        return start - 1 + np.cumsum(self.chars[ids])


def token_counts(documents: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; ``model`` is the content of the model file.

    NULL counts as an empty text, which has no tokens. Repeated rows and rows
    without id are counted like any other; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for rows, _, offsets in text_slices(batches, max_bytes=1 << 20):
            n = np.array(counter.count([t or "" for t in rows.column("text").to_pylist()]), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(n), pa.array(n > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    docs = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(docs, run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
