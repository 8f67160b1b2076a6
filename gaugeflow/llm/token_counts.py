"""Token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.storage import table
from gaugeflow.llm.textarrays import slices

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SPACE_MARK = "▁"


class ChunkedEncoder:
    """Counts the tokens of one text without holding the encoding of all of it.

    A text is cut into chunks that overlap. Two neighbouring encodings are
    spliced at a position where both begin a token and which no piece of the
    vocabulary can span: merges never cross it, so the tokens on either side
    are those of the whole text. If the overlap has no such position it is
    widened, up to the rest of the text.
    """

    def __init__(self, model: bytes, chunk: int, overlap: int):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.joined = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        # A model that rewrites characters could also join across a cut; then only
        # cuts between two ASCII characters are safe.
        odd = "ﬁ①é  x"
        self.plain = self.model.normalize(odd).lstrip(SPACE_MARK) == odd.replace(" ", SPACE_MARK)

    def stable(self, text: str, at: int) -> bool:
        """Whether no token can span the boundary before ``text[at]``."""
        pair = text[at - 1:at + 1]
        if not self.plain and not (pair.isascii() and pair[0] != " "):
            return False
        return pair.replace(" ", SPACE_MARK) not in self.joined

    def starts(self, text: str, low: int, high: int) -> np.ndarray:
        """Where each token of ``text[low:high]`` begins, as positions in the text."""
        found = self.model.encode(text[low:high], return_type="offset_mapping")["offsets"]
        return np.fromiter((begin for begin, _ in found), np.int64, len(found)) + low

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        if len(text) <= self.chunk:
            return len(self.model.encode(text))
        total, cut, low, high = 0, 0, 0, self.chunk
        left = self.starts(text, low, high)
        while high < len(text):
            overlap = self.overlap
            while True:
                # One character before the last cut keeps the model's word-start mark off it.
                start, stop = max(cut - 1, high - overlap, 0), min(len(text), high + self.chunk)
                right = self.starts(text, start, stop)
                # A chunk's first and last tokens lack their neighbours, so only
                # boundaries inside the overlap count.
                both = np.intersect1d(left[left > max(start, cut)], right[right < high])
                splice = next((int(p) for p in both[::-1] if self.stable(text, int(p))), None)
                if splice is not None:
                    break
                if start <= cut:  # no boundary since the last cut: encode on from there
                    splice = cut
                    break
                overlap *= 4
            total += int(((left >= cut) & (left < splice)).sum())
            cut, left, high = splice, right, stop
        return total + int((left >= cut).sum())


def count_tokens(documents: DataFrame, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text", chunk: int = 1 << 16, overlap: int = 256) -> DataFrame:
    """One row per input row: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model`` is the content of a sentencepiece model file. Begin, end and
    other special tokens are not added. A null text counts as empty (0 and 0);
    repeated rows give repeated results; other columns are not read. ``chunk``
    and ``overlap`` are in characters.
    """
    kind = documents.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkedEncoder(model, chunk, overlap)
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            short = [i for i, text in enumerate(texts) if len(text) <= chunk]
            counts = np.zeros(len(texts), np.int64)
            encoded = encoder.model.encode([texts[i] for i in short], num_threads=1,
                                           return_type="numpy") if short else []
            counts[short] = [len(ids) for ids in encoded]
            for i, text in enumerate(texts):
                if len(text) > chunk:
                    counts[i] = encoder.count(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts)],
                ["id", "n_bytes", "n_tokens"])

    rows = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))


def document_token_counts(spark: SparkSession, folder: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()
    counts = count_tokens(table(spark, folder, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
