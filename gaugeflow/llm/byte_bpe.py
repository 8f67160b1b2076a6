"""Byte-level BPE over a corpus: every distinct word is encoded once for all documents.

Documents are gathered into packs of a few megabytes. Each pack sends its
distinct words, hashed over the partitions of one shuffle; there a word from
any number of packs is encoded once, and its ids go back to each pack, where
the documents are put together again word by word in their order.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.storage import table
from gaugeflow.llm.textarrays import slices

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Unicode's White_Space characters. A word here is a run of them and the run of
# other characters after it; the split pattern never matches across its end.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
PACK_BYTES = 10 << 20
LEAST_WORD_GROUPS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def groups_for(text_bytes: int) -> int:
    """Into how many groups to divide the distinct words of so much text.

    Texts bring new words about with the square root of their length, so the
    groups grow alike: each keeps a size that one task can hold.
    """
    return max(LEAST_WORD_GROUPS, round(LEAST_WORD_GROUPS * (text_bytes / (1 << 30)) ** 0.5))


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 9))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def _row(**lists) -> bytes:
    """Lists of numbers and texts as one packed row; lengths shrink better than offsets."""
    return _packed(pa.RecordBatch.from_pydict({k: [v] for k, v in lists.items()}))


def _cut(joined: str, lengths: np.ndarray) -> list[str]:
    ends = np.cumsum(lengths).tolist()
    return [joined[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if ends else []


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Packs of documents under a name that a second run over the same rows repeats."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    for number, batch in enumerate(slices(batches, "text", PACK_BYTES)):
        yield f"{part}-{number}", batch


def _words(batch: pa.RecordBatch) -> list[list[str]]:
    return [WORD.findall(text or "") for text in batch.column("text").to_pylist()]


def encode(documents: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN,
           id_col: str = "doc_id", text_col: str = "text",
           word_groups: int | None = None) -> DataFrame:
    """One row per input row: ``id_col`` and ``ids``, the token ids of the whole text.

    Each match of ``pattern`` is encoded on its own and no special tokens are
    used. A null or empty text has no ids; repeated rows give repeated
    results; other columns are not read. ``pattern`` must not match across the
    end of a word that white space follows. Distinct words are encoded in
    ``word_groups`` groups, by default as many as the amount of text calls for.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    word_groups = word_groups or groups_for(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def texts(batches):
        for pack, batch in _packs(batches):
            yield pa.RecordBatch.from_pydict({"pack": [pack], "payload": [_packed(batch)]})

    def words(batches):
        import zlib

        for pack, batch in _packs(batches):
            groups: list[list[str]] = [[] for _ in range(word_groups)]
            distinct: set[str] = set()
            for text in batch.column("text"):
                distinct.update(WORD.findall(text.as_py() or ""))
            for word in sorted(distinct):
                groups[zlib.crc32(word.encode()) % word_groups].append(word)
            filled = [i for i, group in enumerate(groups) if group] or [0]
            yield pa.RecordBatch.from_pydict({
                "pack": [pack] * len(filled), "word_group": np.array(filled, np.int32),
                "payload": [_row(words="".join(g), lengths=np.array([*map(len, g)], np.int32))
                            for g in map(groups.__getitem__, filled)]})

    def encode_words(batches):
        import tiktoken

        coder = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks,
                                  special_tokens={})
        known: dict[str, list[int]] = {}
        group = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["word_group"] != group:
                    group, known = row["word_group"], {}
                asked = _unpacked(row["payload"])
                words, lengths = asked.column("words")[0].as_py(), asked.column("lengths")[0].values
                found = []
                for word in _cut(words, lengths.to_numpy()):
                    if word not in known:
                        known[word] = coder.encode_ordinary(word)
                    found.append(known[word])
                answer = _row(words=words, lengths=lengths.to_numpy(),
                              ids=np.array([*chain.from_iterable(found)], np.int32),
                              counts=np.array([*map(len, found)], np.int32))
                yield pa.RecordBatch.from_pydict({"pack": [row["pack"]], "payload": [answer]})

    def assemble(key, packs, answers):
        place: dict[str, int] = {}
        ids, counts = [], []
        for payload in answers.column("payload"):
            answer = _unpacked(payload.as_py())
            for word in _cut(answer.column("words")[0].as_py(),
                             answer.column("lengths")[0].values.to_numpy()):
                place[word] = len(place)
            ids.append(answer.column("ids")[0].values.to_numpy())
            counts.append(answer.column("counts")[0].values.to_numpy())
        ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        done = []
        for payload in packs.column("payload").to_pylist():
            for batch in slices([_unpacked(payload)], "text", 1 << 20):
                found = _words(batch)
                order = np.fromiter((place[w] for words in found for w in words), np.int32)
                taken = ids.take(pa.array(order))
                ends = np.concatenate([[0], np.cumsum([len(words) for words in found])])
                offsets = np.asarray(taken.offsets)[ends] if len(order) else np.zeros_like(ends)
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), taken.values)
                done.append(pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "ids"]))
        return pa.Table.from_batches(done)

    packed = rows.mapInArrow(texts, "pack string, payload binary")
    answers = (rows.mapInArrow(words, "pack string, word_group int, payload binary")
               .repartition("word_group").sortWithinPartitions("word_group")
               .mapInArrow(encode_words, "pack string, payload binary"))
    return (packed.groupBy("pack").cogroup(answers.groupBy("pack"))
            .applyInArrow(assemble, f"id {kind}, ids array<int>")
            .withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that the ids in ``ids_col`` stand for.

    The table of token bytes has one row per token of the vocabulary and goes
    to every task, where each id picks its row. Null ids decode to no bytes;
    an id outside the vocabulary is an error.
    """
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    columns = [c for c in encoded.columns if c != "decoded"]

    def run(batches):
        token_bytes = pa.array(tokens, pa.binary())
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = pc.fill_null(batch.column(ids_col), pa.scalar([], pa.list_(pa.int32())))
                offsets = np.asarray(ids.offsets)
                taken = token_bytes.take(ids.values.slice(offsets[0], offsets[-1] - offsets[0]))
                _, ends, data = taken.buffers()
                ends = np.frombuffer(ends, np.int32)[:len(taken) + 1]
                decoded = pa.Array.from_buffers(
                    pa.binary(), len(ids),
                    [None, pa.py_buffer(np.ascontiguousarray(ends[offsets - offsets[0]])), data])
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded],
                                                 [*batch.schema.names, "decoded"])

    schema = encoded.select(*columns).schema
    return encoded.select(*columns).mapInArrow(run, schema.add("decoded", "binary"))


def document_token_ids(spark: SparkSession, folder: str,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    decoded = decode(encode(table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
