"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

All separators are ASCII bytes, so words can be cut and hashed on the bytes
without decoding the text. Every function takes the bytes of several texts
joined together plus the offsets at which each text begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = [32, *range(9, 14)]
# Text handled and hashed at once: each byte takes 40 bytes of numbers on the way, or more.
SLICE_BYTES = 1 << 20
HASHED_BYTES = 256 << 10
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def word_bytes(separators: list[int]) -> np.ndarray:
    """Which of the 256 byte values belong to words, given those that separate them."""
    table = np.ones(256, bool)
    table[separators] = False
    return table


def byte_codes(fold_case: bool = True) -> np.ndarray:
    """A fixed random 64-bit code for each byte value; A-Z share those of a-z if folded."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a string or binary column and its ``n + 1`` offsets (null: empty)."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray,
          is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (``n + 1``)."""
    inside = is_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near inputs give unrelated outputs."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, equal for equal bytes (after folding).

    A polynomial in the byte codes, taken as a difference of running sums, so
    the cost does not depend on how the bytes fall into spans.
    """
    out = np.empty(len(starts), np.uint64)
    size = int(min(len(data), HASHED_BYTES)) + 1
    up = np.cumprod(np.full(size, _ODD, np.uint64))
    down = np.cumprod(np.full(size, pow(_ODD, -1, 1 << 64), np.uint64))
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + size - 1, side="right")))
        high = ends[last - 1]
        if high - low > len(up):
            up = np.cumprod(np.full(high - low, _ODD, np.uint64))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[end] - sums[begin]) * down[begin]
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


def shingles(words: np.ndarray, bounds: np.ndarray,
             size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words per text, and each text's first run (``n + 1``).

    A text with fewer words gives one run of all its words; one without words gives none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(runs)])
    total = int(firsts[-1])
    start = np.repeat(bounds[:-1] - firsts[:-1], runs) + np.arange(total)
    length = np.repeat(np.minimum(counts, size), runs)
    value = np.zeros(total, np.uint64)
    for k in range(size):
        there = length > k
        word = words[np.minimum(start + k, len(words) - 1)] if total else value
        value = np.where(there, mix(value * np.uint64(_ODD) + word + np.uint64(k + 1)), value)
    return value, firsts


def distinct_words(column: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct words of each text, A-Z in lower case, with how often each occurs.

    Returns five arrays: the word's hash, the row of its text, its count there,
    and the bytes ``start`` and ``end`` of one occurrence in the joined texts;
    then the number of words of every text, repeats included. Rows come by text
    and hash.
    """
    data, offsets = text_buffer(column)
    starts, ends, bounds = spans(data, offsets, is_word)
    sizes = np.diff(bounds)
    small = np.uint16 if len(sizes) < 1 << 16 else np.int64
    owner = np.repeat(np.arange(len(sizes)).astype(small), sizes)
    words = hash_spans(data, starts, ends, byte_codes())
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    first = np.ones(len(words), bool)
    first[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    some = order[at]
    counts = np.diff(at, append=len(words))
    return words[at], owner[at].astype(np.int64), counts, starts[some], ends[some], sizes


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the half-open ranges, one range after the other."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))
