"""Memory that the text operators need beside their input."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from gaugeflow.llm import ngram_join, quality, textarrays, toxicity


@pytest.mark.parametrize("measure", [quality.statistics, toxicity.token_hashes])
def test_texts_are_measured_in_little_memory(measure):
    texts = pa.RecordBatch.from_pydict({"text": [f"reading {i} of a made-up text " * 100 for i in range(3000)]})
    tracemalloc.start()
    try:
        for part in textarrays.slices([texts], "text"):
            measure(part.column("text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 << 20


def test_word_runs_are_counted_in_little_memory():
    texts = pa.RecordBatch.from_pydict({"text": [f"reading {i} of a made-up text " * 200 for i in range(3000)]})
    tracemalloc.start()
    try:
        counts = ngram_join.run_counts([texts], 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.sum() == 3000 * (200 * 6 - 4)
    assert peak < 100 << 20


def test_hashes_do_not_depend_on_how_much_is_hashed_at_once(monkeypatch):
    data, offsets = textarrays.text_buffer(pa.array(["one two  three", None, "x" * 50 + " two"]))
    starts, ends, _ = textarrays.spans(data, offsets, textarrays.word_bytes(textarrays.SPACE_BYTES))
    whole = textarrays.hash_spans(data, starts, ends, textarrays.byte_codes())
    monkeypatch.setattr(textarrays, "HASHED_BYTES", 8)
    assert textarrays.hash_spans(data, starts, ends, textarrays.byte_codes()).tolist() == whole.tolist()
    assert whole[1] == whole[4] and len(set(whole.tolist())) == 4
