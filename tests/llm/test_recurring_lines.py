"""Which texts count as unlike must not depend on how rows are ordered or stored."""

from __future__ import annotations

import numpy as np
import pytest

from gaugeflow.llm.line_templates import SKETCH, drop_boilerplate, recurring_keys

SCHEMA = "key long, doc long, least int, rest binary"


def sketch(*parts: tuple[int, int]) -> bytes:
    """Made-up sketch: each ``(value, bytes)`` fills the next bytes."""
    return b"".join(bytes([value]) * n for value, n in parts).ljust(SKETCH, b"\xff")[:SKETCH]


def star(seed: int) -> list[tuple]:
    """Key 1: five unlike texts and one that is like them all. Key 2: copies of one text."""
    rng = np.random.default_rng(seed)
    width = SKETCH // 2
    leaves = []
    hub = rng.integers(1, 250, SKETCH, dtype=np.uint8)
    for k in range(5):
        leaf = ((hub.astype(int) + 1 + k) % 250 + 1).astype(np.uint8)
        at = (np.arange(width) + k * width // 5 * 2) % SKETCH
        leaf[at] = hub[at]
        leaves.append(leaf.tobytes())
    docs = rng.permutation(1000)[:60].tolist()
    rows = [(1, docs[k], 5, leaf) for k, leaf in enumerate([hub.tobytes(), *leaves])]
    return rows + [(2, doc, 5, sketch((7, 60), (doc % 200 + 1, 4))) for doc in docs]


@pytest.mark.parametrize("parts", [1, 4])
def test_order_and_partitions_change_nothing(spark, parts):
    for seed in range(3):
        rows = star(seed)
        found = set()
        for n, order in enumerate((rows, rows[::-1], rows[3:] + rows[:3])):
            df = spark.createDataFrame(order, SCHEMA).repartition(1 + 3 * n)
            found.add(tuple(sorted(r.key for r in recurring_keys(df, 5, parts).collect())))
        assert found == {(1,)}


def test_shuffled_tables_lose_the_same_lines(spark):
    rng = np.random.default_rng(9)
    words = [f"v{i}" for i in range(300)]
    notice = "please read our terms before you enter this site today"
    rows = [(i, "\n".join([" ".join(rng.choice(words, 30)), notice, " ".join(rng.choice(words, 30))]))
            for i in range(12)]
    rows += [(100 + i, rows[0][1] + f"\nown line {i} of a copy here") for i in range(30)]
    tables = [spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
              spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(7, "doc_id")]
    first, second = ({r.doc_id: r.text for r in drop_boilerplate(t).collect()} for t in tables)
    assert first == second and all(notice not in text for text in first.values())
    assert all(text.count("\n") == 1 for i, text in first.items() if i < 100)
