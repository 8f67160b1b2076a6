"""Boilerplate lines: templates that recur across otherwise different documents.

A line is parsed like a log line, down a tree of fixed depth: by its number of
words, then by its leading words, with words that hold a digit as wildcards.
Lines that are mostly such words are data, so theirs are compared as they are.
The rest of the line is compared in sections, of which one may vary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.decontamination import small
from gaugeflow.llm.storage import stored, table
from gaugeflow.llm.textarrays import (
    SPACE_BYTES, byte_codes, hash_spans, mix, shingles, slices, spans, text_buffer, word_bytes)

LEADING_WORDS = 4
SECTIONS = 4
LEAST_WORDS = 4
LEAST_DOCUMENTS = 5
# Chance hardly repeats a line of more words than this, so two unlike texts are enough.
LONG_WORDS, LEAST_FOR_LONG = 50, 2
WILDCARD = np.uint64(42)
SKETCH = 64
# Holders of one line that a task compares at once, about.
TEXTS_PER_PART = 4_000


def parse_lines(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every line of at least ``least_words`` words, as a path in the template tree.

    ``line`` counts from 0 in its text. ``leaf`` stands for the number of
    words and the leading ones, ``template`` for all words. The other words
    fall into equal sections; ``shapes`` stand for the line without one of them.
    ``words`` counts them all. ``doc`` is a hash of the id and ``rest``
    a sketch of the text without the lines of this template, by which copies
    are told from unlike texts. It is empty where the line is nearly the whole text.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            starts, ends, _ = spans(data, offsets, word_bytes(SPACE_BYTES))
            words = hash_spans(data, starts, ends, byte_codes())
            breaks = np.flatnonzero(data == 10)
            edges = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
            first = np.searchsorted(starts, edges)
            count = np.diff(np.append(first, len(starts)))
            edges, first, count = edges[count > 0], first[count > 0], count[count > 0]
            text = np.searchsorted(offsets, edges, side="right") - 1
            line = np.searchsorted(breaks, edges) - np.searchsorted(breaks, offsets[text])
            runs, firsts = shingles(words, np.append(first, len(words)), 3)
            digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
            numeric = digits[ends] > digits[starts]
            numbers = np.diff(np.concatenate([[0], np.cumsum(numeric)])[np.append(first, len(words))])
            words[numeric & np.repeat(2 * numbers <= count, count)] = WILDCARD

            # A sum of words scrambled with their place gives any section by subtraction.
            place = np.arange(len(words)) - np.repeat(first, count)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                mix(words + mix(place.astype(np.uint64))), dtype=np.uint64)])
            cuts = [first, first + np.minimum(count, LEADING_WORDS)]
            rest = count - np.minimum(count, LEADING_WORDS)
            cuts += [cuts[1] + rest * (k + 1) // SECTIONS for k in range(SECTIONS)]
            parts = [sums[b] - sums[a] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            leaf = mix(parts[0] + count.astype(np.uint64))
            total = sums[first + count] - sums[first]
            template = mix(leaf + total)
            keep = np.flatnonzero(count >= least_words)
            shapes = np.stack([mix(leaf + total - part) for part in parts[1:]], axis=1)[keep]
            sketches = _rest_sketches(runs, np.repeat(np.arange(len(text)), np.diff(firsts)), text, template,
                                      keep, batch.num_rows)
            size = np.diff(firsts)
            others = np.bincount(text, size, batch.num_rows)[text[keep]] - size[keep]
            # Two such texts share three quarters of their runs and are near copies.
            sketches[6 * others < size[keep]] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[keep])), batch.column("doc").take(pa.array(text[keep])),
                 pa.array(line[keep].astype(np.int32)), pa.array(count[keep]), _binary(sketches),
                 pa.array(leaf[keep].view(np.int64)), pa.array(template[keep].view(np.int64)),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(0, shapes.size + 1, SECTIONS, dtype=np.int32)),
                     pa.array(np.ascontiguousarray(shapes).view(np.int64).ravel()))],
                ["doc_id", "doc", "line", "words", "rest", "leaf", "template", "shapes"])

    return documents.select("doc_id", F.xxhash64("doc_id").alias("doc"), "text").mapInArrow(
        run, f"doc_id {kind}, doc long, line int, words long, rest binary, leaf long, template long, "
             "shapes array<long>")


def _rest_sketches(runs: np.ndarray, line: np.ndarray, text: np.ndarray, template: np.ndarray,
                   keep: np.ndarray, texts: int) -> np.ndarray:
    """For each line in ``keep``, a sketch of its text without the lines of the same template.

    A sketch has one byte of the smallest run in each of ``SKETCH`` classes; 0: no run.
    ``line`` is the line of each run, ``text`` and ``template`` those of each line.
    """
    slot = text[line] * SKETCH + (runs % np.uint64(SKETCH)).astype(np.int64)
    order = np.lexsort((runs, slot))
    new = np.diff(slot[order], prepend=-1) > 0
    lowest, owner = order[new], template[line[order]]
    # Where the smallest run is the line's own, the smallest of another template stands in.
    order = order[owner != owner[new][np.cumsum(new) - 1]]
    second = order[np.diff(slot[order], prepend=-1) > 0]
    least, spare = np.zeros((2, texts * SKETCH), np.uint8)
    least[slot[lowest]], spare[slot[second]] = _byte(runs[lowest]), _byte(runs[second])
    holder = np.zeros(texts * SKETCH, np.uint64)
    holder[slot[lowest]] = template[line[lowest]]
    sketches = np.empty((len(keep), SKETCH), np.uint8)
    for k in range(SKETCH):
        at = text[keep] * SKETCH + k
        sketches[:, k] = np.where(holder[at] == template[keep], spare[at], least[at])
    return sketches


def _byte(runs: np.ndarray) -> np.ndarray:
    return ((runs >> np.uint64(8)) % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def _binary(sketches: np.ndarray) -> pa.Array:
    offsets = np.arange(0, sketches.size + 1, SKETCH, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sketches), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(sketches))])


def _unlike(groups: np.ndarray, docs: np.ndarray, sketches: np.ndarray, most: int,
            backwards: bool) -> np.ndarray:
    """Rows of up to ``most`` texts for each group, no two of them alike.

    Texts are alike if they share at least half of their sketch. They are taken by
    ``docs``, a random but fixed order, or against it.
    """
    tie = np.ascontiguousarray(sketches[:, :8]).view(np.int64).ravel()
    rows = np.lexsort((tie, ~docs if backwards else docs, groups))
    kept = [np.zeros(0, np.int64)]
    for _ in range(most):
        new = np.diff(groups[rows], prepend=-1) != 0
        kept.append(rows[new])
        head = rows[new][np.cumsum(new) - 1]
        a, b = sketches[rows], sketches[head]
        same = ((a == b) & (a > 0)).sum(axis=1)
        rows = rows[(docs[rows] != docs[head]) & (2 * same < ((a | b) > 0).sum(axis=1))]
    return np.concatenate(kept)


def recurring_keys(rows: DataFrame, most: int, parts: int = 1) -> DataFrame:
    """The ``key`` values that at least ``least`` unlike texts hold, given ``doc`` and ``rest``.

    ``least`` is a column, alike for all rows of a key and at most ``most``. The
    texts of a key are dealt out by ``doc`` over ``parts`` tasks; only a few unlike
    ones of each part are then compared with those of the others. Texts are taken
    in a fixed order and also against it, so that one text like many others can't
    hide them, and the result does not depend on how rows are ordered or stored.
    """
    names = ["key", "part", "doc", "least", "rest"]

    def whole_groups(batches):
        """The rows again, in batches that end where a key and part end."""
        carried = None
        for batch in batches:
            batch = batch if carried is None else pa.concat_batches([carried, batch])
            if not batch.num_rows:
                continue
            keys, part = (batch.column(c).to_numpy() for c in names[:2])
            last = int(np.argmax((keys == keys[-1]) & (part == part[-1])))
            carried = batch.slice(last)
            if last:
                yield batch.slice(0, last)
        if carried is not None:
            yield carried

    def chosen(batch):
        keys, part, docs = (batch.column(c).to_numpy() for c in names[:3])
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (part[1:] != part[:-1])
        groups = np.cumsum(new) - 1
        sketches = text_buffer(batch.column("rest"))[0].reshape(-1, SKETCH)
        return np.flatnonzero(new), groups, [
            _unlike(groups, docs, sketches, most, backwards) for backwards in (False, True)]

    def thin(batches):
        for batch in whole_groups(batches):
            yield batch.take(pa.array(np.union1d(*chosen(batch)[2])))

    def count(batches):
        for batch in whole_groups(batches):
            first, groups, ways = chosen(batch)
            n = np.max([np.bincount(groups[rows], minlength=len(first)) for rows in ways], axis=0)
            enough = first[n >= batch.column("least").to_numpy()[first]]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(enough))], ["key"])

    dealt = rows.withColumn("part", F.pmod("doc", F.lit(parts)).cast("int")).select(names)
    if parts > 1:
        dealt = dealt.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(
            thin, "key long, part int, doc long, least int, rest binary").withColumn("part", F.lit(0))
    return dealt.repartition("key").sortWithinPartitions("key", "part").mapInArrow(count, "key long")


def recurring_templates(lines: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The ``template`` values of lines that recur in at least ``least`` unlike documents.

    Lines of one leaf recur together where they agree in all sections but
    one, whichever that is. Near copies of one text count once, however many.
    For lines of more than ``LONG_WORDS`` words two unlike documents are enough.
    """
    enough = F.when(F.col("words") > LONG_WORDS, min(least, LEAST_FOR_LONG)).otherwise(least)
    lines = lines.withColumn("least", enough)
    busy = stored(lines.groupBy("leaf", "least").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= F.col("least")), "line-leaves")
    # All lines of a key are of one leaf.
    parts = (busy.agg(F.max("n")).first()[0] or 0) // TEXTS_PER_PART + 1
    shapes = lines.join(small(busy.select("leaf")), "leaf").select(
        "template", "doc", "least", "rest", F.explode(F.array_distinct("shapes")).alias("key"))
    recurring = stored(recurring_keys(shapes, least, parts), "line-shapes")
    return shapes.join(small(recurring), "key").select("template").distinct()


def drop_boilerplate(documents: DataFrame, least: int = LEAST_DOCUMENTS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``documents`` without the lines whose template recurs, and with ``n_dropped``.

    Every other column stays as it is. A null text stays null; a text of
    boilerplate only becomes empty. Lines of fewer than ``LEAST_WORDS`` words
    always stay. Rows that repeat an id lose the same lines; a row without an
    id loses none.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lines = stored(parse_lines(texts), "lines")
    dropped = (lines.join(small(recurring_templates(lines, least)), "template")
               .groupBy("doc_id").agg(F.collect_set("line").alias("__dropped"))
               .withColumnRenamed("doc_id", "__doc"))
    dropped = stored(dropped, "lines-dropped")
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n"),
                                 lambda _, i: ~F.array_contains("__dropped", i)), "\n")
    rows = documents.join(small(dropped), F.col(id_col) == F.col("__doc"), "left")
    columns = [F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(kept).alias(text_col)
               if c == text_col else F.col(c) for c in documents.columns if c != "n_dropped"]
    return rows.select(*columns, F.greatest(F.size("__dropped"), F.lit(0)).cast("long")
                       .alias("n_dropped"))


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its boilerplate lines."""
    return drop_boilerplate(table(spark, folder, "documents").select("doc_id", "text"))
