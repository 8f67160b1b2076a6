"""Near-duplicate vectors by navigable small-world graphs, one per shard."""

from __future__ import annotations

import io
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.storage import stored, table
from gaugeflow.paths import filesystem
from gaugeflow.session import work_root

LEAST_COSINE = 0.9
LEAST_SHARDS = 8
SHARD_ROWS = 50_000
MOST_TASKS = 10_000
DEGREE = 16
BUILD_BEAM = 48
AUDITED, LEAST_RECALL = 64, 0.98


def pick_links(vectors: np.ndarray, ids: np.ndarray, likeness: np.ndarray,
               degree: int) -> np.ndarray:
    """For each row, up to ``degree`` of its candidates that lie in different directions.

    A candidate closer to one already picked than to the node itself waits;
    those that waited fill what is left. ``ids`` of -1 are no candidates.
    """
    order = np.argsort(-likeness, axis=1, kind="stable")
    ids, likeness = np.take_along_axis(ids, order, 1), np.take_along_axis(likeness, order, 1)
    near = vectors[ids]
    between = near @ near.transpose(0, 2, 1)
    picked = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        covered = (picked & (between[:, :, j] > likeness[:, j:j + 1])).any(axis=1)
        picked[:, j] = (ids[:, j] >= 0) & ~covered & (picked.sum(axis=1) < degree)
    first = np.argsort(np.where(picked, 0, np.where(ids >= 0, 1, 2)), axis=1, kind="stable")
    return np.take_along_axis(ids, first, 1)[:, :degree]


class Graph:
    """A hierarchical navigable small-world graph over unit vectors.

    Nodes enter in growing batches; all queries of a batch walk the graph in
    step, so that every move is a few numpy operations.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None, entry: int = 0):
        self.vectors, self.links, self.entry = vectors, links or [], entry

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        n = len(vectors)
        draws = np.random.default_rng(1).random(n)
        levels = np.minimum(-np.log(1 - draws) / np.log(DEGREE), 8).astype(int)
        graph = cls(vectors, [np.full((n, DEGREE * (1 + (level == 0))), -1, np.int32)
                              for level in range(levels.max(initial=0) + 1)])
        graph.entry = int(np.argmax(levels)) if n else 0
        order = np.concatenate([[graph.entry], np.delete(np.arange(n), graph.entry)]) if n else []
        done = 1
        while done < n:
            new = order[done:done + min(max(done, 32), 1024)]
            graph._insert(new, levels)
            done += len(new)
        return graph

    def _insert(self, new: np.ndarray, levels: np.ndarray) -> None:
        among = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(among, -np.inf)
        start = np.full(len(new), self.entry)
        found = []
        for level in range(len(self.links) - 1, -1, -1):
            ids, likeness = self.walk(level, self.vectors[new], start,
                                      BUILD_BEAM if level == 0 else DEGREE)
            start = ids[:, 0]
            found.append((level, ids, likeness))
        for level, ids, likeness in found:
            here = levels[new] >= level
            if not here.any():
                continue
            mates = np.where(here[None, :], among, -np.inf)[here]
            top = np.argsort(-mates, axis=1)[:, :DEGREE]
            mates = np.take_along_axis(mates, top, 1)
            ids = np.hstack([ids[here], np.where(np.isfinite(mates), new[top], -1)])
            likeness = np.hstack([likeness[here], mates])
            width = self.links[level].shape[1]
            picked = pick_links(self.vectors, ids, likeness, DEGREE)
            self.links[level][new[here], :picked.shape[1]] = picked
            # The nodes linked to get a link back, and keep the best mix of old and new.
            source, target = np.repeat(new[here], picked.shape[1]), picked.ravel()
            source, target = source[target >= 0], target[target >= 0]
            score = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
            sort = np.lexsort([-score, target])
            source, target, score = source[sort], target[sort], score[sort]
            nodes, first = np.unique(target, return_index=True)
            rank = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
            row = np.searchsorted(nodes, target)
            back = np.full((len(nodes), DEGREE), -1, np.int64)
            back[row[rank < DEGREE], rank[rank < DEGREE]] = source[rank < DEGREE]
            for low in range(0, len(nodes), 2048):
                own = nodes[low:low + 2048]
                old = self.links[level][own]
                extra = back[low:low + 2048]
                extra = np.where((extra[:, :, None] == old[:, None, :]).any(axis=2), -1, extra)
                both = np.hstack([old, extra])
                score = np.einsum("ikd,id->ik", self.vectors[both], self.vectors[own])
                self.links[level][own] = pick_links(
                    self.vectors, both, np.where(both >= 0, score, -np.inf), width)

    def walk(self, level: int, queries: np.ndarray, start: np.ndarray,
             beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nodes most like each query that a best-first walk finds, best first."""
        n, links = len(self.vectors), self.links[level]
        step = max(1, (32 << 20) // n)
        if len(queries) > step:
            parts = [self.walk(level, queries[i:i + step], start[i:i + step], beam)
                     for i in range(0, len(queries), step)]
            return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), n), bool)
        seen[rows, start] = True
        ids = np.full((len(queries), beam), -1)
        likeness = np.full((len(queries), beam), -np.inf)
        fresh = np.zeros((len(queries), beam), bool)
        ids[:, 0], fresh[:, 0] = start, True
        likeness[:, 0] = np.einsum("ij,ij->i", self.vectors[start], queries)
        while len(rows):
            best = np.where(fresh[rows], likeness[rows], -np.inf)
            at = np.argsort(-best, axis=1)[:, :4]
            go = np.isfinite(np.take_along_axis(best, at, 1))
            fresh[rows[:, None], at] = False
            near = np.where(go[:, :, None], links[ids[rows[:, None], at]], -1).reshape(len(rows), -1)
            near.sort(axis=1)
            new = near >= 0
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            new &= ~seen[rows[:, None], near]
            some = np.flatnonzero(new.any(axis=0))
            near, new = near[:, some], new[:, some]
            r, c = np.nonzero(new)
            seen[rows[r], near[r, c]] = True
            score = np.full(near.shape, -np.inf)
            score[r, c] = np.einsum("ij,ij->i", self.vectors[near[r, c]], queries[rows[r]])
            score = np.hstack([likeness[rows], score])
            keep = np.argsort(-score, axis=1)[:, :beam]
            ids[rows] = np.take_along_axis(np.hstack([ids[rows], near]), keep, 1)
            likeness[rows] = np.take_along_axis(score, keep, 1)
            open_ = np.hstack([fresh[rows], new])
            fresh[rows] = np.take_along_axis(open_, keep, 1) & np.isfinite(likeness[rows])
            rows = rows[fresh[rows].any(axis=1)]
        return ids, likeness

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nodes of the whole graph most like each query."""
        start = np.full(len(queries), self.entry)
        for level in range(len(self.links) - 1, 0, -1):
            start = self.walk(level, queries, start, 4)[0][:, 0]
        return self.walk(0, queries, start, beam)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs (query, node) with a cosine of at least ``least`` that a ``beam`` finds.

        A query whose beam ends above the limit is asked again with twice the beam.
        """
        n, rows, width, pairs = len(self.vectors), np.arange(len(queries)), beam, []
        while len(rows):
            ids, likeness = self.search(queries[rows], min(width, n))
            full = (likeness[:, -1] >= least) & (width < n)
            r, c = np.nonzero((likeness >= least) & ~full[:, None])
            pairs.append((rows[r], ids[r, c]))
            rows, width = rows[full], width * 2
        query, node = (np.concatenate(side) for side in zip(*pairs, strict=True))
        return query, node

    def to_bytes(self, ids: np.ndarray, copies: np.ndarray) -> bytes:
        """The graph with the id of each node and how many equal vectors it stands for."""
        sink = io.BytesIO()
        np.savez(sink, vectors=self.vectors, entry=self.entry, ids=ids, copies=copies,
                 **{f"level{i}": links for i, links in enumerate(self.links)})
        return sink.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[Graph, np.ndarray, np.ndarray]:
        """A stored graph, the ids of its nodes and their copies."""
        held = np.load(io.BytesIO(data))
        levels = [held[f"level{i}"] for i in range(len(held.files) - 4)]
        return cls(held["vectors"], levels, int(held["entry"])), held["ids"], held["copies"]


def linked_pairs(a: Graph, b: Graph, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (node of ``a``, node of ``b``) found with a cosine of at least ``least``.

    Each graph is asked for the nodes of the other, and a pair counts if either
    side finds it. Some nodes, among them those with partners, are compared with
    all others to audit the rest: until enough of their pairs are found, every
    beam is doubled. For one graph with itself, both directions of a pair are
    returned and no node is paired with itself.
    """
    n, beam = len(b.vectors), 16
    while True:
        query, near = b.within(a.vectors, least, beam)
        if a is b:
            back, node = near, query
        else:
            back, node = a.within(b.vectors, least, beam)[::-1]
        found = np.unique(np.concatenate([query * n + near, back * n + node]))
        left, right = found // n, found % n
        if a is b:
            left, right = left[left != right], right[left != right]
        if beam >= max(len(a.vectors), n):
            return left, right
        audit = np.unique(np.concatenate([
            ids[np.linspace(0, len(ids) - 1, min(AUDITED, len(ids))).astype(int)]
            for ids in (np.arange(len(a.vectors)), np.unique(left))]))
        true = a.vectors[audit] @ b.vectors.T >= least
        if a is b:
            true[np.arange(len(audit)), audit] = False
        if np.isin(left, audit).sum() >= LEAST_RECALL * true.sum():
            return left, right
        beam *= 2


def spanning_links(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As few of the pairs as keep together all that the pairs join."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = root(x), root(y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row with an id.

    Vectors link at a cosine of at least ``least``, checked in double
    precision. ``n_links`` counts the other vectors linked directly;
    components are named by their lowest id, whose row is ``kept``. Vectors
    that are null, zero, or hold null or non-finite components link with
    nothing, nor do vectors of different lengths. Ids are whole numbers, one
    for each row. Equal vectors enter the search once and count as often as they occur.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    usable = F.coalesce(F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                        & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = rows.select("id", F.when(usable, F.col("v")).alias("v"))
    same = F.struct(F.xxhash64("v"), F.xxhash64("v", F.lit(1)), F.size("v"))
    rows = stored(rows.withColumn("same", F.when(F.col("v").isNotNull(), same)), "vectors")
    usable_rows = rows.where("v is not null")
    nodes = stored(usable_rows.groupBy("same").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    shards = max(LEAST_SHARDS, -(-nodes.count() // SHARD_ROWS))
    points = usable_rows.join(nodes.select(F.col("node").alias("id"), "copies"), "id").select(
        F.col("id").alias("node"), "copies", "v", F.size("v").alias("width"),
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    folder = work_root(vectors.sparkSession, "vector-graphs")

    def build(key, group):
        group = group.sort_by("node")
        unit = _matrix(group.column("v"))
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        files, root = filesystem(folder)
        name = f"{uuid.uuid4().hex}.npz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as file:
            file.write(Graph.build(unit).to_bytes(group.column("node").to_numpy(),
                                                  group.column("copies").to_numpy()))
        return pa.table({"width": [key[0].as_py()], "shard": [key[1].as_py()], "file": [name]},
                        pa.schema([("width", pa.int32()), ("shard", pa.int32()), ("file", pa.string())]))

    filesystem(folder)[0].create_dir(filesystem(folder)[1], recursive=True)
    graphs = stored(points.groupBy("width", "shard").applyInArrow(
        build, "width int, shard int, file string"), "vector-shards")

    def compare(batches):
        files, root = filesystem(folder)
        held = {}

        def load(name):
            if name not in held:
                with files.open_input_file(f"{root}/{name}") as file:
                    held[name] = Graph.from_bytes(file.read())
            return held[name]

        for batch in batches:
            for pair in batch.to_pylist():
                names = pair["a"], pair["b"]
                held = {name: graph for name, graph in held.items() if name in names}
                (a, ids_a, copies_a), (b, ids_b, copies_b) = map(load, names)
                left, right = linked_pairs(a, b, least)
                counts = [(ids_a, np.bincount(left, copies_b[right], len(ids_a)))]
                if a is not b:
                    counts.append((ids_b, np.bincount(right, copies_a[left], len(ids_b))))
                for ids, n in counts:
                    some = n > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[some]), pa.array(n[some].astype(np.int64)),
                         pa.nulls(int(some.sum()), pa.int64())], ["node", "n", "other"])
                links = np.array(spanning_links(ids_a[left], ids_b[right]), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(links[:, 0]), pa.array(np.zeros(len(links), np.int64)),
                     pa.array(links[:, 1])], ["node", "n", "other"])

    # Every two shards meet once. Only the names of their graphs travel.
    pairs = graphs.select("width", F.col("shard").alias("s"), F.col("file").alias("a")).join(
        graphs.select("width", F.col("shard").alias("t"), F.col("file").alias("b")), "width").where("s <= t")
    tasks = min(shards * (shards + 1) // 2, MOST_TASKS)
    found = stored(pairs.select("a", "b").repartition(tasks).sortWithinPartitions("a", "b").mapInArrow(
        compare, "node long, n long, other long"), "vector-links")
    groups = connected_components(found.where("other is not null").select(
        F.col("node").alias("a"), F.col("other").alias("b")))
    links = (nodes.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
             .join(groups, "node", "left")
             .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.drop("v").join(links, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors among all embeddings."""
    return near_vectors(table(spark, folder, "embeddings"))
