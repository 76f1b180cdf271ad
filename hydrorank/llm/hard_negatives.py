"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

All rows are indexed by a multiway hyperplane tree. Each split point keeps the range of its
distances to the rows of every leaf beside it. An anchor looks for inner products within a
window, which is a ring of distances around it; leaves whose ranges cannot meet the ring are
left out and all others are compared row by row, so the result equals a full search.

Inner products are turned into distances by one more component that gives all rows the same
length. The tree is grown from a bounded sample; the ranges cover all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.llm.tiles import finite_vectors
from hydrorank.sources.scratch import materialize

#: Rows of the sample (fewer if they hold more than SAMPLE_VALUES components), children of a node, and rows compared at once.
SAMPLE_ROWS, SAMPLE_VALUES, FAN_OUT, BLOCK_ROWS = 8192, 1 << 22, 8, 8192
#: Scores held at a time.
CELLS = 1 << 22
FAR = 1 << 62


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows in double precision, short ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass
class SplitTree:
    """Split points, the leaves below them and the ranges of distances between both."""

    radius: float
    points: np.ndarray  # one split point a row, the levelling component last
    nodes: list[tuple[np.ndarray, list[int]]]  # split points of each node; where each leads to (a node, or leaf k as -1 - k)
    paths: list[np.ndarray]  # all split points of the nodes above each leaf
    low: list[np.ndarray] | None = None
    high: list[np.ndarray] | None = None

    def level(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the component that gives them the common length."""
        return np.column_stack([rows, np.sqrt(np.maximum(self.radius**2 - (rows * rows).sum(1), 0))])

    def distances(self, levelled: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((levelled * levelled).sum(1)[:, None] + self.radius**2 - 2 * levelled @ self.points[points].T, 0))

    def leaves(self, levelled: np.ndarray) -> np.ndarray:
        """The leaf of each row: at every node it follows the nearest split point."""
        leaf, todo = np.zeros(len(levelled), np.int64), [(0, np.arange(len(levelled)))] if self.nodes else []
        while todo:
            node, rows = todo.pop()
            points, ways = self.nodes[node]
            nearest = self.distances(levelled[rows], points).argmin(1)
            for k, way in enumerate(ways):
                below = rows[nearest == k]
                if way < 0:
                    leaf[below] = -1 - way
                elif len(below):
                    todo.append((way, below))
        return leaf

    def score_bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product that each anchor can have with a row of each leaf."""
        flat = np.column_stack([anchors, np.zeros(len(anchors))])
        square = (anchors * anchors).sum(1) + self.radius**2
        apart = self.distances(flat, np.arange(len(self.points))) if len(self.points) else None
        least, most = np.full((len(anchors), len(self.paths)), -np.inf), np.full((len(anchors), len(self.paths)), np.inf)
        slack = 1e-6 * (1 + square)
        for leaf, path in enumerate(self.paths):
            if len(path):
                to = apart[:, path]
                near = np.maximum(to - self.high[leaf], self.low[leaf] - to).max(1).clip(0)
                far = (to + self.high[leaf]).min(1)
                most[:, leaf], least[:, leaf] = (square - near**2) / 2 + slack, (square - far**2) / 2 - slack
        return least, most


def grow_tree(sample: np.ndarray, radius: float, leaf_rows: int) -> SplitTree:
    """A tree whose leaves hold about ``leaf_rows`` rows of the sample at most; equal rows are never parted."""
    tree = SplitTree(radius, np.zeros((0, sample.shape[1] + 1)), [], [])
    levelled, chosen = tree.level(sample), []
    todo = [(np.arange(len(sample)), np.zeros(0, np.int64), None)]
    while todo:
        rows, path, above = todo.pop()
        # Split points that lie apart: each is the row farthest from those before it.
        points, away = [], np.full(len(rows), np.inf)
        while len(rows) > leaf_rows and len(points) < FAN_OUT and away.max() > 0:
            points.append(int(rows[away.argmax()]))
            away = np.minimum(away, ((levelled[rows] - levelled[points[-1]]) ** 2).sum(1))
        if len(points) < 2:
            place = -1 - len(tree.paths)
            tree.paths.append(path)
        else:
            place, own = len(tree.nodes), np.arange(len(chosen), len(chosen) + len(points))
            chosen += points
            tree.points = levelled[chosen]
            tree.nodes.append((own, [0] * len(points)))
            nearest = tree.distances(levelled[rows], own).argmin(1)
            todo += [(rows[nearest == k], np.concatenate([path, own]), (place, k)) for k in range(len(points))]
        if above:
            tree.nodes[above[0]][1][above[1]] = place
    return tree


def measure_ranges(placed: DataFrame, tree: SplitTree) -> np.ndarray:
    """Set the distance ranges of all leaves over all rows; returns the number of rows of each leaf."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, rows = [np.full(len(p), np.inf) for p in tree.paths], [np.zeros(len(p)) for p in tree.paths], np.zeros(len(tree.paths), np.int64)
        for batch in batches:
            leaf, levelled = batch["leaf"].to_numpy(), tree.level(matrix(batch["vector"], tree.points.shape[1] - 1))
            for k in np.unique(leaf).tolist():
                apart = tree.distances(levelled[leaf == k], tree.paths[k])
                rows[k] += len(apart)
                low[k], high[k] = np.minimum(low[k], apart.min(0)), np.maximum(high[k], apart.max(0))
        seen = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"leaf": seen, "rows": rows[seen], "low": pa.array([low[k] for k in seen], pa.list_(pa.float64())), "high": pa.array([high[k] for k in seen], pa.list_(pa.float64()))})

    parts = placed.select("leaf", "vector").mapInArrow(ranges, "leaf long, rows long, low array<double>, high array<double>")
    # The place 0 stands for the leaf itself, which may have no split point above it.
    long = parts.select("leaf", "rows", F.posexplode(F.arrays_zip(F.concat(F.array(F.lit(0.0)), "low").alias("low"), F.concat(F.array(F.lit(0.0)), "high").alias("high"))).alias("place", "range"))
    tree.low, tree.high = [np.full(len(p), np.inf) for p in tree.paths], [np.full(len(p), -np.inf) for p in tree.paths]
    counts = np.zeros(len(tree.paths), np.int64)
    for r in long.groupBy("leaf", "place").agg(F.sum("rows").alias("rows"), F.min("range.low").alias("low"), F.max("range.high").alias("high")).collect():
        if r["place"]:
            tree.low[r["leaf"]][r["place"] - 1], tree.high[r["leaf"]][r["place"] - 1] = r["low"], r["high"]
        else:
            counts[r["leaf"]] = r["rows"]
    return counts


def best_in_windows(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, places and values of the ``k`` largest finite scores of each row, the largest first; ties to smaller places."""
    rows = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(1)
        value = scores[rows, best]
        found = value > -np.inf
        yield rows[found], best[found], value[found]
        scores[rows, best] = -np.inf


class Search:
    """An index over (vec_id, label, vector) for the best rows within windows of inner products."""

    def __init__(self, vectors: DataFrame):
        extent = vectors.agg(F.max(F.size("vector")).alias("width"), F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("square"), F.count("*").alias("rows")).first()
        self.width, self.rows = extent["width"] or 1, extent["rows"]
        size = min(SAMPLE_ROWS, max(1, SAMPLE_VALUES // self.width))
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).toArrow()
        self.sample = (sample["vec_id"].to_numpy(), sample["label"].to_numpy(), matrix(sample["vector"], self.width))
        tree = grow_tree(self.sample[2], (extent["square"] or 0.0) ** 0.5, max(32, BLOCK_ROWS * len(self.sample[0]) // max(1, self.rows)))
        width = self.width

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("leaf", pa.array(tree.leaves(tree.level(matrix(batch["vector"], width)))))

        kind = vectors.schema["label"].dataType.simpleString()
        self.schema = f"vec_id long, label {kind}, vector array<long>"
        self.placed = materialize(vectors.mapInArrow(place, f"{self.schema}, leaf long"), "leaves")
        self.blocks = np.maximum(1, -(-measure_ranges(self.placed, tree) // BLOCK_ROWS))
        self.tree = tree

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """(anchor_id, window, rank, vec_id, score): the ``k`` best rows in each window of each anchor.

        ``anchors`` has vec_id, label, vector and windows, an array of structs (window, low, high) with inclusive
        bounds. Only rows of the anchor's label, or of any other, are looked at; never one of its own id.
        """
        context = anchors.sparkSession.sparkContext
        tree, blocks, width, sample = self.tree, self.blocks, self.width, context.broadcast(self.sample)
        windows = "windows array<struct<window: long, low: long, high: long>>"

        def masked(scores, ids, labels, own_ids, own_labels, at, low, high):
            """Scores of the rows that windows may return; ``at`` is the anchor of each window."""
            wanted = ((labels == own_labels[at][:, None]) == same_label) & (ids != own_ids[at][:, None])
            scores = scores[at]
            scores[~(wanted & (scores >= low[:, None]) & (scores <= high[:, None]))] = -np.inf
            return scores

        def unpack(batch: pa.RecordBatch):
            count = batch["windows"].value_lengths().to_numpy(zero_copy_only=False)
            window, low, high = (x.to_numpy(zero_copy_only=False) for x in batch["windows"].flatten().flatten())
            return np.repeat(np.arange(len(count)), count), window, low, high

        def slices(batch: pa.RecordBatch, against: int) -> Iterator[pa.RecordBatch]:
            most = max([1, *batch["windows"].value_lengths().to_pylist()])
            step = max(1, CELLS // (against * most + 1))
            return (batch.slice(start, step) for start in range(0, batch.num_rows, step))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Send each anchor to the blocks of the leaves that may hold its best rows."""
            ids, labels, rows = sample.value
            for whole in batches:
                for batch in slices(whole, len(ids)):
                    at, _, low, high = unpack(batch)
                    own = matrix(batch["vector"], width)
                    # The sampled rows already give a score that the best k reach.
                    known = np.full(len(at), -np.inf)
                    for n, (found, _, value) in enumerate(best_in_windows(masked(own @ rows.T, ids, labels, batch["vec_id"].to_numpy(), batch["label"].to_numpy(), at, low, high), k), 1):
                        if n == k:
                            known[found] = value
                    least, most = tree.score_bounds(own)
                    open_ = (most[at] >= np.maximum(low, known)[:, None]) & (least[at] <= high[:, None])
                    anchor, leaf = np.unique(np.stack([at[np.nonzero(open_)[0]], np.nonzero(open_)[1]]), axis=1)
                    copies = blocks[leaf]
                    block = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    anchor, leaf = np.repeat(anchor, copies), np.repeat(leaf, copies)
                    for start in range(0, len(anchor), BLOCK_ROWS):
                        part = slice(start, start + BLOCK_ROWS)
                        sent = batch.select(["vec_id", "label", "vector", "windows"]).take(pa.array(anchor[part]))
                        yield sent.append_column("leaf", pa.array(leaf[part])).append_column("block", pa.array(block[part]))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Compare the rows of each block, which come first, with the anchors sent to it."""
            key, held, block = None, [], None
            for whole in batches:
                keys = np.stack([whole["leaf"].to_numpy(), whole["block"].to_numpy(), whole["windows"].is_valid().to_numpy(zero_copy_only=False)])
                edges = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0), [True]])) if whole.num_rows else []
                for start, end in zip(edges[:-1], edges[1:]):
                    part, now = whole.slice(start, end - start), tuple(keys[:2, start])
                    if now != key:
                        key, held, block = now, [], None
                    if not keys[2, start]:
                        held.append(part)
                        continue
                    if block is None:
                        if not held:
                            continue
                        rows = pa.Table.from_batches(held).sort_by("vec_id")
                        block, held = (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"], width)), []
                    ids, labels, vectors = block
                    for asked in slices(part, len(ids)):
                        at, window, low, high = unpack(asked)
                        own_ids = asked["vec_id"].to_numpy()
                        scores = masked(matrix(asked["vector"], width) @ vectors.T, ids, labels, own_ids, asked["label"].to_numpy(), at, low, high)
                        for found, place, value in best_in_windows(scores, k):
                            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (own_ids[at[found]], window[found], ids[place], value.astype(np.int64))],
                                                             names=["anchor_id", "window", "vec_id", "score"])

        own_block = F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(blocks.tolist()), (F.col("leaf") + 1).cast("int")))
        rows = self.placed.withColumn("block", own_block).withColumn("windows", F.lit(None).cast(windows.split(" ", 1)[1]))
        sent = anchors.select("vec_id", "label", "vector", "windows").mapInArrow(route, f"{self.schema}, {windows}, leaf long, block long")
        met = rows.unionByName(sent).repartition("leaf", "block").sortWithinPartitions("leaf", "block", F.col("windows").isNotNull())
        found = met.mapInArrow(compare, "anchor_id long, window long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(table: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors of a table (vec_id, label, embedding).

    Components are taken as floor(``scale`` * x). An anchor's positives are the other rows of
    its label with the largest inner products; for each, the negatives are the best rows of other labels whose inner product lies between
    ``low`` and ``high`` hundredths of the positive's. Ties go to smaller ids. Rows with a
    null id or label or a vector that is null, empty or not finite take no part; short vectors count as filled
    up with zeros. Of a repeated id only the smallest row is an anchor, all are candidates. No partners, no rows.
    """
    integers = F.transform("vector", lambda x: F.floor(scale * x).cast("long"))
    rows = finite_vectors(table.where("label is not null").select(F.struct("vec_id", "label", is_anchor.alias("is_anchor")).alias("own"), "vec_id", "embedding"), "own")
    rows = rows.select("vec_id.*", integers.alias("vector")).where("vec_id is not null")
    search = Search(rows.drop("is_anchor"))
    anchors = materialize(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "anchors")
    window = lambda window, low, high: F.struct(window.cast("long").alias("window"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    nearest = materialize(search.best(anchors.withColumn("windows", F.array(window(F.lit(0), F.lit(-FAR), F.lit(FAR)))), positives, True), "positives")
    score = F.col("score")
    asked = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window(F.col("vec_id"), F.ceil(low * score / 100), F.floor(high * score / 100))).alias("windows"))
    found = search.best(anchors.join(asked, "vec_id"), negatives, False)
    known = nearest.select("anchor_id", F.col("vec_id").alias("window"), F.col("score").alias("positive_score")).distinct()
    return found.join(known, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
