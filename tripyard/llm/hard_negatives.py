"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

The vectors are cut into pieces along their first coordinates, and each piece is packed
into an R-tree by sorting and tiling.  From a node's smallest and largest coordinates
follows an interval that holds the inner products of a query with all vectors below it.
A search opens the most promising node first.  It drops nodes whose interval lies outside
the wanted scores, or strictly below the last of the best scores found so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import top_n
from .common import prepare, stored

SCALE = 256  # parts of 1 to which a component is rounded down, so that scores are exact
LARGEST = 1 << 24  # components are held within this many parts on either side of 0
LEAF = 256  # vectors of a leaf
FAN = 8  # children of a node
TREE = 1 << 15  # vectors of a tree
QUERIES = 1 << 14  # queries that a task holds at once
NONE, ALL = -(1 << 62), 1 << 62  # scores below and above all others


def usable(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and whole-number vector of the rows that have all three, every component being a finite number."""
    number = F.transform("embedding", lambda x: x.cast("double"))
    odd = F.exists("number", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("number", lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x * scale, F.lit(2.0**40)), F.lit(-(2.0**40)))), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.select("vec_id", "label", number.alias("number")).where("vec_id is not null and label is not null and number is not null").where(~odd)
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows of equal length, filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, dtype=np.int64)
    width = max(width, sizes.max(initial=0))
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def packed_order(labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Order in which neighbours have the same label and lie close together: tiles cut coordinate by coordinate."""
    tile = np.unique(labels, return_inverse=True)[1]
    order = np.argsort(tile, kind="stable")
    for k in range(vectors.shape[1]):
        size = np.bincount(tile)
        if size.max(initial=0) <= leaf:
            break
        order = np.lexsort((vectors[:, k], tile))
        start = np.cumsum(size) - size
        slices = np.ceil((size / leaf) ** (1 / (vectors.shape[1] - k))).astype(np.int64)
        rank = np.arange(len(tile)) - start[tile[order]]
        cut = rank * slices[tile[order]] // size[tile[order]]
        tile[order] = np.unique(tile[order] * (slices.max() + 1) + cut, return_inverse=True)[1]
        order = np.argsort(tile, kind="stable")
    return order


@dataclass
class Tree:
    """Packed vectors with the boxes of their nodes: leaves first, the root last."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    low_label: np.ndarray
    high_label: np.ndarray
    children: list[range | None]


def packed_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> Tree:
    """A tree over vectors that are in packed order already."""
    start = np.arange(0, len(ids), leaf)
    levels = [[f.reduceat(x, start, axis=0) for f, x in ((np.minimum, vectors), (np.maximum, vectors), (np.minimum, labels), (np.maximum, labels))]]
    children: list[range | None] = [None] * len(start)
    below = 0
    while len(levels[-1][0]) > 1:
        count = len(levels[-1][0])
        start = np.arange(0, count, FAN)
        children += [range(below + s, below + min(s + FAN, count)) for s in start.tolist()]
        levels.append([f.reduceat(x, start, axis=0) for f, x in zip((np.minimum, np.maximum) * 2, levels[-1])])
        below += count
    return Tree(ids, labels, vectors, *[np.concatenate(parts) for parts in zip(*levels)], children)


def search(tree: Tree, query: np.ndarray, label: int, skip: int, same: bool, highest: np.ndarray, lowest: np.ndarray, low: int, high: int, best: list[tuple[int, int]], count: int, leaf: int = LEAF) -> list[tuple[int, int]]:
    """The ``count`` best of ``best`` and the tree's vectors, as pairs of score (negated) and id.

    Only scores from ``low`` to ``high`` count, and vectors with the same or another label.
    ``highest`` and ``lowest`` bound the scores below each node.
    """
    fits = (tree.low_label <= label) & (label <= tree.high_label) if same else (tree.low_label != label) | (tree.high_label != label)
    fits = (fits & (highest >= low) & (lowest <= high)).tolist()
    queue = [(-int(highest[-1]), len(highest) - 1)] if fits[-1] else []
    least = max(low, -best[-1][0]) if len(best) == count else low
    while queue:
        top, node = heapq.heappop(queue)
        if -top < least:
            break
        if tree.children[node] is not None:
            for child in tree.children[node]:
                if fits[child] and highest[child] >= least:
                    heapq.heappush(queue, (-int(highest[child]), child))
            continue
        rows = slice(node * leaf, (node + 1) * leaf)
        scores = tree.vectors[rows] @ query
        good = np.flatnonzero((scores >= least) & (scores <= high) & ((tree.labels[rows] == label) == same) & (tree.ids[rows] != skip))
        if len(good):
            if len(good) > count:  # ties with the last of the best stay
                good = good[scores[good] >= np.partition(scores[good], -count)[-count]]
            best = heapq.nsmallest(count, best + list(zip((-scores[good].astype(np.int64)).tolist(), tree.ids[rows][good].tolist())))
            least = max(low, -best[-1][0]) if len(best) == count else low
    return best


def pack(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, label, vector) written in packed order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _gathered(batches):
            yield from rows.take(packed_order(rows.column("label").to_numpy(), _matrix(rows.column("vector")))).to_batches()

    near = vectors.repartitionByRange(*[F.try_element_at("vector", F.lit(k)) for k in (1, 2)], "vec_id")
    return stored(near.mapInArrow(run, vectors.schema), "packed-vectors")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they fill a tree."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TREE:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def nearest(packed: DataFrame, queries: DataFrame, count: int, same: bool) -> DataFrame:
    """query, rank (from 1), vec_id and score of the ``count`` best vectors for every row of ``queries``.

    ``queries`` has query (a different number in each row), vec_id (not found itself), label,
    vector, low and high, the scores that count.  Higher scores come first, of equal ones the
    smaller vec_id.  Queries go to the tasks in blocks of about ``QUERIES``.
    """
    blocks = -(-queries.count() // QUERIES)
    found = None
    for block in range(max(1, blocks)):
        part = queries.where(F.pmod(F.xxhash64("query"), F.lit(max(1, blocks))) == block).toArrow()
        best = _searched(packed, queries.sparkSession.sparkContext.broadcast(part), count, same)
        best = stored(top_n(best, ["query"], [F.col("score").desc(), F.col("vec_id")], count, "rank"), "nearest-vectors")
        found = best if found is None else found.unionByName(best)
    return found.select("query", "rank", "vec_id", "score")


def _searched(packed: DataFrame, queries, count: int, same: bool) -> DataFrame:
    """The best of what each task reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = queries.value
        best: list[list[tuple[int, int]]] = [[] for _ in range(wanted.num_rows)]
        labels, skips, lows, highs = (wanted.column(k).to_pylist() for k in ("label", "vec_id", "low", "high"))
        for rows in _gathered(batches) if best else ():
            vectors = _matrix(rows.column("vector"))
            points = _matrix(wanted.column("vector"), vectors.shape[1])
            vectors = np.pad(vectors, ((0, 0), (0, points.shape[1] - vectors.shape[1])))
            # Whole numbers below 2**53 are exact as doubles, which are multiplied faster.
            if int(np.abs(vectors).max(initial=0)) * int(np.abs(points).max(initial=0)) * points.shape[1] < 1 << 53:
                vectors, points = vectors.astype(np.float64), points.astype(np.float64)
            tree = packed_tree(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), vectors)
            for start in range(0, len(points), 512):
                some = points[start : start + 512]
                up, down = np.maximum(some, 0), np.minimum(some, 0)
                highest, lowest = up @ tree.high.T + down @ tree.low.T, up @ tree.low.T + down @ tree.high.T
                for k, q in enumerate(range(start, start + len(some))):
                    best[q] = search(tree, points[q], labels[q], skips[q], same, highest[k], lowest[k], lows[q], highs[q], best[q], count)
        query = np.repeat(wanted.column("query").to_numpy(), [len(b) for b in best])
        flat = np.array([x for b in best for x in b], dtype=np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(query), pa.array(flat[:, 1]), pa.array(-flat[:, 0])], ["query", "vec_id", "score"])

    return packed.select("vec_id", "label", "vector").mapInArrow(run, "query long, vec_id long, score long")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores for every row of ``vectors`` where ``anchor`` holds.

    ``vectors`` has vec_id, label and embedding.  A score is the inner product of two vectors
    whose components are rounded down to parts of 1/``scale``, counted in those parts.  An
    anchor's positives are its best ``positives`` other rows of the same label.  For each, the
    best ``negatives`` rows of another label follow that score at least ``percent`` of the
    positive's score and no more than it.  Rows without an id, a label or a whole vector take
    no part; shorter vectors are filled up with zeros.  Repeated rows count each time.
    """
    prepare(vectors.sparkSession)
    packed = pack(usable(vectors, scale))
    numbered = F.monotonically_increasing_id().alias("query")
    anchors = stored(packed.where(anchor).select(numbered, "*", F.lit(NONE).alias("low"), F.lit(ALL).alias("high")), "anchors")
    best = nearest(packed, anchors, positives, same=True).toDF("anchor", "place", "positive_id", "positive_score")
    pairs = best.join(anchors.select(F.col("query").alias("anchor"), "vec_id", "label", "vector"), "anchor")
    least = F.expr(f"(positive_score * {percent} + 99) div 100")
    pairs = stored(pairs.select(numbered, "vec_id", "label", "vector", least.alias("low"), F.col("positive_score").alias("high"), "positive_id"), "positives")
    found = nearest(packed, pairs, negatives, same=False).toDF("query", "rank", "negative_id", "negative_score")
    out = found.join(pairs.select("query", F.col("vec_id").alias("anchor_id"), "positive_id", F.col("high").alias("positive_score")), "query")
    return out.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
