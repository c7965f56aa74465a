"""Near-duplicates by SimHash fingerprints and a Gray-order hierarchical index.

Two fingerprints within ``distance`` bits share at least one of ``distance + 1``
blocks of bits, so for each block the fingerprints are dealt out by its value.
Where too many meet, the same holds for their other bits, and they are dealt out
again by a block of those.  Each group is sorted by Gray rank, which brings
together codes that differ in few bits.  Runs of neighbours form the nodes of a
tree that keep the bits all their codes share; bits an upper node holds are left
out below it.  A search adds up the differences on its way down and drops a
whole node as soon as they exceed the distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import LOWER, free_name, stored, without_ids
from .components import connected

SHINGLE = 3  # words
DISTANCE = 2  # bits
FAN = 8  # children of a tree node
VISITS = 1 << 21  # pairs of codes one step of a search may have to look at
ROWS = 1 << 20  # fingerprints indexed at once
GROUP = 1 << 16  # fingerprints with a common block that are searched together; more are dealt out again


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is 1 if over half of its shingles' hashes have it.

    A text of fewer words is one shingle; without a word the fingerprint is 0.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle)])) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype=np.uint64)
    ones = sum(np.unpackbits(hashes[i : i + 4096].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 4096))
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of every text as a (signed) long."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in texts.to_pylist()], dtype=np.uint64).view(np.int64))

    return F.arrow_udf(run, T.LongType()).asNondeterministic()(text.cast("binary"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the order in which neighbours differ in one bit."""
    for step in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(step))
    return codes


def search(codes: np.ndarray, group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the same group whose codes differ in at most ``distance`` bits, in parts.

    ``codes`` are in Gray order within each group, and ``group`` never falls.
    """
    levels = [(np.arange(len(codes) + 1), codes, ~np.zeros_like(codes))]
    owner = group
    while True:  # from the codes up to one node per group
        run_start = np.flatnonzero(np.diff(owner, prepend=-1))
        place = np.arange(len(owner)) - np.repeat(run_start, np.diff(np.append(run_start, len(owner))))
        first = np.flatnonzero(place % FAN == 0)
        _, bits, shared = levels[-1]
        ones = np.bitwise_and.reduceat(bits, first)
        differs = np.bitwise_or.reduceat(bits, first) ^ ones
        levels.append((np.append(first, len(owner)), ones, np.bitwise_and.reduceat(shared, first) & ~differs))
        owner = owner[first]
        if len(owner) == len(run_start):
            break
    size = np.bincount(group)[group]
    cuts = np.flatnonzero(np.diff(np.cumsum(size) // VISITS)) + 1
    for query in np.split(np.arange(len(codes)), cuts):
        node = np.searchsorted(owner, group[query])
        _, ones, shared = levels[-1]
        apart = np.bitwise_count((codes[query] ^ ones[node]) & shared[node])
        for (first, _, above), (below, ones, shared) in zip(levels[:0:-1], levels[-2::-1]):
            keep = apart <= distance
            query, node, apart = query[keep], node[keep], apart[keep]
            count = first[node + 1] - first[node]
            child = np.repeat(first[node], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            query, apart, node = np.repeat(query, count), np.repeat(apart, count), np.repeat(node, count)
            new = shared[child] & ~above[node]
            apart = apart + np.bitwise_count((codes[query] ^ ones[child]) & new)
            node = child
        keep = (apart <= distance) & (node > query)
        yield query[keep], node[keep]


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while (parent[found] != found).any():
        found = parent[found]
    return found


def link_groups(codes: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all codes of the same group (numbers from 0) within ``distance`` of each other.

    One link for each code but the first of a connected set, not one per pair.
    """
    order = np.lexsort((gray_rank(codes), group))
    order = order[np.bincount(group)[group[order]] > 1]
    codes, group = codes[order], np.unique(group[order], return_inverse=True)[1]
    parent = np.arange(len(codes))
    if len(codes):
        for a, b in search(codes, group, distance):
            while len(a):
                ra, rb = _roots(parent, a), _roots(parent, b)
                apart = ra != rb
                a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
                parent[np.maximum(ra, rb)] = np.minimum(ra, rb)
    root = _roots(parent, np.arange(len(codes)))
    linked = root != np.arange(len(codes))
    return codes[linked], codes[root[linked]]


def block_masks(mask: int, blocks: int) -> list[int]:
    """``mask`` with each of ``blocks`` near-equal parts of the bits it lacks."""
    free = [k for k in range(64) if not mask >> k & 1]
    return [mask | sum(1 << k for k in part.tolist()) for part in np.array_split(np.array(free, dtype=np.int64), blocks)]


def _dealt(codes: DataFrame, masks: Sequence[int], blocks: int) -> DataFrame:
    """Each row of ``codes`` (mask, code) once for every part of the bits that its mask lacks, with the bits now shared."""
    long = lambda m: F.lit(m - (1 << 64) if m >> 63 == 1 else m).cast("long")
    finer = F.create_map(*[x for m in masks for x in (long(m), F.array(*map(long, block_masks(m, blocks))))])
    return codes.select(F.explode(finer[F.col("mask")]).alias("mask"), "code").withColumn("shared", F.col("code").bitwiseAND(F.col("mask")))


def _search_groups(dealt: DataFrame, distance: int) -> DataFrame:
    """Links within the groups of ``dealt`` that have mask and shared bits in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(held: np.ndarray, new: np.ndarray) -> pa.RecordBatch:
            links = link_groups(held[1].view(np.uint64), np.cumsum(new) - new[:1].sum(), distance)
            return pa.record_batch([pa.array(x.view(np.int64)) for x in links], ["a", "b"])

        held = np.zeros((3, 0), dtype=np.int64)
        for batch in batches:
            held = np.hstack([held, [c.to_numpy(zero_copy_only=False) for c in batch.columns]])
            if held.shape[1] >= ROWS:  # the last group may go on in the next batch
                new = _starts(held)
                end = np.flatnonzero(new)[-1]
                if end:
                    yield linked(held[:, :end].copy(), new[:end])
                    held = held[:, end:]
        yield linked(held.copy(), _starts(held))

    return dealt.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInArrow(run, "a long, b long")


def _starts(held: np.ndarray) -> np.ndarray:
    """True where a row (mask, code, shared) begins a new group."""
    new = np.ones(held.shape[1], dtype=bool)
    new[1:] = (held[0, 1:] != held[0, :-1]) | (held[2, 1:] != held[2, :-1])
    return new


def near_links(codes: DataFrame, distance: int = DISTANCE, group: int = GROUP) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (one long column) that connect all within ``distance`` bits.

    At most ``group`` fingerprints are searched together, unless they differ in so few bits
    that there cannot be many.
    """
    open_codes = codes.select(F.lit(0).cast("long").alias("mask"), F.col(codes.columns[0]).alias("code"))
    masks, found = [0], None
    while True:
        dealt = stored(_dealt(open_codes, masks, distance + 1), "fingerprint-blocks")
        large = dealt.groupBy(F.col("mask").alias("m"), F.col("shared").alias("s")).count().where((F.col("count") > group) & (F.bit_count(F.bitwise_not("m")) > distance + 1))
        large = stored(large.drop("count"), "large-blocks")
        masks = [r["m"] % (1 << 64) for r in large.select("m").distinct().collect()]
        done = not masks
        same = (F.col("mask") == F.col("m")) & (F.col("shared") == F.col("s"))
        links = _search_groups(dealt if done else dealt.join(large, same, "left_anti"), distance)
        found = links if found is None else found.unionByName(links)
        if done:
            return found
        open_codes = dealt.join(large, same, "left_semi").select("mask", "code")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (a long) and component_id of every row of ``docs``.

    Documents are connected if a chain of fingerprints at most ``distance``
    bits apart leads from one to the other; component_id is the smallest doc_id
    so reached.  Null and empty texts have fingerprint 0 and are linked like
    any other.  Repeated rows stay; a component without any doc_id has none.
    """
    signed = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    codes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    stars = connected(near_links(codes.select("fingerprint"), distance))
    rooted = codes.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return signed.join(rooted.join(first, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of each component, with its own columns: the one with the smallest doc_id.

    Every row is decided by itself, also where doc_ids are missing or shared: rows
    without one come last, and of equal ones any may stay.
    """
    row = free_name(docs, "row_id")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    found = near_duplicates(rows.select(rank.alias("doc_id"), "text"), shingle, distance)
    gone = stored(found.where("doc_id.row != component_id.row").select("doc_id.row"), "near-duplicates")
    return without_ids(rows, gone, row).drop(row)
