"""Documents that share most of their word shingles, found through combinations of tokens.

The shingles of every text are put in one global order, rare ones first, so that two
similar sets must already meet in the first part of that order, the prefix.  A rare
shingle of the prefix is an index key by itself.  Where texts consist of frequent
shingles, the prefix is extended until similar sets share several of them there, and
pairs of frequent shingles become the keys.

In each group with a common key, all documents are compared with one of them, the
pivot.  Those connected by then need no further comparison with each other; only pairs
that are still apart are compared one by one.  So a large group of copies costs as many
comparisons as it has members, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.relational import bounded_broadcast
from .common import LOWER, mixed, stored
from .components import connected

SHINGLE = 5  # words
PERCENT = 80  # of the union that two sets must have in common
SLOTS = 1 << 20  # counters that estimate how many documents have a shingle
CHUNK = 1 << 12  # counters summed together
FREQUENT = 50  # documents that make a shingle frequent, besides what a counter holds by chance
SPARE = 16  # a set of this size or more extends its prefix by one token for each so many
PARITY_BITS = 512  # summary of a set from which follows how many tokens two sets differ in at least

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a text of fewer words is one shingle."""
    words = (text or b"").translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(shingle, len(words))
    out = np.full(len(words) - size + 1 if size else 0, size, dtype=np.uint64)
    for k in range(size):
        out = mixed(out * _SPREAD + hashes[k : k + len(out)])
    return np.unique(out)


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(44)).astype(np.int64)


def frequency_levels(docs: DataFrame, shingle: int = SHINGLE) -> tuple[np.ndarray, int]:
    """How frequent the shingles of each of ``SLOTS`` hash ranges are, in steps of a tenth of a doubling, and the least frequent level.

    The counters take the same room whatever the size of ``docs``.  They only set the
    order in which shingles are looked at, so that sharing one never costs a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _slot(shingle_set(text.as_py(), shingle)), 1)
        if counts.any():
            parts = counts.reshape(-1, CHUNK)
            yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array([p.astype(np.uint32).tobytes() for p in parts])], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(part, dtype=np.uint32).astype(np.int64)
        yield pa.record_batch([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["chunk", "counts"])

    partial = docs.select(F.col("text").cast("binary")).mapInArrow(count, "chunk int, counts binary")
    counts = np.zeros((SLOTS // CHUNK, CHUNK))
    for row in partial.repartition("chunk").mapInArrow(add, "chunk int, counts binary").toLocalIterator():
        counts[row["chunk"]] = np.frombuffer(row["counts"], dtype=np.int64)
    level = lambda n: np.round(10 * np.log2(1 + n)).astype(np.uint16)
    usual = counts.mean()
    return level(counts.reshape(-1)), int(level(usual + 6 * np.sqrt(usual) + FREQUENT))


def index_keys(tokens: np.ndarray, levels: np.ndarray, frequent: int, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set, one of which it shares with every similar set, and the largest overlap each allows.

    Two sets of ``percent`` in common share the first ``k`` of their common tokens within
    the first ``size - ceil(size * percent / 100) + k`` of either.  If the first of these is
    rare, it is the key.  Otherwise all are frequent.  Tokens are dealt into ``k - 1`` parts
    by their hash, so that two of the common ones fall into the same part; pairs within a
    part are the keys.  ``k`` follows the power of two below the smaller set's size, so a
    set has pairs for each that a partner may have.  Small sets have single keys only.
    """
    size = len(tokens)
    level = levels[_slot(tokens)]
    order = np.lexsort((tokens, level))
    tokens, often = tokens[order], level[order] >= frequent
    least = -(-size * percent // 100)
    powers = range(least.bit_length(), size.bit_length() + 1) if size else range(0)
    small = any((1 << power - 1) < SPARE for power in powers)
    single = np.flatnonzero(~often[: size - least + 1] | small)
    keys, rooms = [tokens[single]], [size - single]
    for power in powers:
        parts = (1 << power - 1) // SPARE
        place = np.flatnonzero(often[: size - least + parts + 1]) if parts else single[:0]
        part = tokens[place] % np.uint64(max(parts, 1))
        order = np.argsort(part, kind="stable")
        place, part = place[order], part[order]
        for apart in range(1, len(place)):
            first = np.flatnonzero(part[apart:] == part[:-apart])
            if not len(first):
                break
            one, two = place[first], place[first + apart]
            keys.append(mixed(mixed(tokens[one] + np.uint64(power)) + tokens[two]))
            rooms.append(np.minimum(size, size - one + parts - 1))
    return np.concatenate(keys), np.concatenate(rooms)


def _lists(parts: list[np.ndarray], kind: type) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate([np.zeros(0, kind), *[p.view(kind) if p.dtype.itemsize == np.dtype(kind).itemsize else p.astype(kind) for p in parts]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _node(tokens: np.ndarray) -> int | None:
    """What stands for a set: equal sets have the same; None for an empty one."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None


def parity(tokens: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` hash ranges whether the set has an odd number of tokens there, as 64-bit numbers.

    Two sets differ in at least as many tokens as their parities in bits.
    """
    return np.packbits(np.bincount((tokens >> np.uint64(55)).astype(np.int64), minlength=PARITY_BITS) & 1).view(np.int64)


def _signed(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, size of the shingle set, its node and parity, and its keys with their room."""
    levels, frequent = frequency_levels(docs, shingle)
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def run(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t, shingle) for t in texts.to_pylist()]
        found = [index_keys(s, shared.value, frequent, percent) for s in sets]
        columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array([_node(s) for s in sets], pa.int64())]
        columns += [_lists([parity(s) for s in sets], np.int64), _lists([k for k, _ in found], np.int64), _lists([r for _, r in found], np.int32)]
        return pa.StructArray.from_arrays(columns, ["size", "node", "parity", "keys", "rooms"])

    kind = "struct<size: long, node: long, parity: array<long>, keys: array<long>, rooms: array<int>>"
    return docs.select("doc_id", F.arrow_udf(run, kind).asNondeterministic()(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")


def _sets(docs: DataFrame, signed: DataFrame, pairs: DataFrame, shingle: int) -> DataFrame:
    """node and tokens for every node in ``pairs``, taken from one document each."""

    def run(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t, shingle) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([_node(s) for s in sets], pa.int64()), _lists(sets, np.int64)], ["node", "tokens"])

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = signed.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("wanted"))
    ids = bounded_broadcast(stored(wanted.select("wanted").distinct(), "documents-to-compare"))
    # A doc_id may belong to several texts; those that no pair asks for are never joined.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ids, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    return stored(texts.select(F.arrow_udf(run, "struct<node: long, tokens: array<long>>").asNondeterministic()("text").alias("s")).select("s.*"), "shingle-sets")


def _similar(size: Column, other: Column, common: Column, percent: int) -> Column:
    return (100 + percent) * common >= percent * (size + other)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar; a pair may come twice."""
    one, two = (sets.select(F.col("node").alias(x), F.col("tokens").alias(f"tokens_{x}")) for x in "ab")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return pairs.join(one, "a").join(two, "b").where(_similar(F.size("tokens_a"), F.size("tokens_b"), common, percent)).select("a", "b")


def _still_apart(members: DataFrame, signed: DataFrame, stars: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes (a < b) with a common key that may be similar and are not connected."""
    rooted = members.join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
    counts = rooted.groupBy("key", "root").count()
    main = counts.groupBy("key").agg(F.max_by("root", "count").alias("main"), F.count("*").alias("roots")).where("roots > 1").drop("roots")
    words = [f"parity{k}" for k in range(PARITY_BITS // 64)]
    parities = signed.where("node is not null").groupBy("node").agg(F.first("parity").alias("parity"))
    parities = parities.select("node", *[F.col("parity")[k].alias(w) for k, w in enumerate(words)])
    rest = rooted.join(main, "key").select("key", "node", "size", "room", "root", "main").join(parities, "node")
    rest = stored(rest, "groups-apart")
    x, y = rest.where("root != main").alias("x"), rest.alias("y")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & ((F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
    close = _similar(F.col("x.size"), F.col("y.size"), F.least("x.room", "y.room"), percent)
    differ = sum(F.bit_count(F.col(f"x.{w}").bitwiseXOR(F.col(f"y.{w}"))) for w in words)
    common = F.floor((F.col("x.size") + F.col("y.size") - differ) / 2)
    close &= _similar(F.col("x.size"), F.col("y.size"), common, percent)
    return x.join(y, apart & close).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Documents are connected if a chain of sets, each with at least ``percent`` of the
    union in common with the next, leads from one to the other; component_id is the
    smallest doc_id so reached.  Null and blank texts have no shingle and stay alone.
    Repeated rows stay; a component without any doc_id has none.  Shingles and sets are
    told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(_signed(docs, shingle, percent), "shingle-keys")
    entries = signed.select("node", "size", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("rooms").alias("room"))))
    entries = entries.toDF("node", "size", "key", "room")
    # Most keys occur once; only the others are moved again.
    repeated = stored(entries.groupBy("key").count().where("count > 1").select("key"), "repeated-keys")
    members = stored(entries.join(bounded_broadcast(repeated), "key").distinct(), "shared-keys")
    pivots = members.groupBy("key").agg(F.max(F.struct("room", "node", "size")).alias("pivot"))
    close = _similar(F.col("size"), F.col("pivot.size"), F.least("room", "pivot.room"), percent)
    tried = members.join(pivots, "key").where(F.col("node") != F.col("pivot.node")).where(close)
    tried = stored(tried.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct(), "pivot-pairs")
    links = stored(_linked(tried, _sets(docs, signed, tried, shingle), percent), "pivot-links")
    rest = stored(_still_apart(members, signed, connected(links), percent).join(tried, ["a", "b"], "left_anti"), "pairs-apart")
    stars = connected(links.unionByName(_linked(rest, _sets(docs, signed, rest, shingle), percent)))
    rooted = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least")).join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("least").alias("component"))
    found = signed.select("doc_id", "size", "node").join(rooted.join(first, "root").select("node", "component"), "node", "left")
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
