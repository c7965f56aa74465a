"""Benchmark decontamination with suffix arrays over the training text.

Every batch of documents is a shard with a suffix array of its own: the word
positions where a match can start, ordered by the words that follow.  Each test
suffix is looked up by binary search in every shard, which gives all places
that repeat at least a window of the test item word for word; neighbouring
places grow into the longest match.  The documents never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import LOWER, free_name, stored

WINDOW = 10  # words
# Test text shipped to the tasks at once.  More of it is searched in further passes.
BLOCK_BYTES = 32 * 1024 * 1024

MATCH = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("start", T.LongType()), T.StructField("words", T.LongType())])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])

# Letters in lower case, digits and all bytes above ASCII form words; everything else parts them.
_WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).translate(LOWER)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters and digits and of non-ASCII characters."""
    return (text or b"").translate(_WORDS).split()


class Tests(NamedTuple):
    """Test suffixes, one group per window length."""

    vocabulary: dict[bytes, int]
    items: list[str]
    #: length -> (distinct windows as keys, where each one's items start, the items of all windows)
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """``length`` words from each start as one byte string that sorts like the words' numbers."""
    table = np.empty((len(starts), length), dtype=">u4")
    for k in range(length):
        table[:, k] = words[starts + k]
    return table.view(f"S{4 * length}").ravel()


def index_tests(items: Sequence[tuple[str, bytes | None]], window: int = WINDOW) -> Tests:
    """The windows of every test item; an item shorter than ``window`` words is one window."""
    vocabulary: dict[bytes, int] = {}
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for name, text in items:
        words = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)], dtype=np.uint32)
        if size := min(window, len(words)):
            found.setdefault(size, []).append((_keys(words, np.arange(len(words) - size + 1), size), number[name]))
    windows = {}
    for size, groups in found.items():
        pairs = np.unique(np.rec.fromarrays([np.concatenate([k for k, _ in groups]), np.repeat([i for _, i in groups], [len(k) for k, _ in groups])], names="key,item"))
        keys, first = np.unique(pairs["key"], return_index=True)
        windows[size] = keys, np.append(first, len(pairs)), pairs["item"].astype(np.int64)
    return Tests(vocabulary, names, windows)


def search_shard(texts: Sequence[bytes | None], tests: Tests) -> tuple[np.ndarray, list[list[tuple[str, int, int]]]]:
    """Words per document, and its matches as (test item, first word, number of words)."""
    numbers = [np.array([tests.vocabulary.get(w, 0) for w in words_of(t)], dtype=np.uint32) for t in texts]
    sizes = np.array([len(x) for x in numbers], dtype=np.int64)
    matches: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not tests.windows:
        return sizes, matches
    # One word that no test has parts the documents, and enough of them end the shard.
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    words = np.zeros(begins[-1] + max(tests.windows), dtype=np.uint32)
    for begin, x in zip(begins, numbers):
        words[begin : begin + len(x)] = x
    unknown = np.flatnonzero(words == 0)
    known = np.diff(unknown, prepend=-1)  # from after the last unknown word up to this one
    run = np.repeat(unknown, known)[: len(words)] - np.arange(unknown[-1] + 1)
    for size, (keys, first, items) in tests.windows.items():
        # A suffix that starts with fewer known words than a window cannot repeat one.
        suffixes = np.flatnonzero(run >= size)
        order_keys = _keys(words, suffixes, size)
        order = np.argsort(order_keys, kind="stable")
        suffixes, order_keys = suffixes[order], order_keys[order]
        low, high = np.searchsorted(order_keys, keys, "left"), np.searchsorted(order_keys, keys, "right")
        count = high - low
        place = suffixes[np.repeat(low, count) + _steps(count)]
        which = np.repeat(np.arange(len(keys)), count)
        # One row for each place and test item, in the order of the item and its places in the shard.
        many = np.diff(first)[which]
        place, item = np.repeat(place, many), items[np.repeat(first[which], many) + _steps(many)]
        order = np.lexsort((place, item))
        place, item = place[order], item[order]
        new = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(item, prepend=-1) != 0))
        last = np.append(new[1:], len(place))
        doc = np.searchsorted(begins, place[new], "right") - 1
        for d, i, start, length in zip(doc.tolist(), item[new].tolist(), (place[new] - begins[doc]).tolist(), (last - new + size - 1).tolist()):
            matches[d].append((tests.items[i], start, length))
    return sizes, matches


def _steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def covered(matches: Sequence[tuple[str, int, int]]) -> int:
    """Words inside at least one match."""
    total = end = 0
    for start, stop in sorted((s, s + n) for _, s, n in matches):
        total += max(0, stop - max(start, end))
        end = max(end, stop)
    return total


def test_blocks(tests: DataFrame, size: int = BLOCK_BYTES) -> Iterator[list[tuple[str, bytes | None]]]:
    """The test items in blocks of about ``size`` bytes of text, fetched one partition at a time."""
    block, held = [], 0
    for item, text in tests.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        if block and held + len(text or b"") > size:
            yield block
            block, held = [], 0
        block.append((item or "", None if text is None else bytes(text)))
        held += len(text or b"")
    yield block


def _search(text: Column, before: Column, tests: Tests, spark) -> Column:
    shipped = spark.sparkContext.broadcast(tests)

    def run(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        sizes, found = search_shard(texts.to_pylist(), shipped.value)
        found = [new + [(m["item_id"], m["start"], m["words"]) for m in old or []] for new, old in zip(found, earlier.to_pylist())]
        rows = [{"n_words": n, "n_hit": covered(m), "matches": [dict(zip(("item_id", "start", "words"), x)) for x in sorted(m)]} for n, m in zip(sizes.tolist(), found)]
        match = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("words", pa.int64())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(match))]))

    return F.arrow_udf(run, FOUND).asNondeterministic()(text.cast("binary"), before)


def with_matches(docs: DataFrame, tests: DataFrame, column: str, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``column``: n_words, n_hit and the matches with test items.

    A match is a longest run of document words whose every window of ``window``
    words occurs in the item.  A shorter item counts where it occurs whole.  A
    null or empty text has no words, a null or empty item no windows; repeated
    items count once, and an item without an id is reported under an empty one.
    """
    blocks = test_blocks(tests, block_bytes)
    block = next(blocks)
    docs = docs.withColumn(column, F.lit(None).cast(FOUND))
    while block is not None:
        found = _search(F.col("text"), F.col(column)["matches"], index_tests(block, window), docs.sparkSession)
        docs, block = docs.withColumn(column, found), next(blocks, None)
        if block is not None:
            docs = stored(docs, "decontamination")
    return docs


def remove_contaminated(docs: DataFrame, tests: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents that share no window with any test item, with their own columns."""
    found = free_name(docs, "found")
    return with_matches(docs, tests, found, window).where(F.col(found)["n_hit"] == 0).select(*docs.columns)
