"""Spelling variants: frequent words one edit apart, grouped under the most usual form.

Bloom filters of the vocabulary, one for each word length, go to every task.  There all
single edits of a word are probed; only those that a filter holds are joined with the
vocabulary itself, which removes the false ones.  An insertion is the other word's
deletion, and of two words that differ in a letter only one tries the other's, so each
pair is found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import mixed, prepare, stored

SHORTEST = 6  # code points of a word
FEWEST = 5  # occurrences of a word
RATIO = 5  # times as frequent as a word is its usual form
WORDS_PER_BLOCK = 16  # a block has 256 bits
BLOCKS = 1 << 20  # blocks of filters that a task holds at once: 32 MB

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LANES = [f"lane{k}" for k in range(4)]


def words_of(text: Column) -> Column:
    """All runs of Latin letters in a text, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def _letter(codes: np.ndarray) -> np.ndarray:
    return mixed(codes.astype(np.uint64) + np.uint64(1))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: places of its words, their code points, and their letters' shares of the word's hash."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    start = np.cumsum(lengths) - lengths
    for size in np.unique(lengths):
        place = np.flatnonzero(lengths == size)
        letters = codes[start[place][:, None] + np.arange(size)]
        yield place, letters, _letter(letters) * _powers(size)


def _powers(size: int) -> np.ndarray:
    out = np.full(size, _BASE, dtype=np.uint64)
    out[-1:] = 1
    return np.cumprod(out[::-1])[::-1]


def _place(hashes: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block, and the number that names its bits."""
    spread = mixed(hashes)
    return first + ((spread >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), mixed(spread)


def _bits(name: np.ndarray, lane: int) -> np.ndarray:
    """The two bits that a word sets in one of its block's four lanes."""
    one, two = (name >> np.uint64(12 * lane + k) & np.uint64(63) for k in (0, 6))
    return np.uint64(1) << one | np.uint64(1) << two


def filter_ranges(lengths: dict[int, int]) -> dict[int, tuple[int, int]]:
    """First block and number of blocks for the words of each length, from their counts."""
    out, first = {}, 0
    for size, words in sorted(lengths.items()):
        out[size] = first, -(-words // WORDS_PER_BLOCK)
        first += out[size][1]
    return out


def filter_blocks(vocabulary: DataFrame, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """The filters: for every block that is not empty, its number and its four lanes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters, shares in _by_length(batch.column(0).to_pylist()):
                block, name = _place(shares.sum(axis=1, dtype=np.uint64), *ranges[letters.shape[1]])
                yield pa.record_batch([pa.array(block), *[pa.array(_bits(name, k).view(np.int64)) for k in range(4)]], ["block", *_LANES])

    lanes = ", ".join(f"{k} long" for k in _LANES)
    return vocabulary.select("word").mapInArrow(run, f"block long, {lanes}").groupBy("block").agg(*[F.bit_or(k).alias(k) for k in _LANES])


def probe(words: list[str], alphabet: np.ndarray, ranges: dict[int, tuple[int, int]], start: int, lanes: np.ndarray) -> Iterator[tuple[int, str]]:
    """Place in ``words`` and edited word for every single edit that blocks ``start`` and following hold."""

    def held(hashes: np.ndarray, size: int) -> np.ndarray:
        block, name = _place(hashes, *ranges[size])
        block -= start
        found = np.flatnonzero((block >= 0) & (block < len(lanes)))
        for k in range(4):
            bits = _bits(name[found], k)
            found = found[lanes[block[found], k] & bits == bits]
        return found

    def here(size: int) -> bool:
        first, blocks = ranges.get(size, (0, 0))
        return blocks > 0 and first < start + len(lanes) and first + blocks > start

    for place, letters, shares in _by_length(words):
        size = letters.shape[1]
        total = shares.sum(axis=1, dtype=np.uint64)
        before = np.zeros_like(total)
        powers = _powers(size)
        for i in range(size):
            if here(size - 1):  # of equal neighbours, only the first is left out
                rows = np.flatnonzero(letters[:, i] != letters[:, i - 1]) if i else np.arange(len(place))
                shorter = before[rows] * _INVERSE + (total[rows] - before[rows] - shares[rows, i])
                for k in rows[held(shorter, size - 1)]:
                    word = words[place[k]]
                    yield place[k], word[:i] + word[i + 1 :]
            if here(size):
                rows, new = np.nonzero(letters[:, i, None] < alphabet)
                changed = total[rows] - shares[rows, i] + _letter(alphabet)[new] * powers[i]
                for k in held(changed, size):
                    word = words[place[rows[k]]]
                    yield place[rows[k]], word[:i] + chr(alphabet[new[k]]) + word[i + 1 :]
            before = before + shares[:, i]


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words of ``vocabulary`` (word, n) that are one edit apart: word, n, other, other_n, each pair once."""
    lengths = {r["size"]: r["count"] for r in vocabulary.groupBy(F.char_length("word").alias("size")).count().collect()}
    ranges = filter_ranges(lengths)
    blocks = stored(filter_blocks(vocabulary, ranges), "word-filters")
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted({ord(c) for r in letters for c in r["letter"]}), dtype=np.uint32)
    pairs = None
    for start in range(0, max(1, sum(n for _, n in ranges.values())), BLOCKS):
        part = blocks.where(F.col("block").between(start, start + BLOCKS - 1)).toArrow()
        filled = part.column("block").to_numpy() - start
        lanes = np.zeros((filled.max(initial=-1) + 1, 4), dtype=np.uint64)
        lanes[filled] = np.stack([part.column(k).to_numpy().view(np.uint64) for k in _LANES], axis=1)
        found = _probed(vocabulary, alphabet, ranges, start, vocabulary.sparkSession.sparkContext.broadcast(lanes))
        pairs = found if pairs is None else pairs.unionByName(found)
    return pairs.join(vocabulary.toDF("other", "other_n"), "other").select("word", "n", "other", "other_n")


def _probed(vocabulary: DataFrame, alphabet: np.ndarray, ranges: dict[int, tuple[int, int]], start: int, lanes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(probe(batch.column("word").to_pylist(), alphabet, ranges, start, lanes.value))
            rows = batch.select(["word", "n"]).take(pa.array([k for k, _ in found], pa.int64()))
            yield pa.record_batch([*rows.columns, pa.array([w for _, w in found], pa.string())], ["word", "n", "other"])

    return vocabulary.select("word", "n").mapInArrow(run, "word string, n long, other string")


def _roots(forms: DataFrame) -> DataFrame:
    """The end of the chain that starts at each word of ``forms`` (word, form); every round doubles the steps taken."""
    while True:
        further = forms.select(F.col("word").alias("form"), F.col("form").alias("next"))
        forms = stored(forms.select("word", "form").join(further, "form", "left"), "word-roots")
        if forms.where("next is not null").isEmpty():
            return forms.select("word", F.col("form").alias("root"))
        forms = forms.select("word", F.coalesce("next", "form").alias("form"))


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, ratio: int = RATIO) -> DataFrame:
    """Every frequent word with its usual form: word, n, n_near, form, form_n and root.

    ``words`` has one row for each occurrence, in a column ``word``; nulls are left out.
    Words of at least ``shortest`` code points and ``fewest`` occurrences are compared.  A
    word's form is the most frequent word one edit away (the smallest of equals) if that is
    ``ratio`` times as frequent; root is where following the forms ends, which is the word
    itself if it has none.
    """
    prepare(words.sparkSession)
    long_enough = words.where(F.char_length("word") >= shortest)
    vocabulary = stored(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest), "vocabulary")
    pairs = stored(near_pairs(vocabulary), "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.n") >= ratio * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "word-forms")
    out = vocabulary.join(near, "word", "left").join(_roots(near.where("form is not null").select("word", "form")), "word", "left")
    return out.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
