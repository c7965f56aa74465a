"""Language identification by cross-parsing.

A suffix automaton of labelled text per language tells how far a text can be
read before it leaves everything that language's sample contains.  A text is cut
into such longest phrases; the language whose sample needs the fewest, measured
in bits per byte, wins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.relational import top_n

# Bounds of the labelled sample: rows for each language, and characters of each row.
SAMPLE_ROWS = 40
SAMPLE_CHARS = 1000
# A text is parsed in stretches of this many bytes side by side, each from a fresh phrase.
STRETCH = 512
UNKNOWN = "und"

_LETTERS_ONLY = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
_END = 0  # parts the texts of a sample; never part of a text


def letters(text: str) -> bytes:
    """Lower-case letters in UTF-8, with one space for everything between."""
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


class Automaton(NamedTuple):
    """``step[state * width + code]`` is twice the next state, plus 1 if a phrase ends before this byte."""

    codes: bytes
    width: int
    step: np.ndarray
    bits: float  # that name a phrase of the sample


def build_automaton(texts: Sequence[bytes]) -> Automaton:
    """The suffix automaton of ``texts``, completed so that a byte that cannot follow starts a new phrase."""
    sample = bytes([_END]).join(texts)
    alphabet = sorted(set(sample))
    # The two codes after the alphabet: bytes the sample lacks, and the padding behind a text.
    codes = bytes(alphabet.index(c) if c in alphabet else len(alphabet) for c in range(256))
    width = len(alphabet) + 2
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample.translate(codes):
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        state, last = last, new
        while state >= 0 and c not in follow[state]:
            follow[state][c] = new
            state = link[state]
        if state >= 0:
            longer = follow[state][c]
            if length[longer] == length[state] + 1:
                link[new] = longer
            else:
                twin = len(follow)
                follow.append(dict(follow[longer]))
                link.append(link[longer])
                length.append(length[state] + 1)
                link[longer] = link[new] = twin
                while state >= 0 and follow[state].get(c) == longer:
                    follow[state][c] = twin
                    state = link[state]
    afresh = np.ones(width, dtype=np.int32)
    for c, state in follow[0].items():
        afresh[c] = 2 * state + 1
    step = np.tile(afresh, (len(follow), 1))
    for state, known in enumerate(follow):
        step[state, list(known)] = [2 * x for x in known.values()]
    step[:, -1] = 2 * np.arange(len(follow))
    return Automaton(codes, width, step.ravel(), float(np.log2(len(sample) + 2)))


def entropies(texts: Sequence[bytes], automaton: Automaton) -> np.ndarray:
    """Bits per byte that each text (not an empty one) takes when told in phrases of the sample."""
    sizes = np.array([len(t) for t in texts])
    rows = -(-sizes // STRETCH)
    padded = np.full(rows.sum() * STRETCH, automaton.width - 1, dtype=np.uint8)
    for begin, text in zip((np.cumsum(rows) - rows) * STRETCH, texts):
        padded[begin : begin + len(text)] = np.frombuffer(text.translate(automaton.codes), dtype=np.uint8)
    columns = np.ascontiguousarray(padded.reshape(-1, STRETCH).T)
    state = np.zeros(columns.shape[1], dtype=np.int32)
    phrases = np.ones(columns.shape[1], dtype=np.int32)
    for column in columns:
        state = automaton.step[state * automaton.width + column]
        phrases += state & 1
        state >>= 1
    return np.bincount(np.repeat(np.arange(len(texts)), rows), phrases, len(texts)) * automaton.bits / np.maximum(sizes, 1)


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> dict[str, Automaton]:
    """One automaton per language from a bounded sample of ``labelled`` (doc_id, text, lang).

    The sample takes the ``rows`` distinct texts of each language that come first
    by a hash of doc_id, and ``chars`` characters from each, from a place that a
    hash of the text decides.  Rows without a language or without letters teach nothing.
    """
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars + 1, F.lit(1))).cast("int") + 1
    part = F.substring(F.col("text"), begin, F.lit(chars))
    usable = labelled.where(F.col("lang").isNotNull() & part.rlike(r"\p{L}")).select("lang", part.alias("part"), F.sha2(F.col("text").cast("binary"), 256).alias("digest"), F.xxhash64("doc_id").alias("place"))
    distinct = usable.groupBy("lang", "digest").agg(F.min("place").alias("place"))
    chosen = top_n(distinct, ["lang"], [F.col("place"), F.col("digest")], rows)
    sample = usable.join(F.broadcast(chosen), ["lang", "digest", "place"]).dropDuplicates(["lang", "digest"])
    texts: dict[str, list[bytes]] = {}
    for r in sample.orderBy("lang", "rank_no").collect():
        texts.setdefault(r.lang, []).append(letters(r.part))
    return {lang: build_automaton(t) for lang, t in texts.items()}


def predict_batch(texts: Sequence[str | None], model: Mapping[str, Automaton]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; see :func:`predict`."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    plain = {i: x for i in known if (x := letters(texts[i]))}
    if plain and model:
        langs = sorted(model)
        bits = np.stack([entropies(list(plain.values()), model[x]) for x in langs])
        best = bits.argmin(axis=0)
        low = np.sort(bits, axis=0)
        score = 1 - low[0] / low[1] if len(langs) > 1 else np.ones(len(plain))
        for i, b, s in zip(plain, best, score):
            names[i], scores[i] = langs[b], s
    return names, scores


def predict(docs: DataFrame, model: Mapping[str, Automaton], text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` for every text of ``docs``.

    The score is how much longer the text would be in the second-best language,
    as a share: 0 for a tie (the first by name wins), 1 if only one language is
    known.  A text that is null or has no letter is ``und`` with score 0.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(dict(model))

    def run(texts: pa.Array) -> pa.Array:
        names, scores = predict_batch(texts.to_pylist(), shipped.value)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    return F.arrow_udf(run, kind).asNondeterministic()(F.col(text))
